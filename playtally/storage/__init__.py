"""Storage for results: scratch space and versioned tables with atomic commits."""
