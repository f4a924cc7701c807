"""Data sources and sinks: stored tables, storage layouts, CSV exports and databases."""
