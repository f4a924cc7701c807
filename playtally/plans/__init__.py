"""Ready-to-run queries: each takes a SparkSession and the dataset location and returns a DataFrame.

A plan runs an operator, model or job on the stored tables with its default settings. Plans that write
data also accept an output directory, defaulting to scratch space that is removed when the application exits.

If a plan can be expressed in SQL, the adjacent `<NAME>_SQL` constant holds a DuckDB reference query,
written for clarity rather than speed. The tests validate each plan against its reference query.
"""
