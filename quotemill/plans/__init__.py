"""Named queries. Each takes a SparkSession and a data directory, runs a job on its tables and returns the result.

Queries that write output use a new directory in shared scratch space; call the function in `jobs` or
`streaming` directly to set the paths. Each module has a companion `_sql` module with equivalent
DuckDB queries, which the tests use as an independent reference implementation.
"""
