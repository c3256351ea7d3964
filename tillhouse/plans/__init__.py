"""Point-of-sale jobs.

Each job takes a SparkSession and a source (a data directory, or DataFrames keyed by table name)
and returns a DataFrame. Names, bounds and dates are passed as keyword arguments. Jobs never modify
their source.

Jobs that write tables take a ``warehouse`` and can safely be rerun against it. By default they use
a temporary warehouse that lasts until the application ends. Failure drills, which deliberately
interrupt a load or drop a database, always use a temporary warehouse.

Unless a job documents otherwise, strings are compared exactly, null keys never match, nulls are
grouped together, and duplicate rows are all counted. Each module has a companion ``<module>_sql``
with equivalent DuckDB queries, which the tests use as a reference.
"""
