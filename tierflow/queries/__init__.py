"""Ready-to-run queries: each takes ``(spark, data_dir)``, runs one job end to end and returns its result.

``data_dir`` is read-only and contains the input tables as ``NAME.parquet``. Any data a query writes goes
to a new folder under ``spark.checkpoint.dir``. Queries that can be expressed in SQL come with a DuckDB
statement as an independent reference implementation, and the tests compare the two.
"""
