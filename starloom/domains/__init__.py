"""One package per subject area, built from the shared operators.

In each package, ``queries`` defines built-in queries that take ``(spark, data_dir)``, and
``duckdb_sql`` provides independent reference implementations for the tests. A query that runs a
full job writes the job's output to a new directory under ``spark.checkpoint.dir`` and returns a
table read back from there.
"""
