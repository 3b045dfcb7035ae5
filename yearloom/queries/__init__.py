"""Entry points for all jobs and reports, runnable against a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input tables are read-only:
queries that load or repair data work on copies in a new lake under ``spark.checkpoint.dir``,
so they serve as safe dry runs of the production jobs.

Where a query can be expressed in SQL, a reference DuckDB statement is defined next to it, named
after the query in upper case with an ``_SQL`` suffix. The tests compare the two results.
"""
