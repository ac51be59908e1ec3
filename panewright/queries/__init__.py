"""Entry points for running every job and report on a folder of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that write tables use a new database in the session's scratch directory. The ``*_sql`` modules provide DuckDB
reference SQL to verify the query results independently.
"""
