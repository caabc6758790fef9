"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame`` over a directory of Parquet tables.

Where a query can be expressed in SQL, an accompanying ``*_SQL`` constant gives the equivalent in DuckDB's dialect. It is
a reference implementation, not optimized for scale, and the tests check the query's result against it.
"""
