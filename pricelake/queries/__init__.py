"""Predefined queries with the signature ``query(spark, data_dir)`` over a folder of input tables.

Queries that run a write job use a new folder under ``spark.checkpoint.dir`` and read the result
back, so the input tables are never modified. Each module has a ``*_sql.py`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference.
"""
