"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries that wrap file-based jobs
stage the tables in a scratch directory, run the job there and return its output. A ``*_SQL``
constant next to a query is the equivalent DuckDB SQL, used as the reference in tests.
"""
