"""Predefined queries over a folder containing one ``<table>.parquet`` per table.

Every function here takes ``(spark, data_dir)`` and returns a DataFrame. The input folder is read-only: jobs that
modify tables use a new store under the session's shared checkpoint folder. The ``*_sql`` modules provide
reference implementations in DuckDB SQL, which the tests compare with the Spark results.
"""
