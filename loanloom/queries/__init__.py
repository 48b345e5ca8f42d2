"""Predefined jobs that run on a directory of the lender's Parquet tables. Each takes ``(spark, data_dir)``.

Each job has a ``*_SQL`` constant with a DuckDB reference query for its expected output, and the tests compare the
two. Jobs that write data use a new scratch directory and return the output read back from it.
"""
