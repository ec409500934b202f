"""Predefined jobs that run on a data directory, each a function of `(spark, data_dir)`.

See `platebook.sources.tables` for the directory layout. Jobs that write tables use a scratch
directory unless a `target` is given.

Where a result can be expressed in plain SQL, the function is followed by `<NAME>_SQL`, a DuckDB
reference query over the same tables. It is written independently of the Spark code, and the tests
compare the two results.
"""
