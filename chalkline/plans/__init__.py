"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries are thin wrappers that pass tables to operators and jobs. Those that write files use a new scratch
directory; call :mod:`chalkline.jobs` directly to keep the output. Where a query can be expressed in plain SQL,
the ``sql`` directory contains the DuckDB equivalent, and the tests compare the two results.
"""
