"""Runnable jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables, exports or reports also take ``output``, the root of a
:class:`~holdfast.sources.store.Store`, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent DuckDB queries,
which the tests use to compute expected results.
"""
