"""Named queries over a dataset folder: each is a function of ``(spark, data_dir)``.

A query runs an operator or a job with its default parameters, writes only to scratch folders,
and returns a DataFrame. If the result can be expressed in SQL, the same module defines a DuckDB
reference query named ``<QUERY_NAME>_SQL``, and the tests compare the two results.
"""
