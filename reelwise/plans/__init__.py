"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept an optional
``output_dir``, which defaults to a new scratch directory. Queries that accept ``models_dir`` use the model deployed
there instead of the vector tables in the data directory.

Where a query's result with default arguments can be expressed in SQL, an equivalent DuckDB statement is defined next to
it as a ``*_SQL`` constant, and the tests compare the two.
"""
