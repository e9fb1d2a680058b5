"""Built-in queries over a directory of review tables.

Each query takes ``(spark, root)`` and returns a DataFrame. Queries that write output use a new
scratch directory; call the underlying job in ``plans`` or ``streaming`` to choose the output path.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
