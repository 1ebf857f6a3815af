"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet datasets defined in ``playmart.sources.datasets``. A query that
loads or modifies tables runs in a new, isolated warehouse. A query's ``<NAME>_SQL`` constant is an
independent reference implementation in DuckDB SQL, and the tests compare the two results.
"""
