"""Read-only queries.

Each report takes a SparkSession and a source, either an export directory or a ``Tables`` instance
such as ``warehouse.tables()``. It returns a DataFrame and does not modify any table.
"""
