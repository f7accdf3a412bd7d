"""Named queries that apply the library's transformations to a directory of tables.

Each query is a function taking ``(spark, data_dir)``. If it can be expressed in SQL, the adjacent
``<QUERY_NAME>_SQL`` constant holds the equivalent DuckDB query.
"""
