"""Built-in reports. Each takes a SparkSession and a directory of Parquet tables.

The ``*_sql`` modules provide DuckDB reference queries that the tests compare the reports against.
"""
