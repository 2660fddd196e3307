"""Brute-force reference implementations for reports that cannot be expressed in SQL.

Each ``check_*`` function takes a report's rows, as tuples, and a DuckDB connection with the input
tables as views. It asserts that the rows are correct or meet the report's accuracy guarantees.
"""
