"""Predefined queries. Each takes a SparkSession and a loan book folder, and returns a DataFrame.

Queries that write data take an optional ``output`` folder; by default they use a new folder and log its path. Where
a query can be expressed in SQL, a sibling ``*_sql`` module provides a simple DuckDB reference implementation,
and the tests compare the two.
"""
