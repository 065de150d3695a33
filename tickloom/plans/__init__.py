"""Predefined queries over a directory of market data tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Each query module
has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
