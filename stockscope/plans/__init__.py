"""Runnable jobs. Each takes a SparkSession and an input data directory and returns a DataFrame.

Each job module has a companion ``*_sql`` module with equivalent queries in DuckDB SQL.
The tests compare their results.
"""
