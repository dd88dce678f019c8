"""Predefined queries that take a SparkSession and a lake directory and return a DataFrame.

A plan runs jobs and reports on the lake's tables with default settings. It never modifies the
source lake: all writes go to a new scratch lake in the cluster's shared directory. Each module has
a companion ``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
