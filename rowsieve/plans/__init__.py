"""Employee jobs and reports, organized by topic.

Each topic's ``queries`` module defines its named queries: functions that take a SparkSession and a dataset directory
and return a DataFrame. Queries that write use a scratch warehouse, via jobs that accept any DataFrames and tables.
"""
