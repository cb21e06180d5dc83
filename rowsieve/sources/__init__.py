"""Data sources and sinks: CSV directories, Parquet tables and relational databases."""
