"""Data sources and sinks: the feed, Parquet tables and relational databases."""
