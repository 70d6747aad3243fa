"""Data sources and sinks: message topics, Parquet directories and relational databases."""
