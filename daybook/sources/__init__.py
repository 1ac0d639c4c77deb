"""Data sources and sinks: source files, Parquet datasets and the warehouse."""
