"""Data sources and sinks: declared schemas, Parquet and CSV sources, and persisted tables."""
