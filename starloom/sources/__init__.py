"""Data sources and sinks: message streams, dump files, databases and Parquet tables."""
