"""Data sources and sinks: Parquet tables, web services, databases and queues."""
