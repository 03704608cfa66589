"""Readers and writers at the edges: Parquet tables, CSV, JDBC, Kafka and
file streams."""
