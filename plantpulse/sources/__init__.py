"""Readers: topic messages (Kafka or a Parquet mirror), spool log files, tables."""
