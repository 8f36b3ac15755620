"""Readers: stored tables and files (Parquet, CSV, JSON, text, binary objects), JDBC tables,
topics (Kafka or folders of topic records), file streams, and repeatable table generators."""
