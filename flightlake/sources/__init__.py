"""Readers and writers: CSV deliveries, Parquet datasets, lake tables and JDBC databases."""
