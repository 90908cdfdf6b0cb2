"""Readers and writers: Parquet tables, CSV, landed JSON, message topics and JDBC."""
