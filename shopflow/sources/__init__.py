"""Readers and writers: Parquet tables, text, CSV, Avro, JSON documents, catalog tables, staging."""
