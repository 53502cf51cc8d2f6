"""Readers and writers: Parquet datasets, records, text lines, delimited text, CSV and JDBC."""
