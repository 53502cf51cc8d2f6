"""Flight leg jobs covering a Parquet archive, a text feed and on-time performance reports."""
