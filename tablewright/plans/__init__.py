"""Spark query plan utilities: lineage truncation, size estimation and plan summaries."""
