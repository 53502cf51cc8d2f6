"""Declared tables in the Spark catalog: creation, validated appends, merges and maintenance."""
