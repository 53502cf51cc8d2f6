"""Jobs for shipping orders, received as untyped CSV files with inconsistent data quality."""
