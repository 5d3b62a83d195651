"""Scans: Parquet tables, delimited text, raw lines and roster files with drifting headers."""
