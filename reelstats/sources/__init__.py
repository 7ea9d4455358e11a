"""Readers and writers: the landed Parquet tables, delimited files, tab-separated results."""
