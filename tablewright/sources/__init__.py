"""Readers and writers: Parquet tables, CSV folders, the wide text file."""
