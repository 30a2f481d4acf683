"""Readers and writers: Parquet tables, CSV and JSON files, and table refreshes."""
