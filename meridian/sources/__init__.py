"""Readers and writers: text lines, access logs, trip files, Parquet tables and SQL views."""
