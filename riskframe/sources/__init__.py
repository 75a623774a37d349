"""Readers and writers: Parquet tables, headed CSV folders, input-set checks."""
