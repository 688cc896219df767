"""Readers and writers of the raw inputs (Parquet tables, headed CSV files)."""
