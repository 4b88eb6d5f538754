"""Readers and writers for CSV files, raw CSV lines, Parquet outputs and incremental tables."""
