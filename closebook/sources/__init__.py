"""Readers and writers for Parquet tables, CSV files, vendor JSON and incremental tables."""
