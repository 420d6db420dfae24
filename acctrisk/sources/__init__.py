"""Readers and writers for CSV files, Parquet tables and restartable stored tables."""
