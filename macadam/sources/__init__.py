"""Readers and writers for CSV files, raw text files and Parquet tables."""
