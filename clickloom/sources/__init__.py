"""Readers and writers for Parquet tables, TSV logs, score files and versioned directories."""
