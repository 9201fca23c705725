"""Readers and writers for Parquet directories, object stores, the ledger and CSV files."""
