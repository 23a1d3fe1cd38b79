"""Readers and writers for CSV files, databases, date-partitioned Parquet and versioned tables."""
