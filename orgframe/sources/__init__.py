"""Readers and writers: line tables, CSV files, Parquet tables, JDBC."""
