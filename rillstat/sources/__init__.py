"""Readers and writers for delimited files, Parquet inputs and stored tables."""
