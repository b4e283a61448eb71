"""Readers: tab exports (header-first text files), Parquet datasets and JDBC tables."""
