"""Readers and writers for JSON dumps, Parquet directories, published table stores and JDBC databases."""
