"""Readers and writers for text corpora, Parquet tables, file streams and versioned folders."""
