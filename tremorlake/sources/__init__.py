"""Readers and writers for the feed, the message log, boundary files, Parquet tables and databases."""
