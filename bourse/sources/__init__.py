"""Readers and writers: Parquet tables, raw CSV text exports, files and catalog tables."""
