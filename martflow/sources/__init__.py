"""Readers for Parquet tables and delimited text exports, and the key/value text sink."""
