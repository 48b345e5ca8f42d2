"""Readers and writers for CSV and JSON exports, Parquet tables and mutable tables."""
