"""Readers and writers: CSV exports, Parquet panels and tables that are updated in place."""
