"""Sinks for Snappy Parquet files and catalog entries, with rollback support."""
