"""Readers for LZO text files, catalog metadata, catalog tables and warehouse exports."""
