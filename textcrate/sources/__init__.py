"""Readers and writers: declared-schema tables, split files, vector files."""
