"""Readers and writers for tables and files. All paths are passed as arguments."""
