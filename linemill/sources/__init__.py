"""Readers for stored tables, directories of raw files and small in-memory datasets."""
