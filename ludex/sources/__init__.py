"""Readers and writers: stored tables, landed responses, CSV files."""
