"""Readers and writers: raw feeds, CSV files and the warehouse table store."""
