"""Readers and writers: raw tables, daily CSV files and the layered table store."""
