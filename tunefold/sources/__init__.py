"""Readers and writers: landed tables, bronze NDJSON, chart CSV files, silver and gold tables."""
