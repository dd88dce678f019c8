"""Data sources and sinks: tables, buckets, files, databases and endpoints."""
