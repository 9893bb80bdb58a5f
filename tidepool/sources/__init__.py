"""Readers: Parquet tables, message topics and their archives, JSON lines, databases, the user store."""
