"""Parquet tables that persist across runs. Each supports a single writer at a time."""
