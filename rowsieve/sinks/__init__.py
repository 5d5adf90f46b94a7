"""Sinks that write JSON, CSV or Parquet files and publish keyed messages to topics."""
