"""Validation and routing as Structured Streaming queries that resume from a checkpoint."""
