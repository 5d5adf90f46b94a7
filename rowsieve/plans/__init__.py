"""Dataflow specs, execution and dry runs."""
