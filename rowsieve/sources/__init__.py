"""Input sources: landing folders of JSON array files, tables and topic messages."""
