"""Models that suggest values for missing fields in rejected records."""
