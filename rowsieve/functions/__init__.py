"""Column expressions: rules, field lookup, strict JSON, text and time."""
