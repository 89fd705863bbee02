"""Column expressions: calendar flags, epoch seconds and JSON encoding."""
