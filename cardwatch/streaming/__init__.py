"""Structured Streaming: reading the transaction topic and routing scored messages to sinks."""
