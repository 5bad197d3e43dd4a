"""Structured Streaming jobs over landed files, with keyed writes per micro-batch."""
