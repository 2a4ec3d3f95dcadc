"""Structured Streaming jobs over arriving invoice files."""
