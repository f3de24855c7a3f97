"""Structured Streaming jobs over landed CSV files and the message log."""
