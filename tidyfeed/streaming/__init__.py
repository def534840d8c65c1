"""Structured Streaming forms of the cleaning, averaging and validation jobs."""
