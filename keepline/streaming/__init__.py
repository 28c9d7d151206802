"""Structured Streaming versions of the jobs, for continuously arriving data."""
