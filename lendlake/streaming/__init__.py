"""Structured Streaming versions of the health and alert checks."""
