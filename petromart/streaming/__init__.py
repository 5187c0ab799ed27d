"""Structured Streaming versions of the loaders and a running reject count."""
