"""Structured Streaming jobs whose results do not depend on the order or batching of their input."""
