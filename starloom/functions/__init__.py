"""Shared column expressions for consistent handling of ratings, dates, text, votes and JSON."""
