"""Readers and writers: input tables, JSON exports, stored reports and stored tables."""
