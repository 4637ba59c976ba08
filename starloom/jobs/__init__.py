"""Batch jobs that read and write caller-supplied paths and are safe to interrupt and rerun."""
