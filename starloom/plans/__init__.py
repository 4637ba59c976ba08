"""Domain-independent query patterns that keep partitions balanced on large, skewed data."""
