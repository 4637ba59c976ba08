"""Training, persistence, inference and evaluation for models built on review data."""
