"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, ``reviews`` is the output of ``prepare.prepare_reviews``. Duplicate rows count as separate
reviews, and IDs are matched exactly: case, padding and leading zeros are significant.
"""
