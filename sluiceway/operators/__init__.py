"""Skew-resistant DataFrame transformations. None of them routes all rows for a key through a single task."""
