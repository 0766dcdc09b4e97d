"""Reusable, skew-tolerant DataFrame transformations that don't need a group to fit in one task."""
