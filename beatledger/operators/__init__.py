"""Shared DataFrame operators that never require all rows of a key to fit in one task."""
