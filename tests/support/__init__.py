"""Shared test data builders and assertion helpers."""
