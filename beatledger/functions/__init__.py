"""Shared column expressions for cell parsing, months, ratios and row ordering."""
