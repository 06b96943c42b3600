"""Profiling of the raw files, before any data quality rules are applied."""
