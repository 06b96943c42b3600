"""Data quality rules, flags, constraints and reports."""
