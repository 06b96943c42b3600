"""Core tables, star schema and the warehouse access layer."""
