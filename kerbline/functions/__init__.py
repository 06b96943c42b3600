"""Column expressions for parsing raw strings, labelling codes, aggregating and rounding."""
