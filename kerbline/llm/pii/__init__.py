"""PII detection and redaction in pure Spark SQL.

Spans that match strict patterns are always redacted. Looser patterns generate additional,
overlapping candidates, which gradient-boosted trees classify using format and context features.
"""
