"""Prepare text corpora for language model training.

Operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others, regardless
of name. Null text is treated as empty. The ``drop_*`` filters return a subset of the input rows
with all columns preserved.
"""
