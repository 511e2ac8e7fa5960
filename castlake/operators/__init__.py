"""Generic DataFrame operators that are independent of the catalogue and robust to key skew.

Pass the most selective key first, e.g. an id before `uploaded_at`. Spark sorts by a prefix of the
first key and falls back to comparing full rows only on ties.
"""
