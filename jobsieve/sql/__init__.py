"""The store and its rules for callers who write SQL: a table name, functions, and card extraction."""
