"""Quoting helpers for SQL statements that do not support parameter binding."""


def string_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, escaping `${` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
