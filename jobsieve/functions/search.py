"""Substring search over stored jobs.

Unlike keyword matching, search also matches inside words. It is case-insensitive for ASCII letters
only. `%` matches any sequence of characters, `_` matches exactly one, and a backslash is literal.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, like, lit, replace, translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def build_like_pattern(search_text: Column) -> Column:
    """Build a LIKE pattern that finds `search_text` in a column normalized with `ascii_lower`."""
    escaped = replace(ascii_lower(search_text), lit("\\"), lit("\\\\"))
    return concat(lit("%"), escaped, lit("%"))


def contains_text(text: Column | str, search_text: str) -> Column:
    """Return whether `text` contains `search_text`. An empty search string matches any text."""
    return like(ascii_lower(text), build_like_pattern(lit(search_text)))
