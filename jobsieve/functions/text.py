"""Text normalization and hashing used to deduplicate job listings.

Spark's built-in `trim`, `\\s` and `\\w` are ASCII-only and silently mishandle web text containing
non-breaking spaces and accented letters, so Unicode character classes are defined explicitly here.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    translate,
    trim,
    unhex,
    when,
)

# All Unicode whitespace characters. The highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
WHITE_SPACE_CLASS = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"

_ONLY_PLAIN_SPACES_PATTERN = rf"\A(?>[ -~]*)(?:[^{WHITE_SPACE_CLASS}](?>[ -~]*))*+\z"

# Legal entity suffixes at the end of a lowercased company name.
LEGAL_SUFFIX_PATTERN = r" (?:ltda\.?|s/a|s\.a\.)\z"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Nulls are preserved."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space. Null becomes ''."""
    trimmed = trim(replace(coalesce(text, lit("")), lit("\n"), lit(" ")))
    # Fast path: most values only have leading and trailing HTML indentation. Checking for that takes
    # a fifth of the time of the general regex replacement.
    is_clean = ~trimmed.contains("  ") & trimmed.rlike(_ONLY_PLAIN_SPACES_PATTERN)
    return when(is_clean, trimmed).otherwise(
        trim(regexp_replace(trimmed, f"{WHITE_SPACE_CLASS}+", " "))
    )


def folded(text: Column | str) -> Column:
    """Normalize whitespace and lowercase the text. Accents are preserved."""
    return lower(normalize_whitespace(text))


def job_hash_from_normalized(
    source: Column | str, title: Column | str, company: Column | str
) -> Column:
    """Compute `job_hash` from a title and company already normalized with `folded`."""
    return md5(concat_ws(":", source, title, company))


def job_hash(
    source: Column | str, title: Column | str, company: Column | str
) -> Column:
    """Compute a job's deduplication key: the MD5 of `source:title:company`, with title and company normalized.

    The link is excluded, so a repost under a new URL is the same job. Colons are not escaped, to stay
    compatible with hashes in existing stores. Callers must reject null fields.
    """
    return job_hash_from_normalized(source, folded(title), folded(company))


def hash_to_binary(hash_col: str) -> Column:
    """Decode a hex job hash to 16 bytes, halving its shuffle size. Return null if it is not a valid hash."""
    return when(col(hash_col).rlike(r"\A[0-9a-f]{32}\z"), unhex(hash_col))


def words(text: Column | str) -> Column:
    """Tokenize text into runs of word characters, preserving order and duplicates."""
    return regexp_extract_all(text, lit(f"{WORD_CHAR}+"), 0)


def title_word_set(title: Column | str) -> Column:
    """Return a title's distinct lowercased words, sorted, excluding numeric tokens such as posting codes."""
    non_numeric_pattern = f"[0-9]*+{WORD_CHAR}++"
    return sort_array(
        array_distinct(regexp_extract_all(lower(title), lit(non_numeric_pattern), 0))
    )


def normalize_company(company: Column | str) -> Column:
    """Normalize a company name to a-z and 0-9: lowercase it and strip the legal suffix, accents and punctuation."""
    accented_chars, base_chars = _build_accent_table()
    name = regexp_replace(folded(company), LEGAL_SUFFIX_PATTERN, "")
    return regexp_replace(translate(name, accented_chars, base_chars), "[^a-z0-9]+", "")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the accented letters whose NFD form starts with a-z, and their corresponding base letters."""
    base_by_char = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x2000))
    }
    accent_map = {
        char: base for char, base in base_by_char.items() if "a" <= base <= "z"
    }
    return "".join(accent_map), "".join(accent_map.values())
