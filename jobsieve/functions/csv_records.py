"""Column expressions for formatting and parsing CSV records.

Spark's CSV writer rewrites line breaks inside fields, and its reader repairs stray quotes. Exports
must preserve text exactly and imports must detect malformed records, so both are implemented here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def format_csv_record(fields: Sequence[Column]) -> Column:
    """Format fields as a CSV record with minimal quoting and no line terminator. Nulls become empty fields."""
    return concat_ws(
        ",", *(_quote_if_needed(coalesce(field, lit(""))) for field in fields)
    )


def parse_csv_record(record: Column, n_fields: int) -> Column:
    """Parse a record into an array of fields. Return null for a stray or unclosed quote or a wrong field count."""
    is_valid = record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_valid, transform(raw_fields, _unquote))


def count_separators(line: Column) -> Column:
    """Count a line's field delimiters, allowing a trailing carriage return. Return null if a field is malformed."""
    field = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
    outside_quotes = regexp_replace(line, '"[^"]*+"', "")
    return when(
        line.rlike(rf"\A{field}(?:,{field})*+\r?\z"),
        regexp_count(outside_quotes, lit(",")),
    )


def _quote_if_needed(field: Column) -> Column:
    needs_quoting = (
        field.contains(",")
        | field.contains('"')
        | field.contains("\n")
        | field.contains("\r")
    )
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(needs_quoting, quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
