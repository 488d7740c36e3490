"""Detect record boundaries in CSV lines, so that a file of any size can be read in parallel.

A quoted field may contain line breaks, so a line alone does not show whether it starts a record. However, only lines
with an odd number of quotes toggle the quote state, and a multiline record runs from one such line to the next.
A prefix sum over those lines identifies the span between each consecutive pair. A span is a record if it is well-formed
throughout. Everything else is parsed line by line, so an unclosed quote corrupts only its own line.

The prefix sum processes only a few integers per line with quotes; the text is joined back at the end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from jobsieve.functions.csv_records import count_separators
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import with_running_total
from jobsieve.sources.scratch import materialize


def assemble_csv_records(
    lines: DataFrame, file_columns: Sequence[str], n_fields: int
) -> DataFrame:
    """Return each record's `file_columns`, starting `line_no`, and `record` text without the line ending.

    `lines` must have non-null `file_columns`, a consecutive `line_no`, and each `line` up to its line feed.
    A multiline record must have `n_fields` well-formed fields. Blank lines between records are dropped.
    """
    line_key = [*file_columns, "line_no"]
    spans = _drop_overlapping_records(
        materialize(_find_candidate_records(lines, file_columns, n_fields)),
        file_columns,
    )
    span_lines = materialize(
        spans.select(
            *file_columns, "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    multiline_records = (
        lines.join(span_lines, line_key)
        .groupBy(*file_columns, "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        lines.select(*line_key, "line")
        .join(span_lines, line_key, "left_anti")
        .union(multiline_records)
    )
    return records.select(
        *line_key, regexp_replace("line", r"\r\z", "").alias("record")
    ).where(col("record") != "")


def _find_candidate_records(
    lines: DataFrame, file_columns: Sequence[str], n_fields: int
) -> DataFrame:
    """Return the `first` and `last` line of each span (`stretch`) that is valid if a record starts at its first line.

    Lines are validated independently: adding a quote at each end that falls inside a quoted field turns
    every line of a valid record into a well-formed record of its own.
    """
    quote = lit('"')
    has_odd_quotes = col("flips") == 1
    quoted_lines = lines.where(col("line").contains(quote)).withColumn(
        "flips", regexp_count("line", quote) % 2
    )
    separators_if_not_last = count_separators(
        concat(when(has_odd_quotes, "").otherwise(quote), "line", quote)
    )
    separators_if_last = when(has_odd_quotes, count_separators(concat(quote, "line")))
    quoted_lines = quoted_lines.select(
        *file_columns,
        "line_no",
        "flips",
        separators_if_not_last.alias("n_separators"),
        separators_if_last.alias("n_closing")
    )
    span_lines = with_running_total(
        materialize(quoted_lines), file_columns, ["line_no"], "flips", "stretch"
    )
    closing_lines = span_lines.where(has_odd_quotes).withColumns(
        {"stretch": col("stretch") - 1, "n_separators": col("n_closing")}
    )
    is_valid = (
        (F.sum("flips") == 2)
        & (count("n_separators") == count("*"))
        & (F.sum("n_separators") == n_fields - 1)
    )
    lines_by_span = span_lines.union(closing_lines).groupBy(*file_columns, "stretch")
    spans = lines_by_span.agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        is_valid.alias("is_sound"),
    )
    return spans.where("is_sound").drop("is_sound")


def _drop_overlapping_records(
    spans: DataFrame, file_columns: Sequence[str]
) -> DataFrame:
    """Keep every other span in each chain of adjacent spans, since a line that ends a record cannot start one."""
    ranked = with_running_total(
        spans.withColumn("one", lit(1)), file_columns, ["stretch"], "one", "rank"
    )
    chained = ranked.withColumn("chain", col("stretch") - col("rank"))
    chain_starts = chained.groupBy(*file_columns, "chain").agg(
        F.min("stretch").alias("head")
    )
    return lookup_join(chained, chain_starts, [*file_columns, "chain"]).where(
        (col("stretch") - col("head")) % 2 == 0
    )
