"""Helpers for joining per-document results to the much larger document texts."""

from pyspark.sql import DataFrame


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffled hash join hint to a table of per-document results, to avoid sorting the texts.

    These tables grow with the corpus, so they are never broadcast. Small and large corpora thus get the same plan.
    """
    return df.hint("shuffle_hash")
