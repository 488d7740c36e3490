"""Exact Jaccard self-join of documents on word shingles, with set-relation skipping.

1. Deduplicate documents with identical shingle sets into a single node.
2. Prune sets that have too many unique shingles to be similar to any other set.
3. Index the remaining sets by prefix, rarest shingles first. Shingles that occur in exactly the
   same sets share one inverted list.
4. Assign each list to the bucket (`home`) of its most representative member. This co-locates the lists
   of a near-duplicate cluster, so a set is shuffled once per bucket instead of once per shingle.
5. Join the sets in each bucket with `set_skipping`, which skips list blocks by position and derives a
   set's overlaps from those of a very similar set.

Shingles and sets are identified by 64-bit hashes; this is the only approximation.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.llm.arrays import Lists, build_shingle_sets, split_text_batches
from jobsieve.llm.batch_size import small_arrow_batches
from jobsieve.llm.links import compare_in_tiles, assign_components
from jobsieve.llm.set_skipping import similar_pairs
from jobsieve.llm.text_joins import hint_shuffle_hash
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import leaves_only_result, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Approximate maximum number of sets and shingles per block. Each tile holds two blocks.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 19


@leaves_only_result
def jaccard_classes(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose sets of `n_words`-word shingles have a Jaccard similarity of at least `percent` %.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of directly linked documents). Text is tokenized on ASCII
    whitespace and only A-Z is lowercased. A text with fewer than `n_words` words is a single shingle;
    a null or blank text has no shingles and no links.

    Texts are never truncated. Rows with a null id are dropped. Rows with the same id are treated as one
    document, represented by their largest set. Columns other than `doc_id` and `text` are
    ignored, and empty input produces empty output.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive, and percent between 1 and 100")
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    with small_arrow_batches(docs.sparkSession):
        digests, nodes = _deduplicate_sets(texts, n_words)
        sets = _prune_isolated_sets(texts, nodes, n_words, percent)
    indexed = materialize(
        _with_cliques(sets, _build_prefixes(sets, percent, sets_per_block), percent)
    )
    load = greatest(lit(1 / sets_per_block), col("size") / SHINGLES_PER_BLOCK)
    entries = indexed.withColumn("home", explode(array_distinct("homes")))
    reports = compare_in_tiles(
        entries, ["home"], load, partial(similar_pairs, percent=percent)
    )
    components = assign_components(
        lookup_join(digests, nodes, ["size", "digest"], "left"),
        "doc_id",
        indexed,
        reports,
    )
    return components.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_classes` component, preserving all columns.

    Rows with a null id or no words are always kept. Rows with the same id are kept or dropped together.
    """
    duplicates = hint_shuffle_hash(
        jaccard_classes(docs, n_words, percent).where(
            col("doc_id") != col("component_id")
        )
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _map_shingle_sets(
    texts: DataFrame, n_words: int, to_columns: Callable[[Lists], dict], schema: str
) -> DataFrame:
    """Return each text's `doc_id` with the columns that `to_columns` computes from its shingle set."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **to_columns(build_shingle_sets(batch["text"], n_words)),
                }
            )

    return texts.mapInArrow(map_batches, f"doc_id bigint, {schema}")


def _digest_columns(sets: Lists) -> dict:
    return {
        "size": sets.lengths,
        "digest": np.diff(np.append(0, np.cumsum(sets.values))[sets.offsets]),
    }


def _full_set_columns(sets: Lists) -> dict:
    return {**_digest_columns(sets), "shingles": sets.to_arrow()}


def _sampled_set_columns(sets: Lists, percent: int) -> dict:
    return _digest_columns(sets) | {
        "shingles": sets.where(sets.values % 100 < 2 * (100 - percent)).to_arrow()
    }


def _deduplicate_sets(texts: DataFrame, n_words: int) -> tuple[DataFrame, DataFrame]:
    """Return the `size` and `digest` of each document's set, and one node per distinct non-empty set."""
    digests = materialize(
        _map_shingle_sets(texts, n_words, _digest_columns, "size bigint, digest bigint")
        .groupBy("doc_id")
        .agg(F.max(struct("size", "digest")).alias("set"))
        .select("doc_id", "set.*")
    )
    nodes = (
        digests.where(col("size") > 0)
        .groupBy("size", "digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("n_copies"))
    )
    return digests, materialize(nodes)


@leaves_only_result
def _prune_isolated_sets(
    texts: DataFrame, nodes: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Return the nodes with their `shingles`, excluding those that provably have no links.

    A set has no links if more than (100 - `percent`) % of its shingles are unique to it. Unique shingles
    are counted across all documents, but only within a hash range twice that wide. Sets that cannot be
    ruled out are kept, so the range affects the cost but never the result.
    """
    schema = "size bigint, digest bigint, shingles array<bigint>"
    unique_counts = (
        _map_shingle_sets(
            texts, n_words, partial(_sampled_set_columns, percent=percent), schema
        )
        .select("digest", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last_digest"))
        .where(col("digest") == col("last_digest"))
        .groupBy("digest")
        .agg(count("*").alias("n_private"))
    )
    may_link = 100 * (col("size") - zeroifnull("n_private")) >= percent * col("size")
    candidates = materialize(
        nodes.join(unique_counts, "digest", "left")
        .where(may_link)
        .withColumn("doc_id", col("node"))
    )
    sets = _map_shingle_sets(
        texts.join(hint_shuffle_hash(candidates), "doc_id", "left_semi"),
        n_words,
        _full_set_columns,
        schema,
    )
    candidate_sets = sets.join(candidates, ["doc_id", "size", "digest"]).dropDuplicates(
        ["doc_id", "size", "digest"]
    )
    return candidate_sets.select("node", "n_copies", "size", "shingles")


@leaves_only_result
def _build_prefixes(sets: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Return each node's shared inverted `lists` in prefix order, with their `positions` and buckets (`homes`).

    `hub` is the bucket of the node's longest list if that list has more than `crowd` entries, otherwise null.
    """
    entries = materialize(_build_index_entries(sets, percent))
    inverted_lists = materialize(
        entries.groupBy("list")
        .agg(
            count("*").alias("n_entries"),
            F.min(struct("rarity", "node"))["node"].alias("home"),
        )
        .where(col("n_entries") > 1)
    )
    prefixes = (
        lookup_join(entries, inverted_lists, ["list"])
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("position", "list", "home"))).alias(
                "prefix"
            ),
            F.max(when(col("n_entries") > crowd, struct("n_entries", "home")))[
                "home"
            ].alias("hub"),
        )
    )
    return prefixes.select(
        "node",
        "hub",
        *(
            col(f"prefix.{field}").alias(f"{field}s")
            for field in ("list", "position", "home")
        ),
    )


def _build_index_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per node and `list` in its prefix, with the `position` of the list's first shingle in the set.

    `rarity` is low for a set whose shingles are mostly shared with many other sets.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_sets"), bit_xor(xxhash64("node")).alias("list"))
        .where(col("n_sets") > 1)
    )
    node_window = Window.partitionBy("node")
    frequency_desc_window = node_window.orderBy(desc("n_sets"), desc("list"))
    return (
        lookup_join(postings, shared_shingles, ["shingle"])
        .groupBy("node", "size", "n_sets", "list")
        .agg(count("*").alias("n_shingles"))
        .withColumns(
            {
                "position": col("size")
                - F.sum("n_shingles").over(frequency_desc_window),
                "rarity": col("size")
                / F.sum(col("n_shingles") * col("n_sets")).over(node_window),
            }
        )
        .where(100 * col("position") <= (100 - percent) * col("size"))
        .select("node", "list", "position", "rarity")
    )


def _with_cliques(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Join sets to their prefixes and set `clique` to the hub for those within half the threshold distance of it.

    Jaccard distance is a metric, so all such sets are linked by the triangle inequality. A large cluster of
    near-duplicates therefore needs only one comparison per member.
    """
    indexed = sets.join(hint_shuffle_hash(prefixes), "node")
    prefixes_with_hub = prefixes.where(col("hub").isNotNull())
    hubs = sets.select(col("node").alias("hub"), col("shingles").alias("hub_shingles"))
    hubs = materialize(
        hubs.join(prefixes_with_hub.select("hub").distinct(), "hub", "left_semi")
    )
    n_shared = size(array_intersect("shingles", "hub_shingles")).cast("long")
    is_close = (300 + percent) * n_shared >= (100 + percent) * (
        col("size") + size("hub_shingles")
    )
    sets_with_hub = lookup_join(
        indexed.where(col("hub").isNotNull()), hubs, ["hub"], count_on=prefixes_with_hub
    )
    with_cliques = sets_with_hub.withColumn("clique", when(is_close, col("hub"))).drop(
        "hub_shingles"
    )
    return with_cliques.unionByName(
        indexed.where(col("hub").isNull()), allowMissingColumns=True
    ).drop("hub")
