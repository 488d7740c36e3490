"""Cross-document line deduplication, backed by an index that supports adding and removing documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. An exact table stores the
document frequency of each key. Sharded cuckoo filters hold the keys whose count has reached the
threshold and act as a prefilter, so only filter hits need a table lookup. The exact counts determine when a
key is inserted into or deleted from its filter, which makes deletion safe: after documents are removed, the
index behaves as if they had never been added, and they no longer cause lines to be dropped from other documents.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType

from jobsieve.llm.arrays import split_text_batches
from jobsieve.llm.cuckoo import CuckooFilter
from jobsieve.llm.text_joins import hint_shuffle_hash
from jobsieve.operators.joins import lookup_join, get_parallelism
from jobsieve.sources.files import Location
from jobsieve.sources.schemas import create_empty_df
from jobsieve.sources.scratch import leaves_only_result, materialize

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5
SHARDS_PER_TASK = 4
KEYS_PER_SHARD = 1 << 20

_TABLE_SCHEMAS = {
    "references": "key binary, doc_id bigint",
    "counts": "key binary, n_docs bigint, keeper bigint",
    "filters": "shard int, slots binary",
}
_SETTINGS_FILE = "settings.json"


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """Apply `LineIndex.deduplicate` using an index built from `docs` alone."""
    return _remove_lines(docs, _find_duplicate_lines(docs, min_length, min_docs))


@dataclass(frozen=True)
class LineIndex:
    """Index for finding line keys of at least `min_length` code points that occur in at least `min_docs` documents.

    The index is immutable. `add` and `remove` recount only the affected keys and return a new index
    with materialized tables, so read cost does not grow with the number of updates.
    """

    min_length: int
    min_docs: int
    n_shards: int
    keys_per_shard: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_length: int = MIN_KEY_LENGTH,
        min_docs: int = MIN_DOCUMENTS,
        n_shards: int | None = None,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> LineIndex:
        """Create an empty index.

        `n_shards` defaults to a multiple of the shuffle partition count. Shards are split once their
        average size exceeds `keys_per_shard`.
        """
        if min(min_docs, keys_per_shard) < 1:
            raise ValueError("min_docs and keys_per_shard must be positive")
        tables = {
            name: create_empty_df(spark, DataType.fromDDL(schema))
            for name, schema in _TABLE_SCHEMAS.items()
        }
        n_shards = n_shards or SHARDS_PER_TASK * get_parallelism(tables["counts"])
        return cls(min_length, min_docs, n_shards, keys_per_shard, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads((Location(spark, path) / _SETTINGS_FILE).read_text())
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**{"keys_per_shard": KEYS_PER_SHARD, **settings}, **tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SCHEMAS
        }
        (Location(self.counts.sparkSession, path) / _SETTINGS_FILE).write_text(
            json.dumps(settings)
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """Return a new index that includes the lines of `docs`. Adding a document is idempotent."""
        return self._add_lines(_extract_keyed_lines(docs, self.min_length))._written()

    def remove(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the given documents, matched by `doc_id`. Unknown ids are ignored."""
        doc_ids = docs.select("doc_id")
        references = self.references.join(doc_ids, "doc_id", "left_anti")
        affected_keys = materialize(
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select("key")
            .distinct()
        )
        old_counts = self.counts.join(affected_keys, "key", "left_semi").select(
            "key", col("n_docs").alias("n_before")
        )
        new_counts = old_counts.join(
            _count_references(lookup_join(references, affected_keys, ["key"])),
            "key",
            "left",
        )
        return self._updated(references, new_counts.fillna(0, "n_docs"))._written()

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines with a repeated key from each `text`, except in the largest `doc_id` that contains the key.

        Adds `n_lines` (the original line count) and `n_dropped`. Lines are split on \\n. A null or empty text
        counts as one empty line and is left unchanged; texts are never truncated. Rows with a null id are not
        counted and keep all their lines. Rows with the same id count as one document, but lines are dropped per
        row. Other columns pass through unless they share a name with a new column. Empty input produces empty output.
        """
        return _remove_lines(
            docs,
            self._surplus_lines(
                materialize(_extract_keyed_lines(docs, self.min_length))
            ),
        )

    def _add_lines(self, lines: DataFrame) -> LineIndex:
        new_refs = materialize(
            lines.select("key", "doc_id")
            .distinct()
            .join(self.references, ["key", "doc_id"], "anti")
        )
        existing = self.counts.join(
            new_refs.select("key").distinct(), "key", "left_semi"
        )
        old_counts = existing.select(
            "key", col("n_docs").alias("n_before"), col("keeper").alias("keeper_before")
        )
        totals = {
            "n_docs": col("n_docs") + col("n_before"),
            "keeper": greatest("keeper", "keeper_before"),
        }
        new_counts = (
            _count_references(new_refs)
            .join(old_counts, "key", "left")
            .fillna(0, "n_before")
            .withColumns(totals)
        )
        return self._updated(self.references.unionByName(new_refs), new_counts)

    def _updated(self, references: DataFrame, new_counts: DataFrame) -> LineIndex:
        """Return a new index in which the count of each key in `new_counts` changes from `n_before` to `n_docs`."""
        new_counts = materialize(
            new_counts.select("key", "n_docs", "keeper", "n_before")
        )
        unchanged_counts = self.counts.join(new_counts, "key", "left_anti")
        counts = unchanged_counts.unionByName(
            new_counts.where(col("n_docs") > 0).drop("n_before")
        )
        is_repeated = col("n_docs") >= self.min_docs
        repeated_keys = counts.where(is_repeated).withColumn("enters", lit(True))
        split_factor = ceil(
            repeated_keys.count() / (self.n_shards * self.keys_per_shard)
        )
        if split_factor > 1:
            resharded = replace(
                self,
                n_shards=self.n_shards * split_factor,
                references=references,
                counts=counts,
            )
            return replace(
                resharded,
                filters=resharded._changed_filters(
                    self.filters.limit(0), repeated_keys
                ),
            )
        threshold_crossings = new_counts.where(
            is_repeated != (col("n_before") >= self.min_docs)
        )
        filters = self._changed_filters(
            self.filters, threshold_crossings.withColumn("enters", is_repeated)
        )
        overflowed = filters.where(col("slots").isNull())
        if not overflowed.isEmpty():
            repeated_keys = repeated_keys.join(
                overflowed, self._shard() == overflowed["shard"], "left_semi"
            )
            filters = filters.where(col("slots").isNotNull()).union(
                self._changed_filters(filters.limit(0), repeated_keys)
            )
        return replace(self, references=references, counts=counts, filters=filters)

    def _written(self) -> LineIndex:
        return replace(
            self, **{name: materialize(getattr(self, name)) for name in _TABLE_SCHEMAS}
        )

    def _changed_filters(self, filters: DataFrame, changes: DataFrame) -> DataFrame:
        shards = (
            self._located(changes.select("key", "enters"))
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
        )
        return materialize(
            shards.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _surplus_lines(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to drop for each affected text.

        Each filter is replicated across enough tasks to keep the number of keys probed per task bounded.
        """
        n_splits = lines.count() // (self.n_shards * self.keys_per_shard) + 1
        keys = self._located(lines.select("key").distinct()).withColumn(
            "part", pmod("hash", n_splits).cast("int")
        )
        filters = self.filters.withColumn(
            "part", explode(sequence(lit(0), lit(n_splits - 1)))
        )
        shards = keys.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part"))
        hits = shards.applyInArrow(_probe_filter, "key binary")
        repeated_keys = self.counts.where(col("n_docs") >= self.min_docs).join(
            hits, "key", "left_semi"
        )
        return (
            lookup_join(
                lines, materialize(repeated_keys.select("key", "keeper")), ["key"]
            )
            .where(col("doc_id") != col("keeper"))
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("line_no").alias("surplus"))
        )

    def _shard(self) -> Column:
        return pmod(F.hash("key"), self.n_shards)

    def _located(self, keys: DataFrame) -> DataFrame:
        return keys.withColumns({"shard": self._shard(), "hash": xxhash64("key")})


@leaves_only_result
def _find_duplicate_lines(docs: DataFrame, min_length: int, min_docs: int) -> DataFrame:
    lines = materialize(_extract_keyed_lines(docs, min_length))
    return (
        LineIndex.empty(docs.sparkSession, min_length, min_docs)
        ._add_lines(lines)
        ._surplus_lines(lines)
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _extract_keyed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line whose key meets `min_length`, with a 128-bit digest of the key.

    This runs in Python because `translate`, Spark's only way to lowercase just A-Z, is several times slower.
    """
    texts = docs.where(col("doc_id").isNotNull())
    texts = texts.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    hash_batch = partial(_hash_lines, min_length=min_length)
    schema = "doc_id bigint, text_hash bigint, line_no int, key binary"
    return texts.mapInArrow(
        lambda batches: map(hash_batch, split_text_batches(batches, 1 << 22)), schema
    )


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    rows = docs.drop("n_lines", "n_dropped").select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    with_lines = rows.join(
        hint_shuffle_hash(duplicate_lines), ["doc_id", "text_hash"], "left"
    ).withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "surplus")
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    return with_lines.select(
        col("row")
        .withField("text", coalesce(deduplicated_text, "row.text"))
        .alias("row"),
        size("lines").cast("long").alias("n_lines"),
        zeroifnull(array_size("surplus")).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _hash_lines(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    row_indices, line_numbers, digests = [], [], []
    for row_index, text in enumerate(
        batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    ):
        for line_no, line in enumerate(text.split(b"\n")):
            key = line.strip().lower()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                row_indices.append(row_index)
                line_numbers.append(line_no)
                digests.append(blake2b(key, digest_size=16).digest())
    lines = batch.select(["doc_id", "text_hash"]).take(
        pa.array(row_indices, pa.int32())
    )
    lines = lines.append_column("line_no", pa.array(line_numbers, pa.int32()))
    return lines.append_column("key", pa.array(digests, pa.binary()))


def _update_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """Apply inserts and deletes to one shard's filter. Returns null `slots` if the filter overflows."""
    if not len(changes):
        return filters
    hashes = changes["hash"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    if len(filters):
        cuckoo_filter = CuckooFilter(filters["slots"][0].as_py())
        cuckoo_filter.delete(hashes[~is_insert])
        slots = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(hashes[is_insert])
            else None
        )
    else:
        slots = CuckooFilter.of(hashes).to_bytes()
    return pa.table(
        {"shard": changes["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _probe_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(keys) or not len(filters):
        return pa.table({"key": pa.array([], pa.binary())})
    return keys.select(["key"]).filter(
        CuckooFilter(filters["slots"][0].as_py()).contains(keys["hash"].to_numpy())
    )
