"""Builders for small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

_SYLLABLES = ["ba", "ko", "mi", "ré", "su", "ten", "vo", "zü", "la", "ne", "pi", "dor"]


def random_words(rng: Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_sentences(rng: Random, n_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(n_sentences)
    )


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENTS_SCHEMA, rows))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(EMBEDDINGS_SCHEMA, rows))


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to the smallest id in its connected component and the node's degree."""
    adjacency = {node: set() for node in ids}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }


def make_labelled_corpus(rng: Random, n_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Return documents and quality labels. Every third document is corrupted with all caps, symbols or repetition."""
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [word + rng.choice(["###", "$$$"]) for word in words],
        lambda words: words[:1] * len(words),
    ]
    docs, labels = [], []
    for doc_id in range(n_docs):
        text = random_sentences(rng, rng.randint(6, 20))
        is_high_quality = doc_id % 3 > 0
        docs.append(
            (
                doc_id,
                (
                    text
                    if is_high_quality
                    else " ".join(rng.choice(corruptions)(text.split()))
                ),
            )
        )
        labels.append((doc_id, int(is_high_quality)))
    return docs, labels
