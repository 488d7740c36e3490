from bisect import bisect_right
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when, xxhash64

from jobsieve.llm import queries
from jobsieve.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpora import documents
from tests.support import collect_rows, read_table_rows


def check_and_count_shard_rows(rows: list[dict]) -> Counter:
    """Assert that each shard's slots are contiguous and return the row count per shard."""
    shard_counts = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (s, slot) for s, n in shard_counts.items() for slot in range(n)
    }
    return shard_counts


def test_assignment_matches_sequential_bounded_load_hashing(spark, as_if_large):
    df = spark.range(1000).select(
        col("id").alias("doc_id"), when(col("id") % 3 > 0, col("id")).alias("host")
    )
    assigned = collect_rows(
        assign_shards(
            df.withColumn("hash", xxhash64("host")), 7, key="host", virtual_nodes=4
        )
    )
    ring_positions, owners = zip(*build_hash_ring(7, 4))
    capacities = [143] * 6 + [142]
    shard_counts = Counter()
    for row in sorted(
        assigned, key=lambda row: (row["host"] is not None, row["hash"], row["doc_id"])
    ):
        node = bisect_right(ring_positions, row["hash"])
        shard = next(
            owner
            for owner in owners[node:] + owners[:node]
            if shard_counts[owner] < capacities[owner]
        )
        assert (row["shard"], row["slot"]) == (shard, shard_counts[shard])
        shard_counts[shard] += 1
    assert shard_counts.total() == 1000


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_rows(assign_shards(df, n, slack=0.1).orderBy("doc_id"))
        for n in (20, 21)
    )
    assert max(check_and_count_shard_rows(before).values()) <= 1101
    assert (
        sum(a["shard"] != b["shard"] for a, b in zip(before, after)) < 1.5 * 20_000 / 21
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 1_000_000),
        *((n, "t") for n in range(3, 30)),
    ]
    docs = documents(spark, rows).withColumns(
        {"shard": lit("old"), "point": lit("mine"), "row": lit(0)}
    )
    assigned = assign_shards(docs, 3)
    assert sorted(check_and_count_shard_rows(collect_rows(assigned)).values()) == [
        10,
        11,
        11,
    ]
    write_shards(assigned, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [(row["slot"], row["point"]) for row in written] == [
        (slot, "mine") for slot in range(11)
    ]


def test_empty_input_produces_no_rows_or_shards(spark, tmp_path):
    assigned = assign_shards(documents(spark, []), 40)
    write_shards(assigned, f"{tmp_path}/shards")
    assert assigned.collect() == list(tmp_path.glob("shards/shard=*")) == []


def test_query_balances_shards_and_colocates_identical_texts(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.document_shards(spark, sample_dir))
    shards_by_text = defaultdict(set)
    assert check_and_count_shard_rows(rows) == dict.fromkeys(
        range(40), len(texts) // 40
    )
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, crc32(text))
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        shards_by_text[text].add(row["shard"])
    assert {len(shards) for shards in shards_by_text.values()} == {1}
