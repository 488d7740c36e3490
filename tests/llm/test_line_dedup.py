from collections import Counter, defaultdict
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobsieve.llm.cuckoo import CuckooFilter
from jobsieve.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.llm.corpora import documents, random_sentences
from tests.support import get_executed_plan


def reference_line_dedup(rows: list[tuple], min_length: int, min_docs: int) -> Counter:
    def normalise(line: str) -> str:
        return "".join(
            char.lower() if "A" <= char <= "Z" else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= min_length:
                doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or canonical_doc_ids.get(normalise(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def outcome(result_df: DataFrame) -> Counter:
    return Counter(
        map(tuple, result_df.select("doc_id", "text", "n_lines", "n_dropped").collect())
    )


def test_line_dedup_matches_brute_force(spark, as_if_large):
    rng = Random(1)
    banner = "Ab" * 20
    accented = "é" * 39
    rare_line = "r" * 60
    variants = [
        banner,
        banner.upper(),
        f" \t{banner}\r",
        f"\xa0{banner}",
        accented,
        "É" * 40,
        "é" * 40,
        "",
    ]
    rows = [
        (n, "\n".join([random_sentences(rng, 1), *rng.choices(variants, k=4)]))
        for n in range(40)
    ]
    rows += [(50 + n, f"{rare_line}\n{rare_line}") for n in range(4)] + [
        (50, f"{rare_line}\n{rare_line}"),
        (None, f"{rare_line}\n{banner}"),
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, banner),
        (3, f"x\n{banner}"),
        (-1, f"{banner}\nshort\n" * 50_000),
        (99, banner),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"n_lines": lit("old"), "key": lit("mine"), "row": lit(1)}
    )
    result_df = drop_repeated_lines(docs_df)
    assert outcome(result_df) == reference_line_dedup(rows, 40, 5)
    assert result_df.columns == [
        *docs_df.drop("n_lines").columns,
        "n_lines",
        "n_dropped",
    ]


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng = Random(2)
    lines = [random_sentences(rng, 1) for _ in range(150)]
    first_batch = [(n, "\n".join(rng.sample(lines[:4], 3))) for n in range(5)]
    second_batch = [(n, "\n".join(rng.sample(lines, 20))) for n in range(5, 30)]
    index = LineIndex.empty(spark, min_length=10, min_docs=3, n_shards=2).add(
        documents(spark, first_batch)
    )
    index.add(documents(spark, first_batch[:2] + second_batch)).save(
        f"{tmp_path}/index"
    )
    full_index = LineIndex.load(spark, f"{tmp_path}/index")
    assert outcome(
        full_index.deduplicate(documents(spark, first_batch + second_batch))
    ) == reference_line_dedup(first_batch + second_batch, 10, 3)

    remaining_rows = first_batch[1:] + second_batch[:12]
    pruned_index = full_index.remove(
        documents(spark, [first_batch[0], *second_batch[12:], (777,)])
    )
    assert outcome(
        pruned_index.deduplicate(documents(spark, remaining_rows))
    ) == reference_line_dedup(remaining_rows, 10, 3)

    empty_index = pruned_index.remove(documents(spark, remaining_rows))
    assert empty_index.counts.isEmpty()
    assert not any(any(row.slots) for row in empty_index.filters.collect())


def test_updates_keep_plan_size_constant_and_split_full_shards(spark):
    def get_plan_size() -> int:
        return sum(
            get_executed_plan(df).count("\n")
            for df in (index.references, index.counts, index.filters)
        )

    rng = Random(3)
    lines = [random_sentences(rng, 1) for _ in range(40)]
    rows = [(n, "\n".join(rng.sample(lines, 12))) for n in range(12)]
    index = LineIndex.empty(spark, 10, 2, n_shards=1, keys_per_shard=10).add(
        documents(spark, rows[:3])
    )
    initial_plan_size = get_plan_size()
    for step in (1, 2, 3):
        index = index.add(documents(spark, rows[3 * step : 3 * step + 3])).remove(
            documents(spark, [rows[step - 1]])
        )
    assert get_plan_size() == initial_plan_size and index.n_shards > 2
    assert outcome(
        index.deduplicate(documents(spark, rows[3:]))
    ) == reference_line_dedup(rows[3:], 10, 2)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_cuckoo_filter_retains_members_after_evictions_and_deletions():
    members, non_members = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 7500))
    cuckoo = CuckooFilter.of(members[:2048])
    assert len(cuckoo.to_bytes()) == 2 * 8192
    assert cuckoo.insert(members[2048:])
    assert cuckoo.contains(members).all()
    assert cuckoo.contains(non_members).sum() < 10
    cuckoo.delete(members[::2])
    assert CuckooFilter(cuckoo.to_bytes()).contains(members[1::2]).all()
    assert cuckoo.contains(members[::2]).sum() < 10
    assert not cuckoo.insert(non_members)
