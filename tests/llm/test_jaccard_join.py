from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobsieve.llm.arrays import Lists, lengths_to_offsets, build_shingle_sets
from jobsieve.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from jobsieve.llm.set_skipping import BlockIndex, OverlapCache, similar_pairs
from tests.llm.corpora import (
    reference_connected_components,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import collect_rows


def shingles(text: str | None, n: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def is_similar(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def make_near_duplicate_texts(rng: Random) -> list[str | None]:
    """Generate tight and loose near-duplicate clusters, a chain of successive edits, templated texts and edge cases."""
    tight_base, loose_base, chain_words, long_base = (
        random_words(rng, n) for n in (150, 70, 80, 30_000)
    )
    texts = [apply_random_edits(rng, tight_base, rng.randint(0, 3)) for _ in range(60)]
    texts += [apply_random_edits(rng, loose_base, rng.randint(0, 3)) for _ in range(50)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(30)]
    lines = [random_words(rng, 25) for _ in range(5)]
    texts += [
        [*sum(rng.sample(lines, 3), []), *random_words(rng, rng.randint(0, 9))]
        for _ in range(50)
    ]
    texts += [random_words(rng, rng.randint(1, 90)) for _ in range(30)] + [
        long_base,
        apply_random_edits(rng, long_base, 300),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "oNE\x0b TWO\r\n",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 9,
        "x " * 50,
    ]
    return [*map(" ".join, texts), *edge_cases]


@pytest.mark.parametrize(
    ("n_words", "percent", "sets_per_block"), [(4, 85, 8), (2, 60, 512)]
)
def test_components_match_brute_force(
    spark, as_if_large, n_words, percent, sets_per_block
):
    texts = make_near_duplicate_texts(Random(n_words))
    rows = list(zip(Random(0).sample(range(-500, 500), len(texts)), texts))
    sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    expected = reference_connected_components(
        sets,
        (
            pair
            for pair in combinations(sets, 2)
            if is_similar(*map(sets.get, pair), percent)
        ),
    )
    result = collect_rows(
        jaccard_classes(documents(spark, rows), n_words, percent, sets_per_block)
    )
    assert len(result) == len(rows)
    assert {
        row["doc_id"]: (row["component_id"], row["n_links"]) for row in result
    } == expected
    assert all(row["n_shingles"] == len(sets[row["doc_id"]]) for row in result)


def test_dedup_keeps_first_doc_per_component_and_rows_with_nulls(spark):
    words = [f"w{number}" for number in range(14)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:12], words[3:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
        (4, None),
        (5, None),
    ]
    rows += [(6, full_text), (6, "short")]
    docs_df = documents(spark, rows).withColumns(
        {"component_id": lit("mine"), "size": lit(0)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "1",
        "1",
        "3",
        "4",
        "5",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


@given(
    st.lists(st.none() | st.text("abAB é\n\x00", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashing_shingles_preserves_overlap(texts, n_words):
    hashed = build_shingle_sets(pa.array(texts, pa.string()), n_words)
    for i, left_text in enumerate(texts):
        for j, right_text in enumerate(texts):
            shared = shingles(left_text, n_words) & shingles(right_text, n_words)
            assert np.isin(hashed.at(i), hashed.at(j)).sum() == len(shared)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12),
    st.sampled_from([50, 80, 100]),
)
def test_each_similar_pair_is_found_in_exactly_one_partition(sets, percent):
    prefixes = [
        sorted(members)[: (100 - percent) * len(members) // 100 + 1] for members in sets
    ]
    columns = {
        "shingles": [sorted(members) for members in sets],
        "lists": prefixes,
        "positions": [list(range(len(prefix))) for prefix in prefixes],
        "homes": [[member % 2 for member in prefix] for prefix in prefixes],
    }
    candidate_mask = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    match_counts = sum(
        similar_pairs(
            pa.table({**columns, "home": [partition] * len(sets)}),
            candidate_mask,
            percent,
        )
        for partition in (0, 1)
    )
    assert (
        match_counts
        == np.triu([[is_similar(a, b, percent) for b in sets] for a in sets], 1)
    ).all()


def test_index_applies_position_and_length_filters():
    sizes = np.array([100, 100, 100, 100, 200, 50])
    positions = np.array([0, 11, 12, 20, 0, 0])
    index = BlockIndex(
        Lists(np.zeros(6, int), np.arange(7)), positions, np.ones(6, bool), sizes, 80
    )
    assert len(index.entries(0)) == 2
    assert index.candidates(0, np.arange(6) > 0).tolist() == [1]


def test_overlaps_are_computed_incrementally_from_similar_set(monkeypatch):
    sets = [range(100), range(2, 101), [0, 1, *range(7, 105)]]
    cache = OverlapCache(
        Lists(
            np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
        )
    )
    assert cache.answer(0, np.array([2]), model=-1).tolist() == [95]
    lookup_counts, original_held = [], cache.held
    monkeypatch.setattr(
        cache,
        "held",
        lambda *args: lookup_counts.append(len(args[0]) * len(args[1]))
        or original_held(*args),
    )
    assert cache.answer(1, np.array([2]), model=0).tolist() == [94]
    assert sum(lookup_counts) == 3
