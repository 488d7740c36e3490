import os
import re
from base64 import b64decode
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobsieve.llm import merge_path, queries, tokenizer_pair
from jobsieve.llm.token_alignment import align_corpus
from jobsieve.llm.tokenizer_files import (
    BYTE_LEVEL_BPE_FILE,
    SENTENCEPIECE_FILE,
    tokenizer_path,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    random_sentences,
    table,
    write_tables,
)
from tests.support import collect_rows, read_table_rows


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def libraries() -> tuple:
    """Load both tokenizers with their upstream libraries, plus A's ID-to-bytes mapping from its tiktoken ranks file."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_file(BYTE_LEVEL_BPE_FILE)))
    tokenizer_a.encode_special_tokens = True
    ranks = map(
        bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    a_bytes_by_id = {int(rank): b64decode(token) for token, rank in ranks}
    return (
        tokenizer_a,
        a_bytes_by_id,
        SentencePieceProcessor(model_file=str(tokenizer_file(SENTENCEPIECE_FILE))),
    )


def reference_tokens(text: str | None) -> tuple[list, list]:
    """Encode the full text with tokenizers A and B and return (token ID, bytes) pairs for each."""
    tokenizer_a, a_bytes_by_id, tokenizer_b = libraries()

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    encodings = (
        [
            (token_id, a_bytes_by_id[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text or "")
        ],
    )
    is_lossless = text and all(
        b"".join(data for _, data in tokens) == f" {text}".encode()
        for tokens in encodings
    )
    return encodings if is_lossless else ([], [])


def reference_alignment(text: str | None) -> dict:
    """Compute alignment groups and links from the pair of tokens covering each byte."""
    a, b = reference_tokens(text)
    token_index_per_byte = (
        [index for index, (_, data) in enumerate(tokens) for _ in data]
        for tokens in (a, b)
    )
    links = [link for link, _ in groupby(zip(*token_index_per_byte))]
    groups = []
    prev_link = (-1, -1)
    for i, j in links:
        groups += (
            [{"a_ids": [], "b_ids": []}]
            if i != prev_link[0] and j != prev_link[1]
            else []
        )
        groups[-1]["a_ids"] += [a[i][0]] if i != prev_link[0] else []
        groups[-1]["b_ids"] += [b[j][0]] if j != prev_link[1] else []
        prev_link = i, j
    pairs = [(a[i][0], b[j][0]) for i, j in links]
    return {
        "groups": groups,
        "links": [{"a": i, "b": j} for i, j in links],
        "pairs": pairs,
        "sizes": (len(a), len(b)),
    }


def reference_agreement(alignments: list[dict]) -> tuple[list[tuple], set[tuple]]:
    counts = Counter(
        pair for alignment in alignments for pair in set(alignment["pairs"])
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    doc_stats = [
        (
            *alignment["sizes"],
            len(alignment["groups"]),
            len(alignment["links"]),
            sum(counts[pair] == max_counts[pair[0]] for pair in alignment["pairs"]),
            sum(counts[pair] for pair in alignment["pairs"]),
        )
        for alignment in alignments
    ]
    return doc_stats, {
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


@pytest.mark.parametrize("max_broadcast_pairs", [0, 40, 1 << 20])
def test_alignments_and_counts_match_brute_force(
    spark, as_if_large, max_broadcast_pairs
):
    rng = Random(0)
    texts = [
        None,
        "",
        " ",
        "\n",
        "a",
        "  two  spaces ",
        "word▁mark",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "\x00",
    ]
    texts += [
        "日本語のテキスト 🙂👍🏽",
        "tab\t \tand\u00a0 \u2003 x\r\n\r\n y",
        "it's 1234567 don't",
        "=" * 3000,
    ]
    texts += [
        random_sentences(rng, 6000),
        *(random_sentences(rng, rng.randint(1, 6)) for _ in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a"), (4, "another")]
    docs = documents(spark, rows).withColumns({"row": lit("mine"), "a": lit("mine")})
    corpus = align_corpus(
        docs,
        tokenizer_path(BYTE_LEVEL_BPE_FILE),
        tokenizer_path(SENTENCEPIECE_FILE),
        max_broadcast_pairs,
    )
    references = [reference_alignment(text) for _, text in rows]
    doc_stats, pair_counts = reference_agreement(references)
    aligned = {row["row"]: row["alignment"] for row in collect_rows(corpus.documents)}
    actual = [
        (*rest, aligned[row_id]["groups"], aligned[row_id]["links"])
        for row_id, *rest in corpus.agreement.collect()
    ]
    expected = [
        (row[0], *stats, ref["groups"], ref["links"])
        for row, stats, ref in zip(rows, doc_stats, references)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert set(map(tuple, corpus.pair_counts.collect())) == pair_counts


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    def hash_groups(groups: list[dict]) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group.values())
            for group in groups
        )
        return serialized and sha256(serialized.encode()).hexdigest()

    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ] + [(-1, None), (-2, "▁")]
    references = [reference_alignment(text) for _, text in rows]
    expected = [
        (row[0], *stats, hash_groups(ref["groups"]))
        for row, stats, ref in zip(rows, reference_agreement(references)[0], references)
    ]
    result = queries.aligned_tokens(
        spark, write_tables(tmp_path, documents=table(DOCUMENTS_SCHEMA, rows))
    )
    assert result.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_query_handles_empty_table_and_null_text(spark, tmp_path, rows):
    result = queries.aligned_tokens(
        spark, write_tables(tmp_path, documents=table(DOCUMENTS_SCHEMA, rows))
    )
    assert list(map(tuple, result.collect())) == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_missing_tokenizer_fails_fast(spark, tmp_path, monkeypatch):
    with pytest.raises(ValueError, match="no tokenizer file"):
        align_corpus(
            documents(spark, []),
            f"{tmp_path}/absent.json",
            tokenizer_path(SENTENCEPIECE_FILE),
        )
    assert (
        tokenizer_path("b.model", "hdfs://host/models/") == "hdfs://host/models/b.model"
    )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.aligned_tokens(spark, str(tmp_path))


@cache
def own_tokenizers() -> tuple:
    model_a, model_b = (
        tokenizer_file(name).read_bytes()
        for name in (BYTE_LEVEL_BPE_FILE, SENTENCEPIECE_FILE)
    )
    return tokenizer_pair.ByteLevelTokenizer(model_a), tokenizer_pair.PieceTokenizer(
        model_b
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("   \n\n\t\r\x1c\x85\u00a0\u180e\u2003\u3000▁ast'é1.«—日", max_size=12),
        min_size=1,
        max_size=9,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    [(_, a, b)] = tokenizer_pair.encode_both(*own_tokenizers(), pa.array(texts))
    for i, text in enumerate(texts):
        expected = [
            [token_id for token_id, _ in tokens] for tokens in reference_tokens(text)
        ]
        assert [a.at(i).tolist(), b.at(i).tolist()] == expected


def test_invalid_utf8_yields_no_tokens_without_affecting_other_texts():
    # The Latin-1 byte is synthetic test data.
    [(_, a, _)] = tokenizer_pair.encode_both(
        *own_tokenizers(), pa.array([b"caf\xe9 noir", b"noir"])
    )
    assert [a.at(0).tolist(), a.at(1).tolist()] == [
        [],
        [token_id for token_id, _ in reference_tokens("noir")[0]],
    ]


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 9))
def test_merge_path_finds_all_overlaps_and_groups_for_any_chunk_size(
    a_boundaries, b_boundaries, steps_per_chunk
):
    a, b = ([0, *sorted(boundaries), 40] for boundaries in (a_boundaries, b_boundaries))
    actual = merge_path.align(np.array(a[1:]), np.array(b[1:]), steps_per_chunk)
    overlaps = [
        (i, j)
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]
    assert list(zip(actual.a_tokens, actual.b_tokens)) == overlaps
    assert list(zip(actual.a_cuts, actual.b_cuts)) == [
        (a.index(end), b.index(end)) for end in sorted({*a} & {*b})
    ]
