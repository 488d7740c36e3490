import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from jobsieve.llm import queries
from jobsieve.llm.piece_codec import PieceCodec, decode, default_model_path, encode
from jobsieve.llm.tokenizer_files import SENTENCEPIECE_FILE
from jobsieve.llm.piece_lattice import Lattice, BoundedCache
from tests.llm.corpora import documents, random_sentences
from tests.support import get_executed_plan, collect_rows, read_table_rows

# Synthetic user-defined pieces. Some share a prefix, overlap, or contain a word boundary marker or a newline.
USER_PIECES = ["<turn>", "<turn>>", "n><", "cabb", "▁<<<<", "\n\n"]
MARKER_PARTS = [
    "<turn>",
    "<tur",
    "n>",
    "<",
    "<<",
    ">",
    "ca",
    "b",
    "ab",
    "the",
    " ",
    "\n",
]


def build_unigram_model(extra_piece: str = "ba") -> bytes:
    """Build a serialised unigram model with a synthetic vocabulary."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    spec.normalizer_spec.name = "identity"
    spec.pieces.add(piece="<unk>", type=spec.SentencePiece.UNKNOWN)
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.25,
        "c": -4,
        "ab": -4.5,
        "bc": -3.75,
        "▁a": -4,
        "abc": -8,
        "cca": -5,
        "aa": -6,
    }
    for piece, score in {**scores, extra_piece: -7}.items():
        spec.pieces.add(piece=piece, score=score)
    return spec.SerializeToString()


def with_user_pieces(model: bytes) -> bytes:
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    for piece in USER_PIECES:
        spec.pieces.add(piece=piece, type=spec.SentencePiece.USER_DEFINED)
    return spec.SerializeToString()


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / SENTENCEPIECE_FILE).read_bytes()


@pytest.fixture(
    scope="module",
    params=["bpe", "unigram", "bpe with user pieces", "unigram with user pieces"],
)
def codecs(request, bpe_model) -> tuple[PieceCodec, SentencePieceProcessor]:
    model = bpe_model if request.param.startswith("bpe") else build_unigram_model()
    if request.param.endswith("user pieces"):
        model = with_user_pieces(model)
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("abc ") | st.text("the ing;\r\n\t▁é😀1") | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    [(_, ids)] = codec.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids.to_arrow()).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKER_PARTS)).map("".join), min_size=1, max_size=4
    )
)
def test_texts_with_user_defined_pieces_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    [(_, ids)] = codec.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids.to_arrow()).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_shared_prefix_is_scored_once(monkeypatch):
    lattice = Lattice({"a": -1.0, "b": -1.0, "c": -1.0}, is_bpe=False)
    cache_misses = []
    monkeypatch.setattr(
        BoundedCache,
        "__missing__",
        lambda cache, key: cache_misses.append(key) or cache._compute(key),
    )
    assert list(lattice.best_paths(["aaaa", "aaaab", "aaac"])) == [
        [*"aaaa"],
        [*"aaaab"],
        [*"aaac"],
    ]
    assert sum(isinstance(key, tuple) for key in cache_misses) == 6


def test_edge_case_texts_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        "\n\ttab\r\n",
        "\x00😀中",
        "x" * 100_000,
        random_sentences(Random(0), 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    docs_df = documents(spark, rows).withColumn("token_ids", lit("mine"))
    encoded_df = encode(
        docs_df.coalesce(1), default_model_path(), verify=True, chunk_bytes=1000
    )
    decoded_rows = collect_rows(decode(encoded_df, default_model_path()))
    assert [(row["doc_id"], row["text"]) for row in decoded_rows] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in decoded_rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [(None,), ([],), ([1, 2],), ([None],), ([-1],), ([32_000],), ([3 + 0xFF],)]
    decoded_df = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), default_model_path()
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_query_matches_sentencepiece_without_shuffle(spark, sample_dir, bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    result_df = queries.encoded_documents(spark, sample_dir)
    expected = {
        doc["doc_id"]: reference.encode(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    assert {
        row["doc_id"]: row["token_ids"]
        for row in collect_rows(result_df)
        if row["round_trip"]
    } == expected
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        decode(
            encode(documents(spark, []), default_model_path()), default_model_path()
        ).collect()
        == []
    )


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        PieceCodec(build_unigram_model("a▁b"))
