"""Corpus operators with their production settings, exposed as `(spark, data_dir)` queries over full tables.

Where an operator returns text, the query returns a hash of it so that runs can be compared cheaply.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.llm import (
    centroid_clusters,
    chat_threads,
    decontamination,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    piece_codec,
    quality,
    repeated_spans,
    sharding,
    token_alignment,
    vector_search,
)
from jobsieve.llm.batch_size import small_arrow_batches
from jobsieve.llm.tables import read_table
from jobsieve.llm.tokenizer_files import (
    BYTE_LEVEL_BPE_FILE,
    SENTENCEPIECE_FILE,
    tokenizer_path,
)
from jobsieve.sources.scratch import leaves_only_result, materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
N_SHARDS = 40
PASSAGE_WORDS = 51


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    return jaccard_join.jaccard_classes(
        read_table(spark, data_dir, "documents"), n_words=4, percent=85
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, with values quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    return vector_search.search_top_k(
        vector_search.build_approximations(vectors),
        vectors.where("vec_id % 50 = 0"),
        k=5,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in at least five documents, and hash each document's remaining text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    return chat_threads.format_chats(
        chat_threads.thread_messages(read_table(spark, data_dir, "conversations"))
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and check whether they decode back to the original text."""
    return piece_codec.encode(
        read_table(spark, data_dir, "documents"),
        piece_codec.default_model_path(),
        verify=True,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix of 150% of the corpus, with at most two copies each."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("n_copies")).alias("taken"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with `quality_model` and flag those held out from training."""
    score = quality_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, co-locating identical texts where capacity allows.

    `size` includes 16 bytes for the record header. The sharding invariant (`law`) is `rows`, so `grown_shard`
    is null: with bounded loads, the key alone does not determine a row's shard.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + 16).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
        lit("rows").alias("law"),
    )
    assigned = sharding.assign_shards(records, N_SHARDS, key="text_hash")
    return assigned.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_dedup.embedding_classes(read_table(spark, data_dir, "embeddings"))


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    `has_repeat` also flags documents with a repeated passage of more than 50 words that is too short to remove.
    In `kept_text`, a partially removed multi-byte character appears as U+FFFD.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = repeated_spans.remove_repeated_spans(
        docs, passage_words=PASSAGE_WORDS
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "has_repeat",
        make_valid_utf8(col("kept_bytes").cast("string")).alias("kept_text"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


@leaves_only_result
def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report how typical the alignment is."""
    paths = tokenizer_path(BYTE_LEVEL_BPE_FILE), tokenizer_path(SENTENCEPIECE_FILE)
    corpus = token_alignment.align_corpus(
        read_table(spark, data_dir, "documents"), *paths
    )
    hashed = corpus.documents.select(
        "row",
        sha2(token_alignment.format_alignment_groups("alignment"), 256).alias("digest"),
    )
    with small_arrow_batches(spark):
        digests = materialize(hashed)
    digest_or_empty = when(col("n_groups") > 0, col("digest")).otherwise("")
    return (
        corpus.agreement.join(digests, "row")
        .withColumn("groups_sha256", digest_or_empty)
        .drop("row", "digest")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 8 clusters with 10 iterations of k-means, with values quantized to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    centroids, assignments = centroid_clusters.cluster_embeddings(
        embeddings, n_clusters=8, width=64, seed=3
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return assignments.withColumn(
        "centroid_sha256", lit(digests).cast("array<string>")[col("cluster")]
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2
