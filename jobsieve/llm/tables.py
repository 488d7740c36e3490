"""Corpus tables, each stored as a `<name>.parquet` file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

TABLE_COLUMNS = {
    "documents": DOCUMENT_COLUMNS,
    "benchmark": ["item_id", "text"],
    "labels": ["doc_id", "quality"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's expected columns, keeping the data types from its Parquet schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet").select(
        TABLE_COLUMNS[name]
    )
