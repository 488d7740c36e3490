"""Locate and read public tokenizer files. Only the driver reads them; their contents are shipped with the tasks."""

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from jobsieve.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of `name` in `folder` (default: $TOKENIZER_DIR). A folder with no scheme is local to the driver."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder or URI that holds {name}"
        )
    return f"{folder.rstrip('/') if urlparse(folder).scheme else f'file://{os.path.abspath(folder)}'}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from any file system Spark can access. Raises `ValueError` if it is missing or too large."""
    file = Location(spark, path)
    if not file.is_file() or file.size() > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is no tokenizer file of at most {MAX_FILE_BYTES} bytes"
        )
    return file.read_bytes()
