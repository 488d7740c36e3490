"""A store's version history: one directory per version, committed with a single atomic rename.

    <store>/versions/version=<n>/batch=manifest/        one row of JSON describing the store's contents
    <store>/versions/version=<n>/batch=<kind>-<token>/  the jobs written by this commit; see `layout`

Readers never see or need to recover from a partial commit. If two writers start from the same version, only the
first can commit the next one. This requires a file system with atomic directory renames, such as a local file
system, HDFS or cloud storage with a hierarchical namespace.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from jobsieve.sources.files import Location, OwnedDirectory, escaped
from jobsieve.sources.layout import MIXED_PARTITION_PATH, write_batch
from jobsieve.sources.schemas import JOBS_SCHEMA

HISTORY_DIR = "versions"
MANIFEST = "manifest"
BATCHES_GLOB = f"{HISTORY_DIR}/version=*/batch=*-*"
ADDED_BATCHES_GLOB = f"{HISTORY_DIR}/version=*/batch=added-*"

# The manifest shares a batch's directory layout and job columns, so SQL can read the whole history as one table.
_MANIFEST_FILE = f"batch={MANIFEST}/{MIXED_PARTITION_PATH}/version.parquet"
_MANIFEST_SCHEMA = to_arrow_schema(JOBS_SCHEMA).append(pa.field(MANIFEST, pa.string()))
# Release 0.1 stored one JSON file per version in this directory.
_LEGACY_HISTORY_DIR = "_versions"


class Version(NamedTuple):
    """Metadata for one snapshot of a store. Version 0 is a table with no commits."""

    number: int = 0
    # Directories or single files, as paths relative to the store or absolute URIs.
    batches: Sequence[str] = ()
    # Id high-water mark. None until an id is assigned or a job is deleted; until then, use the maximum stored id.
    last_id: int | None = None
    # Keys of the files in `batches` that have been superseded by a rewrite.
    replaced_files: Sequence[str] = ()
    # None unless the store is bucketed.
    n_buckets: int | None = None
    # For each writer that requested a receipt: the sequence number of its last insert and the batch it added.
    receipts: Mapping[str, Sequence] = {}

    def added_since(self, base_version: Version) -> list[str] | None:
        """Return the batches appended since `base_version`, or None if the changes were not append-only."""
        is_append_only = {*base_version.batches} <= {*self.batches} and {
            *base_version.replaced_files
        } == {*self.replaced_files}
        if is_append_only and base_version.n_buckets == self.n_buckets:
            return self.without(base_version.batches).batches
        return None

    def without(self, batches: Sequence[str]) -> Version:
        """Return a copy of this version with the given batches removed."""
        removed_batches = set(batches)
        remaining_batches = [
            batch for batch in self.batches if batch not in removed_batches
        ]
        remaining_names = set(map(batch_name, remaining_batches))
        replaced_files = [
            file_key
            for file_key in self.replaced_files
            if batch_of_file(file_key) in remaining_names
        ]
        return self._replace(batches=remaining_batches, replaced_files=replaced_files)


class StagedVersion:
    """An uncommitted version in a hidden staging directory."""

    def __init__(self, root: Location, folder: OwnedDirectory):
        self._root = root
        self._folder = folder
        self._names = []

    def write(self, kind: str, jobs_df: DataFrame, n_buckets: int | None) -> Location:
        """Stage a batch and return its directory. Streaming readers only receive batches of kind 'added'."""
        self._names.append(f"batch={kind}-{uuid.uuid4().hex}")
        write_batch(jobs_df, self._folder / self._names[-1], n_buckets)
        return self._folder / self._names[-1]

    def publish(
        self, base_version: Version, receipt: tuple[str, int] | None = None
    ) -> Version:
        """Commit the staged batches on top of `base_version`. Raises `FileExistsError` on a write conflict."""
        version_dir = _version_dir(base_version.number + 1)
        batches = [
            *base_version.batches,
            *(f"{version_dir}/{name}" for name in self._names),
        ]
        receipts = (
            {**base_version.receipts, receipt[0]: [receipt[1], batches[-1]]}
            if receipt
            else base_version.receipts
        )
        version = base_version._replace(
            number=base_version.number + 1, batches=batches, receipts=receipts
        )
        (self._folder / _MANIFEST_FILE).write_bytes(_serialize_manifest(version))
        self._folder.become(self._root / version_dir)
        return version


@contextmanager
def new_draft(root: Location) -> Iterator[StagedVersion]:
    """Yield a staged version that is cleaned up on exit unless it has been committed."""
    with (root / HISTORY_DIR).staging() as staging_dir:
        yield StagedVersion(root, staging_dir)


def read_version(root: Location, newest: bool = True) -> Version:
    """Read a store's latest or earliest version. A plain Parquet table or an empty location is version 0."""
    if latest_number := _find_latest_version_number(root):
        return _deserialize_manifest(
            (
                root / _version_dir(latest_number if newest else 1) / _MANIFEST_FILE
            ).read_bytes()
        )
    if legacy_manifests := (root / _LEGACY_HISTORY_DIR).names():
        legacy_version = Version(
            **json.loads(
                (root / _LEGACY_HISTORY_DIR / legacy_manifests[-1]).read_text()
            )
        )
        return legacy_version._replace(
            number=0,
            batches=[
                file
                for batch in legacy_version.batches
                for file in _list_batch_files(root, batch)
            ],
        )
    if root.is_file():
        return Version(0, [root.absolute()])
    return Version(
        0,
        [
            file
            for name in root.names()
            if name != HISTORY_DIR
            for file in _list_batch_files(root, name)
        ],
    )


def has_history(root: Location) -> bool:
    """Return whether the location holds a versioned store rather than plain Parquet."""
    return (root / _version_dir(1)).exists() or (root / _LEGACY_HISTORY_DIR).exists()


def batch_path(root: Location, batch: str) -> str:
    return batch if ":/" in batch else f"{root.path}/{batch}"


def batch_name(batch: str) -> str:
    return batch.rpartition("/")[2]


def batch_of_file(file_key: str) -> str:
    """Return the `batch_name` of the batch that contains the file."""
    return file_key.partition("/")[0]


def get_inherited_file_globs(root: Location, version: Version) -> list[str]:
    """Return a small set of glob patterns matching the store's initial files that this version still references."""
    suffixes_by_parent: dict[str, list[str]] = {}
    for batch in (
        batch for batch in version.batches if not batch.startswith(f"{HISTORY_DIR}/")
    ):
        path = escaped(batch_path(root, batch))
        parent, *segments = (
            f"{path}/*/*".rsplit("/", 4) if "/batch=" in path else path.rsplit("/", 1)
        )
        suffixes_by_parent.setdefault(parent, []).append("/".join(segments))
    return [
        (
            f"{parent}/{{{','.join(suffixes)}}}"
            if suffixes[1:]
            else f"{parent}/{suffixes[0]}"
        )
        for parent, suffixes in suffixes_by_parent.items()
    ]


def _version_dir(number: int) -> str:
    return f"{HISTORY_DIR}/version={number:010d}"


def _find_latest_version_number(root: Location) -> int:
    """Find the latest version by exponential search. Version numbers are contiguous, so this takes O(log n) lookups."""

    def is_missing(number: int) -> bool:
        return not (root / _version_dir(number)).exists()

    upper_bound = next(filter(is_missing, (1 << exponent for exponent in count())))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _list_batch_files(root: Location, batch: str) -> list[str]:
    location = Location(root.spark, batch_path(root, batch))
    if location.is_file() or not location.exists():
        return [batch]
    return [
        file
        for name in location.names()
        for file in _list_batch_files(root, f"{batch}/{name}")
    ]


def _serialize_manifest(version: Version) -> bytes:
    sink = pa.BufferOutputStream()
    row = {MANIFEST: json.dumps(version._asdict())}
    pq.write_table(
        pa.Table.from_pylist([row], _MANIFEST_SCHEMA), sink, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def _deserialize_manifest(data: bytes) -> Version:
    return Version(
        **json.loads(
            pq.ParquetFile(pa.BufferReader(data)).read([MANIFEST])[MANIFEST][0].as_py()
        )
    )
