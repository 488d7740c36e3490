"""The job store: a Parquet table with atomic commits and unique job ids and hashes.

Writers use optimistic concurrency control. Each reads a snapshot and then tries to commit the next version (see
`versions`). On a conflict, the writer reloads the latest version and retries, so writes are serializable.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from jobsieve.sources import versions
from jobsieve.sources.constraints import (
    apply_insert_constraints,
    preserves_key_constraints,
)
from jobsieve.sources.files import Location
from jobsieve.sources.inserts import PendingInsert
from jobsieve.sources.layout import JobFilter, compute_bucket_count, scan_batches
from jobsieve.sources.schemas import JOB_COLUMNS, validate_jobs_schema
from jobsieve.sources.versions import StagedVersion, Version

SMALL_BATCH_BYTES = 1 << 30
MAX_ATTEMPTS = 32

READ_EXCEPTIONS = (PySparkException, Py4JJavaError, ValueError, TypeError, OSError)

Result = TypeVar("Result")

# Linear backoff with jitter: wait up to this long per failed attempt, so concurrent writers don't retry in lockstep.
_RETRY_DELAY_SECONDS = 0.1


class StoreError(RuntimeError):
    """The requested operation cannot be performed on the store."""


class MissingStoreError(StoreError):
    """The store's location does not exist."""


class ConcurrentWriteError(StoreError):
    """Every commit attempt conflicted with a concurrent writer. No changes were committed."""


class JobStore:
    """A handle to one version of the store. Each commit made through it advances it to the new version."""

    def __init__(
        self, root: Location, version: Version, max_attempts: int = MAX_ATTEMPTS
    ):
        self.spark = root.spark
        self.location = root.path
        self.max_attempts = max_attempts
        self._root, self._version = root, version

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, max_attempts: int = MAX_ATTEMPTS
    ) -> JobStore:
        """Open a store without writing anything. A plain Parquet jobs table is opened as version 0."""
        root = Location(spark, location)
        if not root.exists():
            raise MissingStoreError(f"no job store at {location}")
        try:
            version = versions.read_version(root)
            if version.number == 0 and version.last_id is None:
                sample_path = (
                    versions.batch_path(root, version.batches[0])
                    if version.batches
                    else root.path
                )
                validate_jobs_schema(spark.read.parquet(sample_path).schema)
            if len({*map(versions.batch_name, version.batches)}) < len(version.batches):
                raise ValueError("two of its files have the same name")
            return cls(root, version, max_attempts)
        except READ_EXCEPTIONS as error:
            raise StoreError(
                f"{location} does not hold a readable jobs table"
            ) from error

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, copy_of: str | None = None
    ) -> JobStore:
        """Open the store, creating it if it does not exist. An existing store or jobs table keeps its rows.

        A new store is either empty or a shallow clone of the store or jobs table at `copy_of`. The clone
        reads the source table's files without modifying them and writes all its changes to `location`.
        """
        root = Location(spark, location)
        initial_version = Version()
        if set(root.names()) - {versions.HISTORY_DIR} or versions.has_history(root):
            initial_version = cls.open(spark, location).version
        elif copy_of is not None:
            original = cls.open(spark, Location(spark, copy_of).absolute())
            initial_version = original.version._replace(
                number=0, batches=original._paths(original.version.batches), receipts={}
            )
        store = cls(root, initial_version)
        if not root.is_file():
            store.retrying(store._start_history)
        return store

    @property
    def version(self) -> Version:
        return self._version

    @property
    def last_id(self) -> int:
        """The high-water mark of job ids. Ids up to this value are never assigned again."""
        if self._version.last_id is None:
            self._version = self._version._replace(last_id=_get_max_id(self.read()))
        return self._version.last_id

    def read(self, job_filter: JobFilter = JobFilter()) -> DataFrame:
        """Return a snapshot of the jobs matching the filter. Later commits do not affect the DataFrame."""
        return self._scan(self._version.batches, job_filter).drop("file")

    def count(self) -> int:
        """Count the jobs directly from the data files."""
        return (
            JobStore(self._root, self._version._replace(n_buckets=None)).read().count()
        )

    def batch_bytes(self) -> dict[str, int]:
        """Return the on-disk size in bytes of each batch in this version."""
        batch_paths = zip(self._version.batches, self._paths(self._version.batches))
        return {batch: Location(self.spark, path).size() for batch, path in batch_paths}

    def move_on(self) -> None:
        """Refresh to the latest version. With retries disabled, the handle stays pinned and a stale write fails."""
        if (
            self.max_attempts > 1
            and (latest := versions.read_version(self._root)).number
            > self._version.number
        ):
            self._version = latest

    def retrying(self, operation: Callable[[], Result]) -> Result:
        """Run an operation that reads and writes through this handle, retrying on the latest version on conflict."""
        for attempt in range(1, self.max_attempts):
            with suppress(ConcurrentWriteError):
                return operation()
            time.sleep(random.uniform(0, attempt * _RETRY_DELAY_SECONDS))
            self._version = versions.read_version(self._root)
        return operation()

    def prepare_insert(
        self,
        candidates_df: DataFrame,
        order_by: Sequence[str],
        count_on: DataFrame | int | None = None,
    ) -> PendingInsert:
        """Find the new jobs and assign ids. Candidates need every stored column but `id` and may have extra columns."""
        return PendingInsert(self, candidates_df, order_by, count_on)

    def added_since(self, base_version: Version) -> DataFrame | None:
        """Return the jobs appended since `base_version`, or None if the changes were not append-only."""
        batches = self._version.added_since(base_version)
        return None if batches is None else self._scan(batches).drop("file")

    def added_with(self, receipt: tuple[str, int]) -> DataFrame:
        """Return the jobs from a writer's last insert if it was committed with this receipt, otherwise no rows."""
        sequence_number, batch = self._version.receipts.get(receipt[0], (None, None))
        return scan_batches(
            self._root,
            self._paths([batch] if sequence_number == receipt[1] else []),
            None,
        ).drop("file")

    def append(self, jobs_df: DataFrame) -> DataFrame:
        """Append rows with existing ids and hashes that pass `apply_insert_constraints`, and return its report."""
        validate_jobs_schema(jobs_df.select(JOB_COLUMNS).schema)

        def try_append() -> DataFrame:
            accepted_df, report_df = apply_insert_constraints(
                jobs_df.select(JOB_COLUMNS), self.read()
            )
            if (max_id := _get_max_id(accepted_df, None)) is not None:
                with self._draft() as staged:
                    staged.write("added", accepted_df, self._version.n_buckets)
                    last_id = self._version.last_id
                    self._publish(
                        staged,
                        last_id=None if last_id is None else max(last_id, max_id),
                    )
            return report_df

        return self.retrying(try_append)

    def rewrite(
        self,
        keys_df: DataFrame | None = None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        insert: PendingInsert | None = None,
        receipt: tuple[str, int] | None = None,
    ) -> None:
        """Rewrite the files containing any key in `keys_df` using `transform`, and apply `insert`, in one commit.

        Other files are untouched. The transform may delete rows and update values, but must not change ids or hashes.
        This makes a single attempt: call it inside `retrying`, together with the code that computes the keys.
        """
        if insert and insert.store is not self:
            raise StoreError("the insert was prepared through another handle")
        if insert:
            insert.catch_up()
        n_added = insert.count if insert else 0
        touched_files = (
            _collect_file_keys(
                self._scan(self._version.batches).join(
                    keys_df, keys_df.columns, "left_semi"
                )
            )
            if keys_df
            else []
        )
        if touched_files or n_added:
            with self._draft() as staged:
                base_version = (
                    self._replace_files(staged, touched_files, transform)
                    if touched_files
                    else self._version
                )
                if n_added:
                    staged.write("added", insert.rows, base_version.n_buckets)
                self._publish(
                    staged, base_version, receipt, last_id=self.last_id + n_added
                )

    def clear(self) -> None:
        """Truncate the table, preserving its layout and id sequence."""

        def try_clear() -> None:
            with self._draft() as staged:
                self._publish(
                    staged, last_id=self.last_id, batches=[], replaced_files=[]
                )

        self.retrying(try_clear)

    def compact(self, small_bytes: int = SMALL_BATCH_BYTES) -> None:
        """Compact the small batches created by frequent appends into one. Large batches are untouched."""

        def try_compact() -> None:
            small_batches = [
                batch
                for batch, n_bytes in self.batch_bytes().items()
                if n_bytes < small_bytes
            ]
            if len(small_batches) > 1:
                self._merge(small_batches, self._version.n_buckets)

        self.retrying(try_compact)

    def reorganize(self, n_buckets: int | None = None) -> None:
        """Rewrite the store partitioned by source and month and bucketed by hash (see `layout`).

        Later writes keep this layout. By default, the bucket count is derived from the job count.
        `upkeep` determines when a reorganization is due.
        """
        self.retrying(
            lambda: self._merge(
                self._version.batches, n_buckets or compute_bucket_count(self.count())
            )
        )

    def detach(self) -> None:
        """Rewrite all jobs so that a shallow clone no longer depends on the source table's files."""
        self.retrying(
            lambda: self._merge(self._version.batches, self._version.n_buckets)
        )

    def unused_batches(self) -> list[str]:
        """List batch directories not referenced by this version, for an operator to delete while no job is running."""
        active_names = set(map(versions.batch_name, self._version.batches))
        return [
            path
            for path in self._root.matches(versions.BATCHES_GLOB)
            if versions.batch_name(path) not in active_names
        ]

    def _replace_files(
        self,
        staged: StagedVersion,
        file_keys: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Stage the transformed rows of the given files and return the current version without those files."""
        stored_df = self._scan(self._version.batches)
        is_replaced = col("file").isin(file_keys)
        original_df = stored_df.where(is_replaced).drop("file")
        batch_dir = staged.write(
            "rewritten", transform(original_df), self._version.n_buckets
        )
        if not preserves_key_constraints(
            scan_batches(self._root, [batch_dir.path], None), original_df
        ):
            raise StoreError(
                "a rewrite may not repeat jobs, change their keys or empty a required field"
            )
        active_names = set(
            map(
                versions.batch_of_file,
                _collect_file_keys(stored_df.where(~is_replaced)),
            )
        )
        obsolete_batches = [
            batch
            for batch in self._version.batches
            if versions.batch_name(batch) not in active_names
        ]
        return self._version._replace(
            replaced_files=[*self._version.replaced_files, *file_keys]
        ).without(obsolete_batches)

    def _merge(self, batches: Sequence[str], n_buckets: int | None) -> None:
        """Merge the given batches. Concurrent appends do not force a restart: their batches are carried over."""
        with self._draft() as staged:
            merged_batches = []
            while True:
                if batches:
                    df = self._scan(batches).drop("file")
                    staged.write(
                        "rewritten",
                        df if n_buckets else df.hint("rebalance"),
                        n_buckets,
                    )
                merged_batches, base_version = [
                    *merged_batches,
                    *batches,
                ], self._version
                try:
                    return self._publish(
                        staged,
                        base_version.without(merged_batches),
                        n_buckets=n_buckets,
                    )
                except ConcurrentWriteError:
                    self._version = versions.read_version(self._root)
                    if (
                        added_batches := self._version.added_since(base_version)
                    ) is None:
                        raise
                    batches = (
                        [] if base_version.n_buckets == n_buckets else added_batches
                    )

    def _draft(self) -> AbstractContextManager[StagedVersion]:
        if self._root.is_file():
            raise StoreError(
                f"{self.location} is a single file; only a copy of it can be changed"
            )
        self._start_history()
        return versions.new_draft(self._root)

    def _start_history(self) -> None:
        """Commit a manifest of the store's initial files before any new files are written alongside them."""
        if self._version.number == 0:
            with versions.new_draft(self._root) as staged:
                self._publish(staged)

    def _publish(
        self,
        staged: StagedVersion,
        base_version: Version | None = None,
        receipt: tuple | None = None,
        **overrides,
    ) -> None:
        try:
            self._version = staged.publish(
                (base_version or self._version)._replace(**overrides), receipt
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} was changed by another writer"
            ) from error

    def _scan(
        self, batches: Sequence[str], job_filter: JobFilter = JobFilter()
    ) -> DataFrame:
        df = scan_batches(
            self._root, self._paths(batches), self._version.n_buckets, job_filter
        )
        replaced_files = self._version.replaced_files
        return df.where(~col("file").isin(*replaced_files)) if replaced_files else df

    def _paths(self, batches: Sequence[str]) -> list[str]:
        return [versions.batch_path(self._root, batch) for batch in batches]


def read_jobs(
    spark: SparkSession, location: str, job_filter: JobFilter = JobFilter()
) -> DataFrame:
    """Read matching jobs from a store or plain Parquet table. Raises `StoreError` if it is missing or unreadable."""
    return JobStore.open(spark, location).read(job_filter)


def _collect_file_keys(df: DataFrame) -> list[str]:
    return [row.file for row in df.select("file").distinct().collect()]


def _get_max_id(jobs_df: DataFrame, default: int | None = 0) -> int | None:
    return jobs_df.agg(coalesce(F.max("id"), lit(default))).first()[0]
