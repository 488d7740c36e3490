"""Automatic table maintenance that adapts a store's layout as it grows.

A small store is fastest unpartitioned. A large one needs partitioning and bucketing (see `layout`), otherwise every
ingest scans and shuffles all of its hashes. The bucket count increases only once buckets exceed twice their target
size, so the store at least doubles between rewrites and the total data rewritten is less than twice its final size.
"""

from typing import Literal, NamedTuple

from jobsieve.sources import layout
from jobsieve.sources.store import SMALL_BATCH_BYTES, JobStore

MAX_UNORGANISED_JOBS = 1 << 22


class StoreStats(NamedTuple):
    """Size and file layout statistics for a store. `n_buckets` is None unless the store is bucketed."""

    n_jobs: int
    n_bytes: int
    n_batches: int
    n_small_batches: int
    n_buckets: int | None

    @property
    def due(self) -> Literal["reorganize", "compact", "nothing"]:
        """The maintenance action needed. A store that has shrunk keeps its buckets, as it is likely to grow again."""
        capacity = (
            2 * layout.JOBS_PER_BUCKET * self.n_buckets
            if self.n_buckets
            else MAX_UNORGANISED_JOBS
        )
        if self.n_jobs > capacity and layout.compute_bucket_count(self.n_jobs) > (
            self.n_buckets or 0
        ):
            return "reorganize"
        return "compact" if self.n_small_batches > 1 else "nothing"


def get_store_stats(store: JobStore) -> StoreStats:
    """Compute store statistics from file sizes and Parquet footers, without modifying the store."""
    batch_sizes = store.batch_bytes().values()
    n_small_batches = sum(n_bytes < SMALL_BATCH_BYTES for n_bytes in batch_sizes)
    return StoreStats(
        store.count(),
        sum(batch_sizes),
        len(batch_sizes),
        n_small_batches,
        store.version.n_buckets,
    )


def run_maintenance(store: JobStore) -> StoreStats:
    """Reorganize or compact the store if needed, and return its statistics from before maintenance.

    Job data is unchanged, streaming readers receive no duplicates, and other writers may insert concurrently.
    """
    stats = get_store_stats(store)
    if stats.due == "reorganize":
        store.reorganize(layout.compute_bucket_count(stats.n_jobs))
    elif stats.due == "compact":
        store.compact()
    return stats
