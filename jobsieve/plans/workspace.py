"""Scratch store for queries that modify the job store."""

from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.store import JobStore
from jobsieve.sources.tables import TableReader


def create_scratch_store(tables: TableReader) -> JobStore:
    """Create a store in scratch space, initialized as a copy of the `jobs` table."""
    return JobStore.create(
        tables.spark, scratch_path(tables.spark, "store"), copy_of=tables.path("jobs")
    )
