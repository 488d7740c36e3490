"""Health checks to run on a store before querying it."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsieve.sources.store import (
    READ_EXCEPTIONS,
    JobStore,
    MissingStoreError,
    StoreError,
)


class StoreStatus(NamedTuple):
    """`status` is 'missing', 'unreadable', 'empty' or 'populated'; only 'populated' is `ok`."""

    status: str
    n_jobs: int | None = None

    @property
    def ok(self) -> bool:
        return self.status == "populated"


def check_store(spark: SparkSession, location: str) -> StoreStatus:
    """Return a store's status without raising read errors or writing anything."""
    try:
        n_jobs = JobStore.open(spark, location).count()
    except MissingStoreError:
        return StoreStatus("missing")
    except (StoreError, *READ_EXCEPTIONS):
        return StoreStatus("unreadable")
    return StoreStatus("populated" if n_jobs else "empty", n_jobs)


def check_stores(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Run `check_store` on each named location and return one row per store."""
    statuses = {
        name: check_store(spark, location) for name, location in locations.items()
    }
    rows = [
        {"location": name, **status._asdict(), "ok": status.ok}
        for name, status in statuses.items()
    ]
    schema = pa.schema(
        {
            "location": pa.string(),
            "status": pa.string(),
            "n_jobs": pa.int64(),
            "ok": pa.bool_(),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
