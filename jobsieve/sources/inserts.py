"""Insert new jobs into a store, using optimistic concurrency to handle concurrent writers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from jobsieve.operators.ordering import first_per_group, number_rows
from jobsieve.sources.constraints import has_required_fields
from jobsieve.sources.lookups import filter_new_jobs

if TYPE_CHECKING:
    from jobsieve.sources.store import JobStore


class PendingInsert:
    """An insert of the first occurrence of each job not yet in the store. Nothing is stored until `commit`.

    `rows` holds the `count` new jobs with their provisional ids, and `stored_before` is the snapshot they were
    deduplicated against. `sort_cols` determines the first occurrence, and ids are assigned consecutively in that
    order. A job is dropped if its first occurrence has a null source, title, company or hash. For `count_on`, see
    `filter_new_jobs`.
    """

    def __init__(
        self,
        store: JobStore,
        incoming_df: DataFrame,
        sort_cols: Sequence[str],
        count_on: DataFrame | int | None = None,
    ):
        self.store, self._order = store, sort_cols
        self._firsts = first_per_group(incoming_df, "job_hash", sort_cols)
        self._check(self._firsts, count_on=count_on)

    @property
    def rows(self) -> DataFrame:
        return self._new_jobs.rows

    @property
    def count(self) -> int:
        return self._new_jobs.count

    def commit(self, receipt: tuple[str, int] | None = None) -> DataFrame:
        """Insert the jobs and return them. Jobs that a concurrent writer inserted first are treated as duplicates.

        `receipt` is a (writer name, insert number) pair that lets `JobStore.added_with` find the jobs after a restart.
        """
        self.store.retrying(lambda: self.store.rewrite(insert=self, receipt=receipt))
        return self.rows

    def catch_up(self) -> None:
        """Deduplicate again and reassign ids if the store handle has advanced to another version.

        If the intervening commits were append-only, the pending jobs are checked against just the appended rows.
        A write conflict then requires no rescan of either the input or the store.
        """
        if self.store.version.number != self._base.number:
            appended_df = self.store.added_since(self._base)
            self._check(
                self.rows.drop("id") if appended_df else self._firsts, appended_df
            )

    def _check(
        self,
        incoming_df: DataFrame,
        appended_df: DataFrame | None = None,
        count_on: DataFrame | int | None = None,
    ) -> None:
        stored_df = self.store.read()
        new_jobs = filter_new_jobs(
            incoming_df, appended_df or stored_df, count_on
        ).where(has_required_fields())
        self._new_jobs = number_rows(
            new_jobs, self._order, "id", start=self.store.last_id + 1
        )
        self._base, self.stored_before = self.store.version, stored_df
