"""Register a job store as a view in the Spark catalog.

The view resolves the store's latest version at query time. Commits from any session or application are visible
immediately, and writers do not need to know about the view.
"""

from pyspark.sql import SparkSession

from jobsieve.functions.sql_text import quote_identifier
from jobsieve.sources import versions
from jobsieve.sources.files import Location, escaped
from jobsieve.sources.layout import (
    FILE_KEY_EXPR,
    MIXED_PARTITION_VALUE,
    SOURCE_GROUP_EXPR,
)
from jobsieve.sources.schemas import JOB_COLUMNS
from jobsieve.sources.store import JobStore
from jobsieve.sources.versions import MANIFEST

_COLUMNS = ", ".join(JOB_COLUMNS)


def create_jobs_table(
    spark: SparkSession, name: str, location: str, temporary: bool = False
) -> JobStore:
    """Create the store if needed, register it as the view `name`, and return it. An existing store keeps its rows.

    `name` is a SQL identifier, optionally schema-qualified. The view persists in the catalog, or is session-scoped
    if `temporary`. It is read-only: writes must go through the store, which enforces unique ids and hashes. In a
    partitioned store, a `source = '...'` predicate prunes the scan to that source's partitions.
    """
    store = JobStore.create(spark, location)
    root = Location(spark, Location(spark, location).absolute())
    query = (
        f"SELECT {_COLUMNS} FROM {_parquet_table_ref(escaped(root.path))}"
        if root.is_file()
        else _latest_snapshot_sql(root, store)
    )
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {name} AS {query}"
    )
    return store


def _latest_snapshot_sql(root: Location, store: JobStore) -> str:
    """Build the query for the store's latest snapshot.

    The history is listed once per use, so the listing includes the batches referenced by its latest manifest.
    """
    history_query = f"""
        SELECT {_COLUMNS}, file FROM history
        WHERE array_contains((SELECT collect_list(name) FROM batches), 'batch=' || batch)
          -- True of every job. It lets Spark turn a condition on the source into one on folders.
          AND (source_group = {MIXED_PARTITION_VALUE} OR source_group = {SOURCE_GROUP_EXPR.format("source")})"""
    inherited_queries = (
        f"""
        SELECT /*+ BROADCAST(batches) */ * FROM (SELECT {_COLUMNS}, {FILE_KEY_EXPR} AS file FROM {_parquet_table_ref(pattern)})
        SEMI JOIN batches ON is_inherited AND name = substring_index(file, '/', 1)"""
        for pattern in versions.get_inherited_file_globs(root, store.version)
    )
    return f"""
    WITH history AS (SELECT *, {FILE_KEY_EXPR} AS file FROM {_parquet_table_ref(escaped((root / versions.HISTORY_DIR).path))}),
    newest AS (
        SELECT from_json(max_by({MANIFEST}, version), 'batches array<string>, replaced_files array<string>') AS listed
        FROM history WHERE batch = '{MANIFEST}'
    ),
    batches AS (
        SELECT substring_index(path, '/', -1) AS name, NOT startswith(path, '{versions.HISTORY_DIR}/') AS is_inherited
        FROM (SELECT explode(listed.batches) AS path FROM newest)
    ),
    replaced AS (SELECT explode(listed.replaced_files) AS file FROM newest)
    SELECT /*+ BROADCAST(replaced) */ {_COLUMNS}
    FROM ({" UNION ALL ".join([history_query, *inherited_queries])}) ANTI JOIN replaced USING (file)"""


def _parquet_table_ref(pattern: str) -> str:
    return f"parquet.{quote_identifier(pattern)}"
