"""Command-line interface: `jobsieve <command> ...`. Also runs under spark-submit."""

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import translate

from jobsieve import api
from jobsieve.functions.times import LOCAL_ZONE
from jobsieve.operators import exports, requests, views
from jobsieve.session import build_session
from jobsieve.sources import upkeep
from jobsieve.sources.csv_files import ExportError
from jobsieve.sources.files import Location
from jobsieve.sources.schemas import INPUT_SCHEMAS
from jobsieve.sources.scratch import temporary_scratch
from jobsieve.sources.store import JobStore, StoreError, read_jobs
from jobsieve.sources.store_status import check_store
from jobsieve.sources.tables import TableReader, using_store
from jobsieve.sql.functions import register_functions

Action = Callable[[SparkSession, argparse.Namespace], DataFrame | str]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        with temporary_scratch(spark):
            result = args.action(spark, args)
            if isinstance(result, str):
                print(result)
            elif args.output:
                result.write.parquet(args.output)
            else:
                _print_result(result if args.rows is None else result.limit(args.rows))
    except (StoreError, ExportError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _print_result(df: DataFrame) -> None:
    """Print all rows as tab-separated values, collecting one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    formatted_df = df.select(
        *(translate(df[name].cast("string"), "\t\r\n", "   ") for name in df.columns)
    )
    for row in formatted_df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list the result pages to fetch from a board for some keywords"""
    run_df = requests.create_run(spark, 1, args.board, args.keywords, args.pages)
    return requests.build_request_plan(
        run_df, TableReader(spark, args.input).read("boards")
    ).drop("run_id")


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """ingest captured pages, report each run, and optionally export the store"""
    if args.export:
        return api.crawl_and_export(spark, args.input, args.store, args.export).orderBy(
            "run_id"
        )
    return api.ingest_pages(spark, args.input, args.store).orderBy("run_id")


def _ingest_cards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """ingest ready-cut cards and report each run"""
    return api.ingest_cards(spark, args.input, args.store).orderBy("run_id")


def _insert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """insert submitted jobs as they are given"""
    return api.insert_jobs(
        spark, args.store, TableReader(spark, args.input).read("job_submissions")
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """add the jobs of CSV exports to the store, and report each file; damaged records go to STORE/_rejected"""
    files = exports.read_files(spark, args.csv)
    store = JobStore.create(spark, args.store)
    return exports.restore_exports(
        store, files, f"{store.location}/_rejected/records"
    ).orderBy("file_name")


def _status(spark: SparkSession, args: argparse.Namespace) -> str:
    """check the store; fails unless it holds jobs"""
    health = check_store(spark, args.store)
    if not health.ok:
        raise StoreError(f"the store at {args.store} is {health.status}")
    return f"the store at {args.store} holds {health.n_jobs} jobs"


def _list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list the newest jobs"""
    return api.get_latest_jobs(spark, args.store, args.limit, args.zone).orderBy(
        "place"
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show the twenty newest jobs as a compact table"""
    return views.preview(read_jobs(spark, args.store), zone=args.zone)


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """find jobs whose title or company contains a text"""
    matches = api.search(spark, args.store, args.keyword, args.source, args.zone)
    print(f"{matches.count} jobs found")
    return matches.rows.orderBy("place")


def _count(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """count the jobs, of one source or period or of all"""
    return api.count_jobs(spark, args.store, args.source, args.since, args.before)


def _find(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """look one job up by its board, title and company"""
    return api.find_job(spark, args.store, args.board, args.title, args.company)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a SQL statement over the store, named jobs, and any input tables"""
    register_functions(spark)
    if args.input:
        reader = TableReader(spark, args.input)
        for name in (
            name
            for name in INPUT_SCHEMAS
            if Location(spark, reader.path(name)).exists()
        ):
            reader.read(name).createOrReplaceTempView(name)
    read_jobs(spark, args.store).createOrReplaceTempView("jobs")
    return spark.sql(args.statement)


def _summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """count jobs overall, recently, per source and for the leading companies"""
    return api.summary(spark, args.store, args.now).orderBy(
        ["section", "place"], ascending=[False, True]
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> str:
    """export all jobs as CSV with UTC times"""
    return f"{api.export_csv(spark, args.store, args.folder)} jobs exported to {args.folder}"


def _report(spark: SparkSession, args: argparse.Namespace) -> str:
    """export all jobs for spreadsheets, with local times"""
    n_jobs = exports.export_report(read_jobs(spark, args.store), args.folder, args.zone)
    return f"{n_jobs} jobs exported to {args.folder}"


def _clear(spark: SparkSession, args: argparse.Namespace) -> str:
    """drop every job; ids are not used again"""
    JobStore.open(spark, args.store).clear()
    return f"cleared {args.store}"


def _compact(spark: SparkSession, args: argparse.Namespace) -> str:
    """rewrite the store by source, month and hash, so that lookups and ingests read and shuffle less"""
    store = JobStore.open(spark, args.store)
    store.reorganize(args.buckets)
    return f"{args.store} now has {store.version.n_buckets} buckets"


def _maintain(spark: SparkSession, args: argparse.Namespace) -> str:
    """merge the store's small batches or lay it out anew, but only if that is due; meant to run on a schedule"""
    store = JobStore.open(spark, args.store)
    stats = (
        upkeep.get_store_stats(store) if args.dry_run else upkeep.run_maintenance(store)
    )
    state = f"{stats.n_jobs} jobs, {stats.n_bytes} bytes, {stats.n_batches} batches, {stats.n_buckets or 'no'} buckets"
    return f"found {state}; {'due' if args.dry_run else 'done'}: {stats.due}"


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a ready-made query on a folder of tables"""
    with using_store(args.store):
        return args.query(spark, args.input)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"jobsieve.plans.{name.replace('.', ':')}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no query named {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "store": {"help": "location of the job store"},
        "query": {
            "type": _resolve_query,
            "help": "a function in jobsieve.plans, such as market.board_overlap",
        },
        "board": {"help": "the board's name in the table of boards"},
        "title": {"help": "the job's title, in any case and spacing"},
        "company": {"help": "the job's company, in any case and spacing"},
        "statement": {
            "help": "Spark SQL, which may call the functions of jobsieve.sql.functions"
        },
        "keywords": {"nargs": "+", "help": "words or phrases to search for"},
        "csv": {"help": "an export folder or a single CSV file"},
        "input": {"help": "folder that holds the input tables"},
        "folder": {
            "help": "folder for the CSV files; an earlier export there is replaced"
        },
        "keyword": {"help": "text to find; %% stands for any characters and _ for one"},
        "--export": {
            "metavar": "FOLDER",
            "help": "afterwards export the store to this folder",
        },
        "--pages": {
            "type": int,
            "default": requests.DEFAULT_PAGE_LIMIT,
            "help": "result pages per keyword",
        },
        "--source": {"help": "only jobs of exactly this source"},
        "--since": {
            "type": datetime.fromisoformat,
            "help": "only jobs stored at or after this UTC time",
        },
        "--before": {
            "type": datetime.fromisoformat,
            "help": "only jobs stored before this UTC time",
        },
        "--buckets": {
            "type": int,
            "help": "number of hash buckets; by default it follows the number of jobs",
        },
        "--dry-run": {"action": "store_true", "help": "only tell what is due"},
        "--input": {
            "help": "folder of input tables, which the statement can use under their names"
        },
        "--limit": {
            "type": int,
            "default": api.DEFAULT_LATEST_JOBS_LIMIT,
            "help": "number of jobs; 0 for all",
        },
        "--zone": {"default": LOCAL_ZONE, "help": "time zone of the times shown"},
        "--now": {
            "type": datetime.fromisoformat,
            "help": "end of the last 24 hours, in UTC",
        },
        "--store": {
            "help": "read the jobs from this store instead of the input folder"
        },
        "--rows": {"type": int, "help": "print only this many rows"},
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of printing"
        },
    }
    output_args = ["--rows", "--output"]
    commands: dict[str, tuple[Action, list[str]]] = {
        "plan": (_plan, ["input", "board", "keywords", "--pages", *output_args]),
        "crawl": (_crawl, ["store", "input", "--export", *output_args]),
        "ingest-cards": (_ingest_cards, ["store", "input", *output_args]),
        "insert": (_insert, ["store", "input", *output_args]),
        "restore": (_restore, ["store", "csv", *output_args]),
        "status": (_status, ["store"]),
        "list": (_list, ["store", "--limit", "--zone", *output_args]),
        "preview": (_preview, ["store", "--zone", *output_args]),
        "search": (_search, ["store", "keyword", "--source", "--zone", *output_args]),
        "count": (_count, ["store", "--source", "--since", "--before", *output_args]),
        "find": (_find, ["store", "board", "title", "company", *output_args]),
        "sql": (_sql, ["store", "statement", "--input", *output_args]),
        "summary": (_summary, ["store", "--now", *output_args]),
        "export": (_export, ["store", "folder"]),
        "report": (_report, ["store", "folder", "--zone"]),
        "compact": (_compact, ["store", "--buckets"]),
        "maintain": (_maintain, ["store", "--dry-run"]),
        "clear": (_clear, ["store"]),
        "query": (_query, ["query", "input", "--store", *output_args]),
    }
    parser = argparse.ArgumentParser(
        prog="jobsieve", description="Fill, query and export a store of job openings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
