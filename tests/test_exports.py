"""Tests for the byte-level content of CSV exports and for overwriting and restoring them."""

import csv
import io
from random import Random

import pytest

from jobsieve.operators import exports, ingest
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.csv_files import ExportError
from jobsieve.sources.files import Location
from jobsieve.sources.store import JobStore
from jobsieve.sources.tables import TableReader
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    job,
    collect_rows,
    read_table_rows,
)

HEADER = "Fonte,Título,Empresa,Link,Data\r\n"


def read_csv_bodies(directory, header=HEADER):
    """Return the content of each part file without its header, sorted by file name."""
    contents = [
        path.read_bytes().decode() for path in sorted(directory.glob("part-*.csv"))
    ]
    assert contents and all(content.startswith(header) for content in contents)
    return [content.removeprefix(header) for content in contents]


def expected_records(jobs):
    newest_first = sorted(
        jobs,
        key=lambda row: (
            -(row["created_at"] or at("1970-01-01")).timestamp(),
            row["id"],
        ),
    )
    buffer = io.StringIO()
    for row in newest_first:
        created_at = row["created_at"] and f"{row['created_at']:%Y-%m-%d %H:%M:%S}"
        csv.writer(buffer).writerow(
            [row["source"], row["title"], row["company"], row["link"], created_at]
        )
    return buffer.getvalue()


def test_concatenated_part_files_match_csv_module_byte_for_byte(
    spark, odd_dir, tmp_path, as_if_large
):
    exports.export_csv(TableReader(spark, odd_dir).read("jobs"), tmp_path)
    assert len(read_csv_bodies(tmp_path)) > 1
    assert "".join(read_csv_bodies(tmp_path)) == expected_records(
        read_table_rows(odd_dir, "jobs")
    )


def test_special_characters_round_trip(spark, tmp_path):
    rng = Random(5)
    columns = ("source", "title", "company", "link")
    rows = [
        {
            column: "".join(rng.choices('a ,"\r\n\t\\#\x00\ufeff', k=rng.randrange(5)))
            for column in columns
        }
        for _ in range(3000)
    ]
    exports.export_csv(
        make_input_df(
            spark, "jobs", [{"id": job_id, **row} for job_id, row in enumerate(rows)]
        ),
        tmp_path,
    )
    assert_same_rows(
        collect_rows(exports.read_export(spark, str(tmp_path))),
        [{**row, "created_at": ""} for row in rows],
    )


def test_restore_counts_every_record_and_quarantines_malformed_ones(spark, tmp_path):
    # The malformed records are synthetic.
    timestamp = "2019-01-02 00:00:00"
    malformed = [
        "s,cut of",
        f"s;a;x;;{timestamp}",
        f",no source,x,,{timestamp}",
        "s,t,x,,2019-02-30 00:00:00",
        f's,"open,x,,{timestamp}',
    ]
    valid = [
        "s,a,x,/a,2019-01-01 00:00:00",
        "s,undated,x,,",
        f's,"b,\r\n""c""",x,,{timestamp}',
        f"s,A ,x,,{timestamp}",
    ]
    files = {
        "old backup": "\n".join([HEADER.strip(), *malformed, "", *valid]),
        "marked.CSV": f"\ufeff{HEADER}s,d,x,,{timestamp}\r\n{HEADER}",
        "report.csv": f"{exports.REPORT_HEADER}\r\ns,local,x,,{timestamp}\r\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    store = JobStore.create(spark, tmp_path / "store")
    quarantine_path = str(tmp_path / "quarantine")
    for expected_counts in (
        [(True, 1, 0, 0), (True, 3, 1, 5)],
        [(True, 0, 1, 0), (True, 0, 4, 5)],
    ):
        report_df = exports.restore_exports(
            store, exports.read_files(spark, tmp_path / "in"), quarantine_path
        )
        assert [row[1:] for row in report_df.orderBy("file_name").collect()] == [
            *expected_counts,
            (False, 0, 0, 2),
        ]
    assert [row.title for row in store.read().orderBy("id").collect()] == [
        "a",
        'b,\r\n"c"',
        "d",
        "undated",
    ]
    assert spark.read.parquet(quarantine_path).count() == 7


def test_reading_export_interrupted_between_renames_raises(
    spark, tmp_path, monkeypatch
):
    jobs_df = make_input_df(spark, "jobs", [job(1, "a")])
    original_move_to = Location.move_to

    def fail_on_csv_move(file, target, replace=False):
        if target.path.endswith(".csv"):
            raise InterruptedError
        original_move_to(file, target, replace)

    exports.export_csv(jobs_df, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_csv_move)
        exports.export_csv(jobs_df, tmp_path)
    for read in (exports.read_export, exports.read_files):
        with pytest.raises(ExportError, match="incomplete"):
            read(spark, str(tmp_path))


def test_empty_store_exports_header_only(spark, tmp_path):
    exports.export_csv(
        JobStore.create(spark, tmp_path / "store").read(), tmp_path / "export"
    )
    assert read_csv_bodies(tmp_path / "export") == [""]


def test_smaller_export_overwrites_all_records_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path, as_if_large
):
    (tmp_path / "notes.csv").write_text("mine")
    exports.export_csv(TableReader(spark, odd_dir).read("jobs"), tmp_path)
    exports.export_csv(make_input_df(spark, "jobs", [job(1, "only")]), tmp_path)
    assert "".join(read_csv_bodies(tmp_path)) == expected_records([job(1, "only")])
    assert [
        row.title for row in exports.read_export(spark, str(tmp_path)).collect()
    ] == ["only"]
    assert (tmp_path / "notes.csv").read_text() == "mine"
    assert [path.name for path in tmp_path.glob("_*")] == ["_export.json"]


def test_report_limits_rows_per_file_and_uses_given_time_zone(spark, tmp_path):
    jobs = [
        job(day, f"t{day}", created_at=at(f"2019-01-{day:02} 23:00:00"))
        for day in range(1, 26)
    ]
    assert (
        exports.export_report(
            make_input_df(spark, "jobs", jobs), tmp_path, "Asia/Tokyo", rows_per_file=2
        )
        == 25
    )
    file_lines = [
        body.splitlines()
        for body in read_csv_bodies(
            tmp_path, "\ufeffFonte,Título,Empresa,Link,Data Criação\r\n"
        )
    ]
    assert max(map(len, file_lines)) == 2
    assert sum(file_lines, []) == [
        f"Mural Anil,t{n},Acme,,2019-01-{n + 1:02} 08:00:00" for n in range(25, 0, -1)
    ]


def test_monthly_export_rewrites_only_changed_partitions(
    spark, odd_dir, tmp_path, as_if_large
):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.glob("*/*.csv")}

    store = create_scratch_store(TableReader(spark, odd_dir))
    assert "undated" in exports.update_monthly_export(store.read(), tmp_path)
    mtimes_before = get_mtimes()
    submission = {
        "submission_id": 1,
        "source": "s",
        "title": "t",
        "company": "c",
        "submitted_at": at("2019-02-10"),
    }
    ingest.insert_jobs(store, make_input_df(spark, "job_submissions", [submission]))
    assert exports.update_monthly_export(store.read(), tmp_path) == ["2019-02"]
    assert exports.update_monthly_export(store.read(), tmp_path) == []
    assert {
        path.parent.name
        for path, mtime in get_mtimes().items()
        if mtimes_before.get(path) != mtime
    } == {"2019-02"}
    jobs_by_month = {}
    for row in collect_rows(store.read()):
        jobs_by_month.setdefault(
            f"{row['created_at']:%Y-%m}" if row["created_at"] else "undated", []
        ).append(row)
    actual = {
        month_dir.name: "".join(read_csv_bodies(month_dir))
        for month_dir in tmp_path.iterdir()
        if month_dir.is_dir()
    }
    assert actual == {
        month: expected_records(jobs) for month, jobs in jobs_by_month.items()
    }
    store.clear()
    exports.update_monthly_export(store.read(), tmp_path)
    assert exports.read_export(spark, str(tmp_path)).isEmpty()


def test_rejected_lines_are_quarantined_once(spark, odd_dir, tmp_path):
    reader = TableReader(spark, odd_dir)
    store = JobStore.create(spark, tmp_path / "store")
    for _ in range(2):
        outcomes_df = exports.import_exports(
            store, reader.read("export_lines"), str(tmp_path / "quarantine")
        )
    rejected_ids = {
        row.line_id for row in outcomes_df.where("outcome = 'rejected'").collect()
    }
    expected = [
        line
        for line in read_table_rows(odd_dir, "export_lines")
        if line["line_id"] in rejected_ids
    ]
    assert expected
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))), expected
    )
    links = {row.link for row in store.read().collect()}
    assert None in links and "" not in links


@pytest.mark.parametrize("n_jobs", [0, 50])
def test_export_returns_row_count_without_count_action(
    spark, tmp_path, monkeypatch, n_jobs
):
    jobs_df = (
        make_input_df(spark, "jobs", [job(job_id, str(job_id)) for job_id in range(50)])
        .repartition(3)
        .where(f"id < {n_jobs}")
    )
    monkeypatch.setattr(type(jobs_df), "count", None)
    assert (
        exports.export_report(jobs_df, tmp_path / "report", rows_per_file=7) == n_jobs
    )
    assert exports.export_csv(jobs_df, tmp_path / "export") == n_jobs
