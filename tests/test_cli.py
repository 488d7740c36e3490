"""End-to-end CLI tests, from store creation through export and restore."""

import pytest

from jobsieve.cli import main
from jobsieve.sources.store import read_jobs


def test_store_lifecycle_end_to_end(spark, sample_dir, tmp_path, capsys):
    store_path = str(tmp_path / "store")

    def run_cli(command, *args, exit_code=0):
        assert main([command, store_path, *map(str, args)], spark) == exit_code
        return "".join(capsys.readouterr())

    assert "is missing" in run_cli("status", exit_code=1)
    assert "no job store" in run_cli("summary", exit_code=1)
    assert "duplicates" in run_cli("crawl", sample_dir, "--export", tmp_path / "export")
    assert (tmp_path / "export/part-000000.csv").exists()
    assert "duplicates" in run_cli("ingest-cards", sample_dir)
    assert "saved" in run_cli("insert", sample_dir)
    n_jobs = read_jobs(spark, store_path).count()
    assert f"holds {n_jobs} jobs" in run_cli("status")
    assert str(n_jobs) in run_cli("count")
    assert "last_24h" in run_cli("summary", "--now", "2019-04-30")
    assert "empresa" in run_cli("preview")
    assert f"{n_jobs} jobs found" in run_cli("search", "%")
    assert f"{n_jobs} jobs exported" in run_cli(
        "report", tmp_path / "report", "--zone", "UTC"
    )
    run_cli("export", tmp_path / "export")
    run_cli("list", "--limit", 0, "--output", tmp_path / "listing")
    assert spark.read.parquet(str(tmp_path / "listing")).count() == n_jobs
    assert len(run_cli("list", "--limit", 0).split("\n")) == n_jobs + 2
    assert (
        main(["query", "views.count_jobs", sample_dir, "--store", store_path], spark)
        == 0
    )
    assert capsys.readouterr().out == f"n_jobs\n{n_jobs}\n"
    assert "2 buckets" in run_cli("compact", "--buckets", 2)
    assert (
        run_cli("count", "--since", "2019-01-01", "--before", "2020-01-01")
        == f"n_jobs\n{n_jobs}\n"
    )
    existing_job = (
        read_jobs(spark, store_path)
        .where("title rlike '^[A-Z]' and company rlike '^[A-Z]'")
        .first()
    )
    assert existing_job.job_hash in run_cli(
        "find",
        existing_job.source,
        f"{existing_job.title} ",
        existing_job.company.lower(),
    )
    statement = "SELECT count(*) AS n FROM jobs SEMI JOIN boards WHERE job_hash = job_hash(jobs.source, title, company)"
    assert run_cli("sql", statement, "--input", sample_dir) == f"n\n{n_jobs}\n"
    n_with_source = read_jobs(spark, store_path).where("source != ''").count()
    run_cli("clear")
    assert "is empty" in run_cli("status", exit_code=1)
    assert "rejected" in run_cli("restore", tmp_path / "export")
    assert read_jobs(spark, store_path).count() == n_with_source
    assert (
        spark.read.parquet(f"{store_path}/_rejected/records").count()
        == n_jobs - n_with_source
    )


def test_plan_and_query_commands(spark, sample_dir, capsys):
    assert (
        main(
            ["plan", sample_dir, "Mural Anil", "Full Stack", " ", "--pages", "2"], spark
        )
        == 0
    )
    assert (
        "https://www.mural-anil.example/vagas-de-full-stack?pagina=2"
        in capsys.readouterr().out
    )
    assert main(["query", "market.board_overlap", sample_dir], spark) == 0
    assert "mean_lag_seconds" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "market.nothing", sample_dir], spark)
