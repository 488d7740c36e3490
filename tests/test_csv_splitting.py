"""Tests that reading CSV files in parallel yields the same records as a sequential reader."""

import csv
import re
from random import Random

from pyspark.sql.functions import spark_partition_id

from jobsieve.operators import exports
from jobsieve.operators.csv_splitting import assemble_csv_records
from jobsieve.sources.store import JobStore
from tests.support import make_input_df, read_table_rows


def reference_split_records(text: str, n_fields: int) -> list[tuple[int, str]]:
    """Split text sequentially into (start line number, record) pairs, falling back to one line for malformed records."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
    matches = re.finditer(
        rf"{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}(?=\r?\n)|(?:[^\r\n]++|\r(?!\n))++",
        text + "\n",
    )
    return [(text.count("\n", 0, record.start()) + 1, record[0]) for record in matches]


def test_records_match_sequential_reader(spark, sample_dir, as_if_large):
    # Add deliberately malformed files to the sample backups: random quotes and chains of ambiguous record boundaries.
    rng = Random(1)
    texts = [
        row["content"] or "" for row in read_table_rows(sample_dir, "export_files")
    ]
    texts += [
        "".join(rng.choices(['"', ',"', '",', ",,", "a", "\n", "\r\n", "\r"], k=200))
        for _ in range(300)
    ]
    texts += ['"\n' + '",,,,\n' * n for n in range(6)] + [
        'a,"b\n\n""\n",,"c\nx,y,z,v,w\n",d\r\n'
    ]
    files = make_input_df(
        spark,
        "export_files",
        [{"file_id": file_id, "content": text} for file_id, text in enumerate(texts)],
    )
    lines = exports.split_files_into_lines(files)
    expected = [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in reference_split_records(text, 5)
    ]
    assert sum("\n" in record for _, _, record in expected) > 20
    assert (
        sorted(map(tuple, assemble_csv_records(lines, ["file_id"], 5).collect()))
        == expected
    )


def test_restores_large_multiline_csv_across_partitions(
    spark, tmp_path, as_if_large, set_conf
):
    rng = Random(2)
    fragments = [
        "a",
        ",",
        '"',
        "\n",
        "\r\n",
        "\n\n",
        "\ns,looks like a record,c,,2019-01-01 00:00:00\n",
    ]
    rows = [
        (
            "s",
            f"{i} {''.join(rng.choices(fragments, k=6))}",
            rng.choice(fragments),
            "/x",
        )
        for i in range(2000)
    ]
    rows[1000] = ("s", "longer than a split\n" * 2000, "c", "/x")
    with open(
        tmp_path / "backup [1].csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows(
            [exports.EXPORT_HEADER.split(","), *((*row, "") for row in rows)]
        )
    set_conf("spark.sql.files.maxPartitionBytes", "16k")
    store = JobStore.create(spark, tmp_path / "store")
    lines = exports.read_files(spark, tmp_path / "backup [1].csv")
    assert lines.select(spark_partition_id()).distinct().count() > 4
    [report] = exports.restore_exports(
        store, lines, str(tmp_path / "quarantine")
    ).collect()
    assert report[1:] == (True, len(rows), 0, 0)
    assert sorted(
        map(tuple, store.read().select("source", "title", "company", "link").collect())
    ) == sorted(rows)
