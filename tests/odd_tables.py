"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed HTML and corrupt records.
"""

import csv
import io
from datetime import datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from jobsieve.sources.schemas import INPUT_SCHEMAS
from tests.support import arrow_table, at, job

LONG_TITLE = "Dados " + " ".join(f"palavra{i}" for i in range(40))
SOURCES = (
    ["Mural Anil"] * 5
    + ["Painel Ocre"] * 2
    + ["mural anil", "Sem Quadro", "", "Mural Anil:dados"]
)
TITLES = ["Banco de Talentos: Dados e TI"] * 12 + [
    "Analista de Dados Sênior",
    " ANALISTA\xa0de\n\tdados  SÊNIOR\N{IDEOGRAPHIC SPACE}",
    "Analista de Dados Se\N{COMBINING CIRCUMFLEX ACCENT}nior",
    "Sênior Analista de Dados 123",
    "Analista de Dados Sênior Remoto",
    "Analista de Sistemas",
    "Sistema\nlegado\x1fde TI",
    "Dev C# Pleno",
    "Dev C#7",
    "Dev C++17, .NET",
    "Dev C++ / ASP.NET",
    "Dev ++ 🚀",
    "Tiê\N{ZERO WIDTH SPACE}ti_2 \N{MATHEMATICAL BOLD CAPITAL A}ti",
    'Dados "Farol", Manhã\\Tarde\r\n100%\\',
    "#dados\r",
    "dados:a",
    "dados",
    "a",
    "42",
    "",
    " \x85 ",
    "Não  encontrado",
    "não encontrado dados",
    LONG_TITLE,
    f"{LONG_TITLE} extra",
    f"{LONG_TITLE} outra coisa ti",
]
COMPANIES = ["Empresa Sigilosa"] * 8 + [
    "EMPRESA  SIGILOSA ",
    "Empresa Sigiloza Ltda.",
    "Emprêsa Sigilozas S/A",
    "Ótica",
    "Otica ltda",
    "Ótico",
    "a:b",
    "b",
    "",
    " ",
    "日本語",
    "???",
    "Não informado",
    'A&B, "Dados"',
]
KEYWORDS = [
    "dados",
    " DADOS\xa0",
    "ti",
    "C#",
    "c++",
    ".net",
    "++",
    "🚀",
    "a",
    "banco de talentos",
]
KEYWORDS += ["de  dados", "100%\\", "", " ", None, "(", "\\E"]
HREFS = ["/patrocinado"] * 5 + [
    "/a",
    "/a?pos=1",
    "/b",
    "/c",
    "?pos=2",
    "",
    None,
    "https://outro.example/x",
]
HREFS += [f"/anuncio/{i}" for i in range(30)]
SEARCH_TEXTS = [
    "sênior",
    "SÊNIOR",
    "s_nior",
    "%",
    "_",
    "\\",
    "100%\\",
    "a%o",
    "sistema_l",
    " dados ",
    "🚀",
]
SEARCH_TEXTS += ["", " ", None]
# Local DST transitions and hour, day, week and month boundaries.
EDGE_TIMES = [
    at(text)
    for text in (
        "2018-11-04 03:00:00",
        "2018-12-01 02:00:00",
        "2019-01-01 00:00:00",
        "2019-02-17 01:30:00",
        "2019-02-17 02:30:00",
        "2019-02-18 03:00:00",
        "2019-02-27 12:00:00",
        "2019-03-18 00:00:00",
        "2019-03-25 00:00:00",
        "2019-04-01 00:00:00",
    )
]
CARD_STARTS = [
    '<li><div class="informacoes-header">',
    "<article><DIV class=informacoes-header>",
]
MARKUP_NOISE = [
    "</div>",
    "</i>",
    "<b>",
    "<br/>",
    "<span/>",
    '<img alt="a > b">',
    '<!-- <div class="informacoes-header"> -->',
    "<script>var card = '<div class=\"informacoes-header\">';</script>",
    '<div class="informacoes-header2">',
    '<a class="link-detalhes-vaga" href>dados &amp TI &bogus;</a>',
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    jobs = _random_jobs(rng, 260)
    peer_jobs = _random_jobs(rng, 160)
    listing_pages = [
        _random_page(rng, page_id) for page_id in rng.sample(range(1000), 150)
    ]
    return {
        "boards": [
            {"source": source, "base_url": f"https://quadro{i}.example"}
            for i, source in enumerate(["Mural Anil", "Painel Ocre", "Sem Vagas", ""])
        ],
        "crawl_runs": [_random_run(rng, run_id) for run_id in range(14)],
        "listing_pages": _shuffle_with_duplicates(rng, listing_pages),
        "job_cards": _shuffle_with_duplicates(
            rng, [_random_card(rng, seq) for seq in rng.sample(range(10**12), 900)]
        ),
        "jobs": jobs,
        "peer_jobs": peer_jobs,
        "job_submissions": _shuffle_with_duplicates(
            rng,
            [
                _random_submission(rng, submission_id)
                for submission_id in rng.sample(range(999), 200)
            ],
        ),
        "export_lines": [
            {
                "line_id": line_id,
                "file_name": "export.csv",
                "line_text": _random_csv_line(rng),
            }
            for line_id in rng.sample(range(999), 200)
        ],
        "saved_searches": [
            {
                "search_id": search_id,
                "keyword": text,
                "source": rng.choice([None, "", " ", " Mural Anil", "mural anil"]),
            }
            for search_id, text in enumerate(SEARCH_TEXTS * 2)
        ],
        "job_labels": [
            {
                "job_id": rng.randrange(400),
                "relevant": rng.choice([True, False, None]),
                "labeled_at": timestamp,
            }
            for timestamp in rng.choices(EDGE_TIMES[:2], k=500)
        ],
        "pages": [
            {"page_id": page["page_id"], "html": page["html"]} for page in listing_pages
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    offset = rng.choice([0, 0, -1, 1, 999_999, rng.randrange(-(10**11), 10**11)])
    return rng.choice(EDGE_TIMES) + timedelta(microseconds=offset)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _random_run(rng: Random, run_id: int) -> dict:
    empty_keywords_by_run = {11: None, 12: [], 13: [" ", None]}
    return {
        "run_id": run_id,
        "source": rng.choice(SOURCES),
        "keywords": empty_keywords_by_run.get(run_id, rng.choices(KEYWORDS, k=6)),
        "page_limit": rng.choice([None, -1, 0, 1, 2, 2, 3]),
        "started_at": _random_timestamp(rng),
    }


def _random_sighting(rng: Random) -> dict:
    """Generate crawl metadata. Run IDs 14 and 15 are not in crawl_runs, and the source may differ from the run's."""
    return {
        "run_id": rng.choice([3, rng.randrange(16), rng.randrange(16)]),
        "source": rng.choice(SOURCES),
        "keyword": rng.choice(["dados", "dados", "Dados", "ti", "c#", "", "🚀"]),
        "page": rng.randint(1, 3),
        "fetched_at": _random_timestamp(rng),
    }


def _random_card(rng: Random, seq: int) -> dict:
    return {
        "seq": seq,
        **_random_sighting(rng),
        "title_raw": _maybe_null(rng, rng.choice(TITLES)),
        "company_raw": _maybe_null(rng, rng.choice(COMPANIES)),
        "href": rng.choice(HREFS) if rng.random() < 0.5 else None,
        "error": rng.choice([None] * 20 + ["unreadable", ""]),
    }


def _random_page(rng: Random, page_id: int) -> dict:
    fragments = []
    for _ in range(rng.randrange(8)):
        card = _random_card(rng, 0)
        href = "" if card["href"] is None else f' HREF="{escape(card["href"])}"'
        fragments.append(rng.choice(CARD_STARTS))
        if card["title_raw"] is not None:
            fragments.append(
                f"<h1><a class='x link-detalhes-vaga'{href}>{escape(card['title_raw'])}</a></h1>"
            )
        if card["company_raw"] is not None:
            fragments += [
                '<span class="emprVaga">',
                escape(card["company_raw"]),
                "</span>",
            ]
        fragments.append(rng.choice(["</div>", "</div>", "</li>", ""]))
        fragments.insert(rng.randrange(len(fragments)), rng.choice(MARKUP_NOISE))
    return {
        "page_id": page_id,
        **_random_sighting(rng),
        "keyword_index": rng.randint(1, 3),
        "status": rng.choice([200] * 6 + [None, 399, 400, 500, 599, 600]),
        "error": rng.choice([None] * 8 + ["timeout", ""]),
        "html": _maybe_null(rng, "".join(fragments)),
    }


def _random_text_fields(rng: Random) -> dict:
    columns = {"source": SOURCES, "title": TITLES, "company": COMPANIES, "link": HREFS}
    return {column: rng.choice(values) for column, values in columns.items()}


def _random_jobs(rng: Random, n_candidates: int) -> list[dict]:
    jobs_by_hash = {}
    for job_id in rng.sample(range(400), n_candidates):
        row = job(
            job_id,
            **_random_text_fields(rng),
            created_at=_maybe_null(rng, _random_timestamp(rng).replace(microsecond=0)),
        )
        if rng.random() < 0.1:
            row.update(
                title=rng.choice(TITLES),
                updated_at=_maybe_null(rng, at("2019-03-20 00:00:00")),
            )
        jobs_by_hash[row["job_hash"]] = row
    return list(jobs_by_hash.values())


def _random_submission(rng: Random, submission_id: int) -> dict:
    text_fields = {
        column: _maybe_null(rng, text)
        for column, text in _random_text_fields(rng).items()
    }
    return {
        "submission_id": submission_id,
        **text_fields,
        "submitted_at": _random_timestamp(rng),
    }


def _random_csv_line(rng: Random) -> str | None:
    invalid_timestamps = [
        "2019-02-30 00:00:00",
        "2019-02-01 24:00:00",
        "2019-02-01 10:00:60",
        "2019-2-1 1:00:00",
    ]
    invalid_timestamps += ["", "01/02/2019"]
    timestamp = rng.choice(
        [f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}"] * 30 + invalid_timestamps
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(
        [*_random_text_fields(rng).values(), timestamp]
    )
    line = buffer.getvalue().removesuffix("\r\n")
    malformed_lines = [
        line[:-9],
        f"{line},",
        f"{line}\n",
        f'x"{line}',
        f'"{line}',
        line.replace(",", ";"),
        "",
        None,
    ]
    return rng.choice(
        [line] * 20 + malformed_lines + ["Fonte,Título,Empresa,Link,Data"]
    )
