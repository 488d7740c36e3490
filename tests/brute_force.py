"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


def normalize_whitespace(text: str | None) -> str | None:
    return text and " ".join(text.split())


def fold(text: str) -> str:
    return normalize_whitespace(text).lower()


def job_hash(source: str, title: str, company: str) -> str:
    return hashlib.md5(
        ":".join([source, fold(title), fold(company)]).encode()
    ).hexdigest()


def word_set(title: str) -> frozenset[str]:
    return frozenset(
        word for word in re.findall(r"\w+", fold(title)) if word.strip("0123456789")
    )


def jaccard(a: frozenset, b: frozenset) -> float:
    n_shared = len(a & b)
    return n_shared / (len(a) + len(b) - n_shared) if n_shared else 0.0


def normalize_keywords(keywords: list | None) -> list[str]:
    return list(
        filter(None, ((keyword or "").lower().strip() for keyword in keywords or []))
    )


def matches(title: str, keyword: str, short_rule: bool = True) -> bool:
    text = f" {fold(title)} "
    is_word_char = [char.isalnum() or char == "_" for char in text]
    for start in range(1, len(text) - len(keyword)):
        end = start + len(keyword)
        if text[start:end] != keyword:
            continue
        if short_rule and len(keyword) <= 2:
            if (
                is_word_char[start - 1] != is_word_char[start]
                and is_word_char[end - 1] != is_word_char[end]
            ):
                return True
        elif not is_word_char[start - 1] and not is_word_char[end]:
            return True
    return False


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(
        self, tag: str, css_class: str | None = None
    ) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and css_class in (
                    None,
                    *child.attributes.get("class", "").split(),
                ):
                    yield child
                yield from child.descendants(tag, css_class)

    def text(self) -> str:
        return "".join(
            child.text() if isinstance(child, Element) else child
            for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def job_cards(html: str | None) -> list[dict]:
    cards = []
    for card_no, card in enumerate(
        parse_html(html).descendants("div", "informacoes-header"), start=1
    ):
        anchor = next(card.descendants("a", "link-detalhes-vaga"), None)
        company = next(card.descendants("span", "emprVaga"), None)
        text_fields = {
            "title_raw": anchor and anchor.text(),
            "company_raw": company and company.text(),
        }
        cards.append(
            {
                "card_no": card_no,
                **text_fields,
                "href": anchor and anchor.attributes.get("href"),
            }
        )
    return cards


def failed(page: dict) -> bool:
    return page["error"] is not None or page["status"] in range(400, 600)


def deduplicate_pages(pages: list[dict]) -> list[dict]:
    """Deduplicate pages by `page_id`, sort them in crawl order and add their parsed `cards`."""
    unique_pages = sorted(
        {page["page_id"]: page for page in pages}.values(),
        key=lambda p: (p["run_id"], p["page_id"]),
    )
    return [
        {**page, "cards": [] if failed(page) else job_cards(page["html"])}
        for page in unique_pages
    ]


def is_complete(card: dict) -> bool:
    has_title = normalize_whitespace(card["title_raw"]) not in (None, "Não encontrado")
    return (
        card.get("error") is None
        and has_title
        and normalize_whitespace(card["company_raw"]) not in (None, "Não informado")
    )


def distinct_complete_cards(cards: list[dict]) -> list[dict]:
    """Return the complete cards, deduplicated by `seq`, with their `job_hash` added."""
    unique_cards = {card["seq"]: card for card in cards if is_complete(card)}.values()
    return [
        {
            **card,
            "job_hash": job_hash(
                card["source"], card["title_raw"], card["company_raw"]
            ),
        }
        for card in unique_cards
    ]


def iter_candidate_jobs(
    pages: list[dict], runs: list[dict], boards: list[dict]
) -> Iterator[tuple[int, dict | str]]:
    """Yield `(run_id, job)` in crawl order, or `(run_id, counter_name)` for a failed page or filtered-out job."""
    keywords_by_run = {
        run["run_id"]: normalize_keywords(run["keywords"]) for run in runs
    }
    base_urls = {board["source"]: board["base_url"] for board in boards}
    for page in deduplicate_pages(pages):
        run_id, source, fetched_at = (
            page["run_id"],
            page["source"],
            page["fetched_at"].replace(microsecond=0),
        )
        if not keywords_by_run.get(run_id):
            continue
        if failed(page):
            yield run_id, "errors"
        for card in filter(is_complete, page["cards"]):
            key_fields = {
                "source": source,
                "title": normalize_whitespace(card["title_raw"]),
                "company": normalize_whitespace(card["company_raw"]),
            }
            link = (
                base_urls[source] + card["href"]
                if card["href"] and source in base_urls
                else None
            )
            job = {
                **key_fields,
                "link": link,
                "job_hash": job_hash(**key_fields),
                "created_at": fetched_at,
                "updated_at": fetched_at,
            }
            yield run_id, (
                job
                if any(matches(key_fields["title"], k) for k in keywords_by_run[run_id])
                else "filtered"
            )


def ingest_pages(
    pages: list[dict], runs: list[dict], boards: list[dict], jobs: list[dict]
) -> tuple[list, list]:
    """Return the stored jobs after ingestion and one report row per run."""
    store = {row["job_hash"]: row for row in jobs}
    max_id = max((row["id"] for row in jobs), default=0)
    counts, inserts = Counter(), []
    for run_id, candidate in iter_candidate_jobs(pages, runs, boards):
        if isinstance(candidate, str):
            counts[run_id, candidate] += 1
        elif candidate["job_hash"] in store:
            counts[run_id, "duplicates"] += 1
        else:
            counts[run_id, "saved"] += 1
            inserts.append((run_id, candidate["source"]))
            store[candidate["job_hash"]] = {"id": max_id + len(inserts), **candidate}
    report = []
    for run in runs:
        total = sum(row["source"] == run["source"] for row in jobs)
        total += sum(
            run_id <= run["run_id"] and source == run["source"]
            for run_id, source in inserts
        )
        counters = {
            name: counts[run["run_id"], name]
            for name in ("saved", "duplicates", "errors", "filtered")
        }
        report.append(
            {
                "run_id": run["run_id"],
                **counters,
                "total": total if normalize_keywords(run["keywords"]) else 0,
            }
        )
    return list(store.values()), report
