"""Tests for parsing job cards from an HTML page. All markup is synthetic, and much is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.functions.markup import Page
from jobsieve.operators.extraction import JOB_CARD_LAYOUT
from tests import brute_force
from tests.odd_tables import MARKUP_NOISE

CARD = '<div class="informacoes-header">'
TITLE = '<a class="link-detalhes-vaga">'
COMPANY = "<span class=emprVaga>"


def parse_cards(html: str) -> list[tuple]:
    return Page(html).cards(JOB_CARD_LAYOUT)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ('<DIV CLASS="x\ninformacoes-header y"></DIV>', [(None, None, None)]),
        ('<div class="informacoes&#45;header">', [(None, None, None)]),
        (
            '<div class="informacoes-header2"><div class="Informacoes-Header"><p class="informacoes-header">',
            [],
        ),
        (
            """<div data-class="informacoes-header" title=' class="informacoes-header"'>""",
            [],
        ),
        (
            f"<!-- {CARD} --><script>'{CARD}'</SCRIPT ><style>{CARD}</style><!-- {CARD}",
            [],
        ),
        (
            f"{CARD}{TITLE}Dev<b>Ops</b><!-- x --><script>y</script></a>{TITLE}second</a>",
            [("DevOps", None, None)],
        ),
        (f"{CARD}{TITLE}</a>{COMPANY}</span>", [("", "", None)]),
        (
            f"{CARD}<a href='/a?x&amp;y= ' class=link-detalhes-vaga>P&amp D &foo;",
            [("P& D &foo;", None, "/a?x&y= ")],
        ),
        (
            f"{CARD}<a class=link-detalhes-vaga href=/a/>open</a>",
            [("open", None, "/a/")],
        ),
        (f'{CARD}<span class="emprVaga"/>outside', [(None, "", None)]),
        (
            f"{CARD}{CARD}{TITLE}inner</div>{COMPANY}outer",
            [("inner", "outer", None), ("inner", None, None)],
        ),
        (f"<li>{CARD}</li>{TITLE}outside", [(None, None, None)]),
        (
            f"{CARD}{COMPANY}a</i><br>b</br><span>c</span>d</span>e",
            [(None, "abcd", None)],
        ),
        (
            f"{CARD}{TITLE}1 < 2 &am<b>p;</b> cut<span cla",
            [("1 < 2 &amp; cut", None, None)],
        ),
        (f"{CARD}{TITLE}&#{'9' * 5000};", [(f"&#{'9' * 5000};", None, None)]),
    ],
)
def test_edge_cases(html, expected):
    assert parse_cards(html) == [
        (position, *fields) for position, fields in enumerate(expected, start=1)
    ]


HTML_FRAGMENTS = [
    CARD,
    TITLE,
    COMPANY,
    "</a>",
    "</span>",
    "<div>",
    "<p>",
    "</P >",
    "a",
    " é ",
    "&lt;",
    *MARKUP_NOISE,
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_cards_match_reference_tree_parser(html):
    assert parse_cards(html) == [
        tuple(card.values()) for card in brute_force.job_cards(html)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("<>/=\"'!-[&#;ax \x00", max_size=40))
def test_malformed_markup_does_not_raise(noise):
    assert parse_cards(f"{CARD}{TITLE}{noise}")


@pytest.mark.parametrize(
    "piece",
    ["<b>", "<b></i>", "<a ", '<a x="', '<a x=">" ', "<!--", "<script ", "<", CARD],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    parse_cards(piece * 100_000)
    assert time.process_time() - start_time < 5
