"""Extract cards from an HTML page, tolerating malformed markup.

Pages make up most of a crawl's data volume, so no DOM tree is built. A single regex tokenizes the
page into tags and text, and an element is represented as the range from its start tag to its end tag.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from html import unescape
from typing import NamedTuple

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (?i:(script|style))(?=[\s/>]) {_TAG_BODY_PATTERN} (?<!/)> .*? (?:</(?i:\1)\s*+>|\Z)
      | (/?[a-zA-Z][^\s/>]*+) ({_TAG_BODY_PATTERN}) >
      | !-- .*? (?:--\s*+>|\Z)
      | /?[a-zA-Z] .*  # a tag cut off by the page's end
      | [!?/] [^>]*+ (?:>|\Z)  # a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Selector(NamedTuple):
    """Matches elements by tag name (case-insensitive) and optionally by CSS class (exact, case-sensitive)."""

    tag: str
    css_class: str | None = None


class Field(NamedTuple):
    """A value to extract: the text or an attribute of the card's first descendant matching the selector."""

    selector: Selector
    attribute: str | None = None


class CardLayout(NamedTuple):
    """A site's card selector and the fields to extract from each card, keyed by column name."""

    card: Selector
    fields: Mapping[str, Field]


class Page:
    """A tokenized HTML page. Comments, scripts and styles are ignored."""

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self._bodies = tokens[3::4]
        self._texts_after = tokens[4::4]
        self._starts, self._ends = _match_tags(tokens[2::4], self._bodies)

    def cards(self, layout: CardLayout) -> list[tuple]:
        """Return one tuple per card in document order: its 1-based position, then its fields (None if missing)."""
        fields = layout.fields.values()
        cards = self._select(layout.card)
        matches = {
            selector: self._select(selector)
            for selector in {field.selector for field in fields}
        }
        columns = [
            self._read(cards, matches[field.selector], field.attribute)
            for field in fields
        ]
        return list(zip(range(1, len(cards) + 1), *columns))

    def _select(self, selector: Selector) -> dict[int, dict[str, str]]:
        """Return the raw (still escaped) attributes of each matching element, keyed by start tag index."""
        starts = self._starts[selector.tag.lower()]
        css_class = selector.css_class
        attrs_by_body = {}
        for body in {self._bodies[index] for index in starts}:
            if css_class is None or css_class in body or "&" in body:
                attrs = {
                    name.lower(): dq or sq or bare
                    for name, dq, sq, bare in _ATTRIBUTE_PATTERN.findall(body)
                }
                if (
                    css_class is None
                    or css_class in _unescape_html(attrs.get("class", "")).split()
                ):
                    attrs_by_body[body] = attrs
        return {
            index: attrs_by_body[body]
            for index in starts
            if (body := self._bodies[index]) in attrs_by_body
        }

    def _read(
        self, cards: dict, elements: dict, attribute: str | None
    ) -> list[str | None]:
        """For each card, return the text or given attribute of its first descendant in `elements`."""
        starts = [*elements, len(self._ends)]
        ends = self._ends
        values = []
        for card in cards:
            start = starts[bisect_right(starts, card)]
            if start >= ends[card]:
                values.append(None)
            elif attribute:
                value = elements[start].get(attribute)
                values.append(value and _unescape_html(value))
            else:
                text_nodes = self._texts_after[start : ends[start]]
                text = "".join(text_nodes)
                values.append(
                    "".join(map(_unescape_html, text_nodes)) if "&" in text else text
                )
        return values


def _match_tags(
    tag_names: list[str | None], tag_bodies: list[str]
) -> tuple[dict[str, list[int]], list[int]]:
    """Return the start tag indexes grouped by tag name, and the index of the closing tag for each start tag.

    An end tag closes the innermost open element with that name and all of its descendants. Unmatched
    end tags are ignored, and any elements still open are closed at the end of the page.
    """
    starts = defaultdict(list)
    ends = [len(tag_names)] * len(tag_names)
    open_elements, open_counts = [], defaultdict(int)
    for index, name in enumerate(tag_names):
        if not name:
            continue
        name = name.lower()
        if name[0] != "/":
            starts[name].append(index)
            if name in VOID_TAGS or (
                tag_bodies[index].endswith("/") and _is_self_closing(tag_bodies[index])
            ):
                ends[index] = index
            else:
                open_elements.append((index, name))
                open_counts[name] += 1
        elif open_counts[target_name := name[1:]]:
            closed_name = None
            while closed_name != target_name:
                start_index, closed_name = open_elements.pop()
                ends[start_index] = index
                open_counts[closed_name] -= 1
    return starts, ends


def _is_self_closing(body: str) -> bool:
    """Return whether a tag's trailing slash is a self-closing marker rather than part of an unquoted value."""
    return all(match.end() < len(body) for match in _ATTRIBUTE_PATTERN.finditer(body))


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:  # Numeric entity exceeds Python's digit limit for int conversion
        return text
