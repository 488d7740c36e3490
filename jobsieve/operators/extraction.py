"""Extract raw job cards from captured result pages.

Pages are parsed in the tasks that scan them, so the HTML, which is most of the data, is never
shuffled. Duplicate pages are deduplicated after parsing, when only their cards remain.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, inline_outer, lit, size, when
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from jobsieve.functions.markup import CardLayout, Field, Page, Selector
from jobsieve.functions.text import normalize_whitespace
from jobsieve.functions.vectorized import split_batch
from jobsieve.session import changed_setting
from jobsieve.sources.scratch import materialize

# Approximate amount of HTML a task parses per batch. Limits memory use without affecting results.
HTML_BYTES_PER_BATCH = 1 << 20
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# HTML tags and classes that the job boards use for a result card.
JOB_CARD_LAYOUT = CardLayout(
    card=Selector("div", "informacoes-header"),
    fields={
        "title_raw": Field(Selector("a", "link-detalhes-vaga")),
        "company_raw": Field(Selector("span", "emprVaga")),
        "href": Field(Selector("a", "link-detalhes-vaga"), attribute="href"),
    },
)


def has_http_error() -> Column:
    """Return whether a page's HTTP status is between 400 and 599. Never null."""
    return coalesce(col("status").between(400, 599), lit(False))


def page_failed() -> Column:
    """Return whether a page's request failed with a transport or HTTP error. Never null."""
    return col("error").isNotNull() | has_http_error()


def parse_card_arrays(pages: DataFrame, layouts: Mapping[str, CardLayout]) -> DataFrame:
    """Replace the `html` column with one array column of cards per layout, named after the layout.

    Each card is a struct of `card_no` and the layout's raw field values. A missing element or
    attribute yields null, and an empty one yields ''. Each page is parsed once for all layouts.
    """
    layouts = dict(layouts)
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    schema = StructType(
        passthrough_fields
        + [
            StructField(name, ArrayType(card_schema(layout)))
            for name, layout in layouts.items()
        ]
    )
    column_names = schema.fieldNames()
    max_batch_bytes = HTML_BYTES_PER_BATCH

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = [
            pa.list_(
                pa.struct(
                    [
                        ("card_no", pa.int32()),
                        *((name, pa.string()) for name in layout.fields),
                    ]
                )
            )
            for layout in layouts.values()
        ]
        for batch in batches:
            for chunk in split_batch(
                batch,
                pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy(),
                max_batch_bytes,
            ):
                *columns, html_column = chunk.columns
                cards_by_layout = [[] for _ in layouts]
                for html in html_column:
                    page = Page((html.as_py() or b"").decode(errors="replace"))
                    for cards, layout in zip(cards_by_layout, layouts.values()):
                        cards.append(page.cards(layout))
                yield pa.RecordBatch.from_arrays(
                    [*columns, *map(pa.array, cards_by_layout, arrow_types)],
                    column_names,
                )

    # Cast to binary so that a page with invalid UTF-8 cannot fail its batch.
    return pages.select(
        *(field.name for field in passthrough_fields), col("html").cast("binary")
    ).mapInArrow(parse_batches, schema)


def materialize_parsed(
    parsed_df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame that parses pages, sending the HTML to Python in small Arrow batches.

    Spark's default is 10,000 pages or 64 MB per batch. A size set explicitly on the session takes precedence.
    """
    batch_size = parsed_df.sparkSession.conf.get(_BATCH_SIZE_SETTING, None) or str(
        HTML_BYTES_PER_BATCH
    )
    with changed_setting(parsed_df.sparkSession, _BATCH_SIZE_SETTING, batch_size):
        return materialize(parsed_df, spark)


def parse_pages(
    pages: DataFrame, *columns: str, layout: CardLayout = JOB_CARD_LAYOUT
) -> DataFrame:
    """Return the given columns, `failed` and `cards` for each input page. Failed pages have no cards."""
    usable_html = when(~page_failed(), col("html"))
    selected_df = pages.select(
        *columns, page_failed().alias("failed"), usable_html.alias("html")
    )
    return parse_card_arrays(selected_df, {"cards": layout})


def explode_page_cards(
    pages: DataFrame, layout: CardLayout = JOB_CARD_LAYOUT
) -> DataFrame:
    """Explode pages into raw cards keyed by `page_id` and `card_no`. A failed page yields one error row."""
    page_columns = ["page_id", "run_id", "source", "fetched_at"]
    return (
        parse_pages(pages, *page_columns, layout=layout)
        .where(col("failed") | (size("cards") > 0))
        .select(
            *page_columns,
            when(col("failed"), "failed page").alias("error"),
            inline_outer("cards")
        )
    )


def extract_raw_cards(
    pages: DataFrame, layout: CardLayout = JOB_CARD_LAYOUT
) -> DataFrame:
    """Return `page_id`, `card_no` and the raw fields for each card on a successful page, without deduplicating."""
    return parse_pages(pages, "page_id", layout=layout).select(
        "page_id", inline("cards")
    )


def extract_cards(pages: DataFrame, layout: CardLayout = JOB_CARD_LAYOUT) -> DataFrame:
    """Return the distinct cards on successful pages, with their href and cleaned title and company."""
    return (
        extract_raw_cards(pages, layout)
        .select(
            "page_id",
            "card_no",
            _clean_if_not_null("title_raw").alias("title"),
            _clean_if_not_null("company_raw").alias("company"),
            "href",
        )
        .distinct()
    )


def extract_with_layouts(
    pages: DataFrame, layouts: Mapping[str, CardLayout]
) -> DataFrame:
    """Return one row per page, layout (as `profile`) and card. All layouts must have the same field names.

    Text fields are cleaned; attribute values are left unchanged.
    """
    fields = next(iter(layouts.values())).fields
    parsed_df = parse_card_arrays(pages.select("page_id", "html"), layouts)
    cards = parsed_df.unpivot("page_id", list(layouts), "profile", "cards").select(
        "page_id", "profile", inline("cards")
    )
    text_columns = [name for name, field in fields.items() if field.attribute is None]
    return cards.withColumns({name: _clean_if_not_null(name) for name in text_columns})


def classify_pages(
    pages: DataFrame, card_selector: Selector = JOB_CARD_LAYOUT.card
) -> DataFrame:
    """Classify each page as 'error', 'empty' or 'ok', and count its cards."""
    n_cards = size("cards")
    outcome = when(col("failed"), "error").when(n_cards == 0, "empty").otherwise("ok")
    parsed_df = parse_pages(pages, "page_id", layout=CardLayout(card_selector, {}))
    return parsed_df.select(
        "page_id", outcome.alias("outcome"), n_cards.alias("n_cards")
    ).distinct()


def card_schema(layout: CardLayout) -> StructType:
    """Return the schema of a card: its position on the page and the layout's fields."""
    fields = [StructField(name, StringType()) for name in layout.fields]
    return StructType([StructField("card_no", IntegerType()), *fields])


def _clean_if_not_null(column: str) -> Column:
    return when(col(column).isNotNull(), normalize_whitespace(column))
