"""Extract all visible text from web pages, preserving layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.html_layout import render_lines
from shelfcast.llm.html_tree import build_tree
from shelfcast.llm.workers import sanitized_text, text_udf


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from ``html``, without a shuffle.

    Paragraphs are separated by a blank line, list items are indented with a bullet or number, and
    table cells are aligned. Visibility is determined by tags, attributes, inline styles and simple
    rules in preceding ``style`` elements. No resources are fetched and no scripts are run. Menus,
    footers and collapsed ``details`` are kept.

    Malformed markup is parsed much as a browser would parse it. A null or empty page yields empty
    text and a null title. Rows are rendered independently and are not deduplicated. Existing
    ``title`` and ``text`` columns are overwritten; all other columns are preserved.
    """
    render_udf = text_udf(
        pages.sparkSession, _render_batch, "struct<title: string, text: string>"
    )
    pages = pages.withColumn("text", render_udf(sanitized_text("html")))
    return pages.withColumns({"title": F.col("text.title"), "text": F.col("text.text")})


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    title, body = build_tree(html)
    return title, "\n".join(render_lines([body])).strip("\n")


def _render_batch(pages: pa.Array) -> list[tuple[str | None, str]]:
    return [render_page(html) for html in pages.to_pylist()]
