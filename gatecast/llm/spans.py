"""Labeled text spans: ``kind``, ``start`` and exclusive ``end``, with offsets in code points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, length, transform, when

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_gaps(spans: Iterable[Span], text_length: int) -> Iterator[tuple[int, int]]:
    """Yield the gaps before, between and after spans, which are sorted by start and may overlap."""
    max_end = 0
    for index, (_, start, end) in enumerate(spans):
        if start >= max_end or not index:
            yield max_end, start
        max_end = max(max_end, end)
    yield max_end, text_length


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span, or group of overlapping spans, with a single ``mask``."""
    return mask.join(text[start:end] for start, end in find_gaps(spans, len(text)))


def replace_document_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``document`` struct with new text, updating ``n_chars`` where the text changed."""
    old_text = col("document.text")
    document = col("document").withField("text", when(old_text.isNotNull(), new_text))
    document_schema = df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        new_length = length(new_text).cast(document_schema["n_chars"].dataType)
        n_chars = when(new_text != old_text, new_length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return df.select(document.alias("document")).select("document.*")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
