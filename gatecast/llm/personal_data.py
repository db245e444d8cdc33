"""Personal data (PII) detection using fixed rules and bootstrapped context patterns.

Rule matches are the seeds. The tokens around each seed or other identifier-like string form context
patterns such as ``call me at _``, giving a bipartite graph of patterns and instances. A pattern is
accepted when most of its distinct instances are known and of one kind. Its remaining instances are
then labelled too, which may qualify further patterns (Agichtein and Gravano, 2000). Dates and
amounts serve as negative examples, so patterns that match arbitrary numbers are rejected.

Texts are scanned once. The graph is scored with aggregations and joins over deduplicated edges, so
duplicate documents add no evidence and no task holds all instances of a frequent pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    translate,
    when,
)

from gatecast.llm.batches import Columns, add_columns, map_chunks, row_key, get_texts
from gatecast.llm.spans import (
    SPANS_TYPE,
    Span,
    find_gaps,
    mask_spans,
    replace_document_text,
)
from gatecast.operators.lookups import join_lookup
from gatecast.sources.scratch import materialize

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "context"
_HARMLESS = "harmless"

# Each search starts at a rare character and limits backtracking, so matching takes linear time.
# Any prefix is then matched in reverse from that character.
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER_TAIL = re.compile(r"[0-9@_](?:[-.@/]?\w|(?<=[0-9])\)? ?\(?[0-9])*+")
_IDENTIFIER_HEAD = regex.compile(r"(?r)[(+]?(?:\w[-./]?)*+")

_DATE_OR_AMOUNT = re.compile(r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d++\.\d\d?")
_NOT_DIGIT = re.compile(r"[^0-9]")
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 60
_MIN_IDENTIFIER_LENGTH = 6
# Number of tokens (before, after) an instance in each of its context patterns.
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2), (0, 3))


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting context patterns.

    A pattern's confidence is ``support / (support + rival_weight * rivals + unknown_weight * unknown + 1)``,
    where ``support`` sums the confidence of its known instances of the dominant kind.
    An instance inherits the confidence of its best pattern, so confidence decays with each iteration.
    """

    min_confidence: float = 0.8
    rival_weight: float = 2.0
    unknown_weight: float = 0.2
    iterations: int = 4


def with_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column of personal data, sorted by start and then in ``RULE_KINDS`` order.

    Spans from different rules may overlap. Learned spans have kind ``context`` and never overlap
    other spans. ``seeds``, with columns ``kind`` and ``value``, can supply additional known
    identifiers, such as a few employee ids. A null or empty text has no spans.
    """
    return _with_spans(documents.drop("spans"), seeds, bootstrap).select(
        "document.*", "spans"
    )


def redact_personal_data(
    documents: DataFrame,
    mask: str = "[PERSONAL]",
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace spans detected by ``with_personal_data`` with ``mask``, keeping all rows and columns."""
    spans_df = _with_spans(documents, seeds, bootstrap).select(
        "document", "document.text", "spans"
    )

    def redact(chunk: pa.RecordBatch) -> Columns:
        spans = ([Span(**span) for span in row] for row in chunk["spans"].to_pylist())
        texts = [
            mask_spans(*row, mask) for row in zip(get_texts(chunk).to_pylist(), spans)
        ]
        return [chunk["document"], texts]

    schema = spans_df.select("document").schema.add("redacted", "string")
    return replace_document_text(map_chunks(spans_df, redact, schema), col("redacted"))


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, dropping those that fail validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    ):
        spans += [
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        ]
    return sorted(spans, key=attrgetter("start"))


def _with_spans(
    documents: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each input row as a ``document`` struct alongside its detected ``spans``."""
    mentions_df = materialize(_extract_mentions(documents))
    known_df = mentions_df.filter("kind is not null").select("instance", "kind")
    if seeds is not None:
        known_df = known_df.union(
            seeds.select(_normalize_identifier(col("value")), "kind").dropna()
        )
    edges_df = mentions_df.select(
        "instance", explode("patterns").alias("pattern")
    ).distinct()
    identifiers_df = _expand_seeds(materialize(edges_df), known_df, bootstrap).filter(
        col("kind") != _HARMLESS
    )

    learned_df = mentions_df.filter("kind is null").join(
        identifiers_df, "instance", "semi"
    )
    detected_df = mentions_df.filter(col("kind").isin(*RULE_KINDS)).unionByName(
        learned_df.withColumn("kind", lit(LEARNED_KIND))
    )
    indexed_span = struct("number", struct("kind", "start", "end").alias("span"))
    spans_df = detected_df.groupBy("key").agg(
        sort_array(collect_set(indexed_span))["span"].alias("spans")
    )

    keyed_df = documents.select(row_key().alias("key"), struct("*").alias("document"))
    spans_or_empty = coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    return join_lookup(keyed_df, spans_df, ["key"]).select("document", spans_or_empty)


def _expand_seeds(
    edges_df: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the seeds plus instances of accepted patterns, as ``instance, kind, confidence``."""
    known_df = materialize(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    for _ in range(bootstrap.iterations):
        patterns_df = _score_patterns(edges_df, known_df, bootstrap)
        accepted_df = patterns_df.filter(col("confidence") >= bootstrap.min_confidence)
        grouped_matches = join_lookup(
            edges_df, accepted_df, ["pattern"], "inner"
        ).groupBy("instance")
        best_df = grouped_matches.agg(F.max(struct("confidence", "kind")).alias("best"))
        new_df = materialize(
            best_df.join(known_df, "instance", "anti").select("instance", "best.*")
        )
        if new_df.isEmpty():
            break
        known_df = known_df.unionByName(new_df)
    return known_df


def _score_patterns(
    edges_df: DataFrame, known_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    support_df = (
        edges_df.join(known_df, "instance", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.sum("confidence").alias("support"),
            count_if(isnull("kind")).alias("unknown"),
        )
    )
    support = F.max("support")
    penalty = (
        bootstrap.rival_weight * (F.sum("support") - support)
        + bootstrap.unknown_weight * F.sum("unknown")
        + 1
    )
    return support_df.groupBy("pattern").agg(
        F.max(struct("support", "kind"))["kind"].alias("kind"),
        # Round so that floating-point summation order cannot push a pattern over the threshold.
        F.round(support / (support + penalty), 9).alias("confidence"),
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per seed or candidate, indexed within its text. Candidates have a null ``kind``."""
    mention_fields = (
        "kind: string, start: int, end: int, value: string, patterns: array<string>"
    )
    scanned_df = add_columns(
        documents.select(row_key().alias("key"), "text"),
        lambda texts: [[_find_mentions(text) for text in texts.to_pylist()]],
        f"mentions array<struct<{mention_fields}>>",
        keep_source=False,
    )
    exploded_df = scanned_df.select(
        "key", posexplode("mentions").alias("number", "mention")
    )
    mentions_df = exploded_df.select("key", "number", "mention.*")
    # Negative examples keep their punctuation so they cannot collide with a normalized identifier.
    raw_if_harmless = when(col("kind") == _HARMLESS, col("value"))
    return mentions_df.withColumn(
        "instance", raw_if_harmless.otherwise(_normalize_identifier(col("value")))
    ).drop("value")


def _normalize_identifier(value: Column) -> Column:
    """Lowercase an identifier and strip its formatting characters."""
    return translate(lower(value), " ()+-", "")


def _find_mentions(text: str) -> list[tuple]:
    if not _IDENTIFIER_TAIL.search(text):
        return []
    seeds = find_rule_spans(text)
    candidates = [
        span for gap in find_gaps(seeds, len(text)) for span in _candidates(text, *gap)
    ]
    return [
        (*span, text[span.start : span.end], _extract_context_patterns(text, span))
        for span in sorted(seeds + candidates, key=attrgetter("start"))
    ]


def _candidates(text: str, pos: int, endpos: int) -> Iterator[Span]:
    """Yield spans for words containing a digit, ``@`` or ``_``, and for numbers with digit grouping."""
    for tail in _IDENTIFIER_TAIL.finditer(text, pos, endpos):
        span_start = _IDENTIFIER_HEAD.match(text, pos, tail.start()).start()
        pos = tail.end()
        if pos - span_start >= _MIN_IDENTIFIER_LENGTH:
            date_or_amount = _DATE_OR_AMOUNT.fullmatch(text, span_start, pos)
            yield Span(_HARMLESS if date_or_amount else None, span_start, pos)


def _extract_context_patterns(text: str, span: Span) -> list[str]:
    before = _TOKEN_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    after = _TOKEN_PATTERN.findall(
        text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    )
    contexts = (
        [*before[len(before) - left :], "_", *after[:right]]
        for left, right in _CONTEXT_WINDOWS
        if left <= len(before) and right <= len(after)
    )
    return [" ".join(tokens) for tokens in contexts if any(map(str.isalpha, tokens))]


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_PATTERN.match(text, last_end, domain.start()):
            last_end = domain.end()
            yield Span("email", local_part.start(), last_end)


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", match)) <= 15
