"""Secret detection using fixed rules and formats learned from labelled credentials.

Each credential is reduced to a shape: a common literal prefix, its punctuation, and for all other
characters the smallest alphabet that covers them. State merging turns each label's shapes into a
probabilistic automaton. Every long token in the corpus is then scored by its likelihood ratio under
an automaton versus a background character model of the corpus's other tokens. A key that follows
``token =`` in some documents can therefore be detected without that context in others.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from gatecast.llm.automata import Automaton
from gatecast.llm.batches import Columns, add_columns, map_chunks, get_texts
from gatecast.llm.spans import SPANS_TYPE, Span, mask_spans, replace_document_text
from gatecast.operators.lookups import join_lookup
from gatecast.operators.ranking import top_rows
from gatecast.sources.scratch import materialize, scratch_scope

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "format"

# Each rule is a pattern and the minimum length of the credential in its capture group.
_ASSIGNMENT_PATTERN = (
    r"""(?ai:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_RULES = (
    (re.compile(_ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)"), 12),
    (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    (re.compile(r"([0-9a-f][0-9a-f]{15,})"), 16),
)
_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9_-]={0,2}"
)
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_.=-",
)
_TOKEN_CHARACTERS = "".join(_CHARACTER_CLASSES)

# Ordered from smallest to largest. In a shape, the character whose code point is an alphabet's
# index is a wildcard for any character in that alphabet.
_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
)
_SHAPE_TRANSLATIONS = [
    dict.fromkeys(map(ord, alphabet), i) for i, alphabet in enumerate(_ALPHABETS)
]
_NOT_ALPHANUMERIC = re.compile(r"[^A-Za-z0-9]+")
_MAX_PREFIX, _MIN_PREFIX_USES = 24, 3


@dataclass(frozen=True)
class FormatLearningConfig:
    """Settings for learning and matching credential formats.

    Each label's automaton is trained on at most ``max_examples`` distinct credentials of at most
    ``max_length`` characters. A token is flagged if an automaton gives its shape a probability of
    at least ``min_shape_share`` and its log2 likelihood ratio against the background model is at
    least ``min_bits``.
    """

    max_examples: int = 1000
    max_length: int = 256
    significance: float = 0.05
    min_shape_share: float = 1e-12
    min_bits: float = 12.0


class SecretScanner:
    """Detects secrets using the fixed rules and the formats from ``learn_formats``."""

    def __init__(
        self,
        examples: Mapping[str, Sequence[str]],
        background_bigrams: Mapping[str, int],
        config: FormatLearningConfig = FormatLearningConfig(),
    ):
        self._learning = config
        prefixes = {
            prefix
            for values in examples.values()
            for prefix in _find_significant_prefixes(values)
        }
        self._prefix = re.compile(
            "|".join(map(re.escape, sorted({"", *prefixes}, reverse=True)))
        )
        self.automata = {
            label: Automaton.infer(
                Counter(self._shape(value)[0] for value in values), config.significance
            )
            for label, values in examples.items()
        }
        self._ordinary = _fit_character_model(background_bigrams)

    def spans(self, text: str) -> list[Span]:
        matches = _find_rule_matches(text)
        learned_spans = [
            Span(LEARNED_KIND, *token.span())
            for token in _find_unmatched_tokens(text, [span for span, _ in matches])
            if self.odds(token[0]) >= self._learning.min_bits
        ]
        return sorted(
            [span for span, _ in matches] + learned_spans, key=attrgetter("start")
        )

    def odds(self, token: str) -> float:
        """Return the token's log2 likelihood ratio of the best format to the background model."""
        shape, entropy_bits = self._shape(token)
        log_probs = (
            automaton.log_probability(shape) for automaton in self.automata.values()
        )
        best_log_prob = max(log_probs, default=-math.inf)
        if 2**best_log_prob < self._learning.min_shape_share:
            return -math.inf
        background_log_prob = sum(map(self._ordinary.get, pairwise(token))) - math.log2(
            len(_TOKEN_CHARACTERS)
        )
        return best_log_prob - entropy_bits - background_log_prob

    def _shape(self, value: str) -> tuple[str, float]:
        """Return the value's shape and the entropy of its wildcard characters, in bits."""
        prefix = self._prefix.match(value)[0]
        suffix = value[len(prefix) :]
        chars = _NOT_ALPHANUMERIC.sub("", suffix)
        alphabet_idx = next(
            i for i, alphabet in enumerate(_ALPHABETS) if not chars.strip(alphabet)
        )
        entropy_bits = len(chars) * math.log2(len(_ALPHABETS[alphabet_idx]))
        return (
            prefix + suffix.translate(_SHAPE_TRANSLATIONS[alphabet_idx]),
            entropy_bits,
        )


def learn_formats(
    documents: DataFrame,
    labelled_df: DataFrame | None = None,
    config: FormatLearningConfig = FormatLearningConfig(),
) -> SecretScanner:
    """Learn credential formats from rule matches in the corpus and optional labelled examples.

    ``labelled_df`` has the columns ``label`` and ``value``; rows with a null are skipped. The
    background model is fitted on character bigrams from all other distinct tokens in the corpus.
    If there are no credentials to learn from, the scanner applies only the fixed rules.
    """

    def extract_tokens(chunk: pa.RecordBatch) -> Columns:
        rows = set()
        for text in get_texts(chunk).to_pylist():
            matches = _find_rule_matches(text)
            rows.update((span.kind, value) for span, value in matches)
            rows.update(
                (None, t[0])
                for t in _find_unmatched_tokens(text, [span for span, _ in matches])
            )
        return [[label for label, _ in rows], [value for _, value in rows]]

    tokens = map_chunks(
        documents.select("text"), extract_tokens, "label string, value string"
    )
    if labelled_df is not None:
        tokens = tokens.union(labelled_df.select("label", "value").dropna())
    with scratch_scope(documents.sparkSession):
        tokens = materialize(tokens.distinct())
        bigram = explode(regexp_extract_all("value", lit("(?=(..))"), 1)).alias("pair")
        bigram_counts = (
            tokens.filter("label is null").select(bigram).groupBy("pair").count()
        )
        return SecretScanner(
            _sample_examples(tokens, config), dict(bigram_counts.collect()), config
        )


def with_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add ``spans``, sorted by start, then by kind in ``RULE_KINDS`` order with learned spans last.

    An ``assign`` span covers both the name and the value. Spans may overlap, but a token fully
    covered by one rule is not reported again as ``format``. Null or empty text has no spans.
    """

    def scan(texts: pa.StringArray) -> Columns:
        return [[scanner.spans(text) for text in texts.to_pylist()]]

    return add_columns(documents, scan, f"spans {SPANS_TYPE}")


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, leaving all other data unchanged."""

    def redact(texts: pa.StringArray) -> Columns:
        scanned = ((text, scanner.spans(text)) for text in texts.to_pylist())
        return [
            [
                mask_spans(text, spans, mask) if spans else None
                for text, spans in scanned
            ]
        ]

    nested_df = documents.select(struct("*").alias("document"), "text")
    redacted_df = add_columns(nested_df, redact, "redacted string", keep_source=False)
    return replace_document_text(redacted_df, coalesce("redacted", "document.text"))


def _sample_examples(
    tokens: DataFrame, config: FormatLearningConfig
) -> dict[str, list[str]]:
    """Sample credentials per label, downsampling first to avoid sending them all to one task."""
    eligible_df = tokens.filter(
        isnotnull("label") & (F.length("value") <= config.max_length)
    )
    value_hash = xxhash64("value")
    sample_size = config.max_examples
    counted_df = join_lookup(
        eligible_df, eligible_df.groupBy("label").count(), ["label"]
    )
    downsampled_df = counted_df.filter(pmod(value_hash, "count") < 2 * sample_size)
    sample = top_rows(
        downsampled_df, [value_hash], sample_size, "number", by=["label"]
    ).groupBy("label")
    return dict(sample.agg(sort_array(collect_list("value"))).collect())


def _find_rule_matches(text: str) -> list[tuple[Span, str]]:
    """Return ``(span, credential)`` pairs for rule matches that meet the minimum length.

    Each rule contributes its leftmost non-overlapping matches.
    """
    matches = [
        (Span(kind, *match.span()), match[1])
        for kind, (pattern, min_length) in zip(RULE_KINDS, _RULES)
        if kind != "assign" or "=" in text or ":" in text
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[0].start)


def _find_unmatched_tokens(text: str, spans: Sequence[Span]) -> Iterator[re.Match]:
    """Yield tokens of at least 16 characters not fully covered by any of the sorted ``spans``."""
    span_idx = covered_end = 0
    for token in _TOKEN_PATTERN.finditer(text):
        while span_idx < len(spans) and spans[span_idx].start <= token.start():
            covered_end = max(covered_end, spans[span_idx].end)
            span_idx = span_idx + 1
        if covered_end < token.end():
            yield token


def _fit_character_model(bigrams: Mapping[str, int]) -> dict[tuple[str, str], float]:
    """Return log2 character transition probabilities with add-one smoothing.

    Probabilities are conditioned only on the previous character's class. A finer-grained model
    would learn the prefixes of unlabelled secrets among the background tokens.
    """
    model = {}
    for chars in _CHARACTER_CLASSES:
        counts = {
            c: 1 + sum(bigrams.get(prev + c, 0) for prev in chars)
            for c in _TOKEN_CHARACTERS
        }
        total = sum(counts.values())
        model |= {
            (prev, c): math.log2(n / total) for prev in chars for c, n in counts.items()
        }
    return model


def _find_significant_prefixes(values: Sequence[str]) -> Iterator[str]:
    """Yield each value's longest prefix that is too frequent to be explained by chance.

    A prefix is extended when all values with that prefix share the extension, or when the extension
    is at least 100 times as frequent as expected for random digits.
    """
    counts = Counter(
        value[:n] for value in values for n in range(min(len(value), _MAX_PREFIX))
    )
    for value in values:
        prefix = ""
        for length in range(1, min(len(value), _MAX_PREFIX)):
            support = counts[value[:length]]
            random_prob = 0.1 ** (length - len(prefix))
            if support >= max(
                _MIN_PREFIX_USES, counts[prefix] * min(1, 100 * random_prob)
            ):
                prefix = value[:length]
        yield prefix
