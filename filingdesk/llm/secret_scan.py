"""Detect and redact credentials in text.

Regex patterns catch the simple cases. Assignment analysis covers what they miss: values with other
characters, other sensitive names, and literals that flow into such a name through variables or
concatenation. Scanning takes one pass over the corpus, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.llm.assignments import score_literals
from filingdesk.llm.columns import text_or_empty
from filingdesk.tasks import map_values

MIN_SCORE = 0.5
PLACEHOLDER = "<SECRET>"

# Each entry is (kind, regex whose last group captures the secret, minimum secret length).
PATTERNS = (
    (
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in PATTERNS)
LITERAL = "literal"

_SECRET_KINDS = (*PATTERN_KINDS, LITERAL)
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double, value_start bigint>>"


class Span(NamedTuple):
    """A match over the code point range ``[start, end)``. Regex matches have a score of 1.

    The secret value begins at ``value_start``, which in an assignment comes after the name.
    """

    kind: str
    start: int
    end: int
    score: float
    value_start: int


def scan_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start``, ``end``, ``score`` and ``value_start``.

    Spans are sorted by start, then by kind: assign, access, hex, literal. Spans of different kinds
    may overlap. The full text is scanned, and a null or empty text has no spans. An existing
    ``secrets`` column is overwritten. Other columns and duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    spans = map_values(text_or_empty(text), _scan, _SPANS_SCHEMA, min_score=min_score)
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    placeholder: str = PLACEHOLDER,
    text: str = "text",
) -> DataFrame:
    """Replace the values that ``scan_secrets`` detects with ``placeholder``, merging overlaps.

    The name in an assignment is preserved. Null texts stay null, no rows are added or dropped, and
    other columns are unchanged.
    """
    utf8_text = F.make_valid_utf8(as_column(text).cast("string"))
    redacted = map_values(
        utf8_text, _redact, "string", min_score=min_score, placeholder=placeholder
    )
    return docs.withColumn(text, redacted)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the secret spans in a single text.

    Each literal is reported once, and is skipped if a regex already matched the same value span.
    """
    may_have_assignment = "=" in text or ":" in text
    spans = [
        Span(kind, *match.span(), 1.0, match.start(match.lastindex))
        for kind, pattern, min_length in PATTERNS
        if may_have_assignment or kind != "assign"
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    matched_ranges = {(span.value_start, span.end) for span in spans}
    literal_scores = {
        (start, end): score
        for start, end, score in sorted(score_literals(text))
        if score >= min_score and (start, end) not in matched_ranges
    }
    spans += [
        Span(LITERAL, *bounds, score, bounds[0])
        for bounds, score in literal_scores.items()
    ]
    return sorted(
        spans, key=lambda span: (span.start, _SECRET_KINDS.index(span.kind), span.end)
    )


def _scan(texts: pa.Array, min_score: float) -> pa.Array:
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
    spans = [find_secrets(text.as_py(), min_score) for text in texts]
    return pa.array(spans, pa.list_(pa.struct(fields | {"value_start": pa.int64()})))


def _redact(texts: pa.Array, min_score: float, placeholder: str) -> pa.Array:
    def redact(text: str | None) -> str | None:
        return text and _replace_spans(text, find_secrets(text, min_score), placeholder)

    return pa.array(
        (redact(text.as_py()) for text in texts), texts.type, size=len(texts)
    )


def _replace_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
