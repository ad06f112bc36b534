"""Evaluate document quality against thresholds on length and symbol, stop-word and line ratios.

The thresholds compile to a single expression of built-in functions, so evaluating a corpus takes
one scan with no shuffle or Python UDF. The heuristics follow Rae et al., "Scaling Language Models"
(2021), with bounds wide enough for short documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.llm.columns import (
    WORD_PATTERN,
    let,
    index_range,
    text_or_empty,
    with_struct_fields,
)

WINDOW_WORDS = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "de": (
        "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu"
    ).split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


@dataclass(frozen=True)
class Threshold:
    """A quality rule that fails when ``count``, optionally divided by ``per``, is out of bounds.

    Bounds are inclusive. A document also passes if its count is null, its ratio is 0 / 0, or it
    has fewer than ``from_words`` words, since ratios are unreliable for short texts.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# Documents that fail these have too little unique text, regardless of any other rules.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=10),
    Threshold("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold(
        "word_length", "word_chars", "n_words", at_least=2.5, at_most=14, from_words=30
    ),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.15),
    Threshold(
        "few_letters", "n_lettered_words", "n_words", at_least=0.6, from_words=30
    ),
    Threshold("capitals", "n_capital_words", "n_words", at_most=0.4),
    Threshold(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.04, from_words=50
    ),
    Threshold("repeated_lines", "dup_line_chars", "line_chars", at_most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50),
    Threshold(
        "unfinished_lines", "n_ellipsis_lines", "n_lines", at_most=0.5, from_words=50
    ),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    text: str = "text",
    language: str | None = None,
) -> DataFrame:
    """Add the ``compute_text_stats`` counts, the ``failed`` threshold names and a ``kept`` flag.

    Stop words from all languages are counted in every document. If a ``language`` column is given,
    ``n_stop_words`` is null for languages with no stop-word list, but is still computed when the
    language is null.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. A
    null or empty text has zero words. New columns overwrite any with the same name, other columns
    are unchanged, and empty input returns an empty DataFrame.
    """
    is_supported = F.lit(True)
    if language:
        is_supported = F.coalesce(
            as_column(language).isin(list(stop_words)), is_supported
        )
    all_stop_words = sorted(
        {word for word_list in stop_words.values() for word in word_list}
    )

    def apply_thresholds(counts: Column) -> Column:
        names = [
            F.when(_fails_threshold(rule, counts), rule.name) for rule in thresholds
        ]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    def flatten(result: Column) -> Column:
        failed = result["failed"]
        return (
            result["counts"]
            .withField("failed", failed)
            .withField("kept", F.size(failed) == 0)
        )

    return with_struct_fields(
        docs,
        let(
            let(
                compute_text_stats(text, all_stop_words, is_supported), apply_thresholds
            ),
            flatten,
        ),
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return rows that pass ``evaluate_quality`` with these options, leaving columns unchanged."""
    text = options.pop("text", "text")
    language = options.pop("language", None)
    wrapped = docs.select(
        F.struct("*").alias("row"),
        as_column(text).alias("text"),
        (as_column(language) if language else F.lit(None))
        .cast("string")
        .alias("language"),
    )
    return (
        evaluate_quality(wrapped, language="language", **options)
        .filter("kept")
        .select("row.*")
    )


def compute_text_stats(
    text: Column | str, stop_words: Sequence[str], has_stop_words: Column
) -> Column:
    """Return a struct of the counts that thresholds can reference.

    Words are delimited by ASCII whitespace, lengths are in code points, and blank lines are
    ignored. ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any repeated 5-gram, including its first occurrence.
    """
    case_variants = [
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    ]

    def split_text(full_text: Column) -> Column:
        words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return F.struct(
            full_text.alias("whole"), words.alias("words"), lines.alias("lines")
        )

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        n_stop_words = F.size(F.filter(words, lambda word: word.isin(case_variants)))
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": F.regexp_count(full_text, F.lit(r"[#*$%&|<>]")),
            "n_lettered_words": _count_matching(words, r"\p{L}"),
            "n_capital_words": _count_matching(words, r"\A\P{L}*+\p{Lu}{2}\P{Ll}*+\z"),
            "n_stop_words": F.when(has_stop_words, n_stop_words),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "dup_line_chars": _total_length(lines)
            - _total_length(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(lines, r"\A\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matching(lines, r"(?:\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    return let(let(text_or_empty(text), split_text), compute_counts)


def _fails_threshold(rule: Threshold, counts: Column) -> Column:
    """Check whether ``counts`` violate ``rule``, using integer math to be exact at the bounds."""
    count = counts[rule.count]
    per = counts[rule.per] if rule.per else F.lit(1)

    def compare_to_bound(bound: float) -> Column:
        fraction = Fraction(bound).limit_denominator(1_000_000)
        return count * fraction.denominator - per * fraction.numerator

    out_of_bounds = F.lit(False)
    if rule.at_least is not None:
        out_of_bounds |= compare_to_bound(rule.at_least) < 0
    if rule.at_most is not None:
        out_of_bounds |= compare_to_bound(rule.at_most) > 0
    return out_of_bounds & (counts["n_words"] >= rule.from_words)


def _total_length(texts: Column) -> Column:
    return F.length(F.array_join(texts, ""))


def _count_matching(texts: Column, pattern: str) -> Column:
    return F.size(F.filter(texts, lambda text: text.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Most texts have none and skip the sort.
    """

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (prev_ngram == entry["window"]) | (next_ngram == entry["window"])

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda text, start: F.struct(text.alias("window"), start.alias("start")),
        )
        n_covered = let(
            let(F.sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    return let(
        F.transform(index_range(F.size(words) - (WINDOW_WORDS - 1)), build_ngram),
        count_from_ngrams,
    )
