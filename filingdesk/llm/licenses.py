"""Recognise licences from the sentences that state them, with built-in functions only.

A text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the sequence of identifiers, and each takes out what it has
matched, so a longer licence wins over the shorter one that it contains. This is the approach of
German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). It is one scan without a shuffle, and it is not legal advice.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import map_literal_values
from filingdesk.llm.columns import let, text_or_empty, with_struct_fields
from filingdesk.llm.license_terms import (
    LICENSE_CLASSES,
    PREFILTER_KEYWORDS,
    NEGATED_GRANT,
    RULES,
    SENTENCES,
)

# A sentence ends at its mark or at a line without words. A plain line break is only wrapping.
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"

_GAP = "..."

# Replacements, in order, that bring the spellings of a sentence to one form.
_NORMALIZATION_RULES = (
    (r"©", " copyright "),
    (r"licenc", "licens"),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"(?<=[0-9])\+", " or later"),
    (r"[^a-z0-9.]+", " "),
    (r"(?:\bversion|\bv|(?<=gpl)v) ?(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r" +", " "),
)


@dataclass(frozen=True)
class LicenseTerms:
    """What the scan knows. ``license_terms`` holds and explains the defaults.

    ``cues`` only save work, and without any, every sentence is matched. The default cues serve only
    the default sentences.
    """

    sentences: Sequence[tuple[str, str]] = SENTENCES
    rules: Sequence[tuple[str, str, str]] = RULES
    cues: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.cues is None:
            object.__setattr__(
                self, "cues", PREFILTER_KEYWORDS if self.sentences == SENTENCES else ()
            )
        known = {name for name, _ in self.sentences}
        for name, kind, sequence in self.rules:
            steps = sequence.split()
            if kind not in LICENSE_CLASSES or not {
                step.rstrip("?") for step in steps
            } <= {*known, _GAP}:
                raise ValueError(
                    f"the rule for {name} has an unknown class or sentence"
                )
            around = zip([None, *steps], steps, [*steps[1:], None])
            if any(
                step == _GAP and not {before, after} <= known
                for before, step, after in around
            ):
                raise ValueError(
                    f"a gap in the rule for {name} needs a sentence on either side"
                )

    @property
    def strictness(self) -> Mapping[str, int]:
        """Each licence's place in ``CLASSES``."""
        return {name: LICENSE_CLASSES.index(kind) for name, kind, _ in self.rules}


def scan_licenses(
    docs: DataFrame, terms: LicenseTerms = LicenseTerms(), text: str = "text"
) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and the ``license_class`` of the strictest among them.

    Both arrays are in the order of the text, which is read whole, and a licence is named once
    however often it is stated. Where rules compete for a sentence, the earlier rule wins. A null
    or empty text, like any without a licence, has none and the class ``none``. The new columns
    replace any of the same name; other columns, repeated rows and an empty table stay as they are.
    """

    def has_cue(lowered: Column) -> Column:
        return reduce(
            or_,
            [_contains_keyword(lowered, cue) for cue in terms.cues] or [F.lit(True)],
        )

    def identify(lowered: Column) -> Column:
        sentences = F.transform(
            F.filter(F.split(lowered, _SENTENCE_END), has_cue), normalise
        )
        found = F.flatten(
            F.transform(
                sentences, lambda sentence: _match_sentence_ids(sentence, terms)
            )
        )
        return F.when(has_cue(lowered), found).otherwise(F.array())

    def conclude(identifiers: Column) -> Column:
        def classify(names: Column) -> Column:
            strictest = F.array_max(
                F.transform(
                    names, lambda one: map_literal_values(one, terms.strictness)
                )
            )
            return F.struct(
                identifiers.alias("sentence_ids"),
                names.alias("licenses"),
                F.get(
                    F.lit(list(LICENSE_CLASSES)), F.coalesce(strictest, F.lit(0))
                ).alias("license_class"),
            )

        names = F.when(F.size(identifiers) > 0, _apply_rules(identifiers, terms))
        return let(names.otherwise(F.array()), classify)

    return with_struct_fields(
        docs, let(let(F.lower(text_or_empty(text)), identify), conclude)
    )


def normalise(sentence: Column) -> Column:
    """A lower-case sentence as plain words: ``GPLv3.0+`` and ``GPL, version 3 or later`` agree."""
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _contains_keyword(lowered: Column, cue: str) -> Column:
    """Whether a text has the words of a cue, parted by anything that is normalised to a space."""
    if " " not in cue:
        return lowered.contains(cue)
    words = cue.split(" ")
    pattern = "[^a-z0-9]+".join(map(re.escape, words))
    return lowered.contains(max(words, key=len)) & lowered.rlike(pattern)


def _match_sentence_ids(sentence: Column, terms: LicenseTerms) -> Column:
    """The known sentences in one sentence: several if it offers a choice or lacks its full stop.

    Of those that start at the same word, only the first in the table counts.
    """
    hits = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
            F.lit(rank).alias("rank"),
            F.lit(name).alias("name"),
        )
        for rank, (name, pattern) in enumerate(terms.sentences)
    ]

    def first_at_each_word(ordered: Column) -> Column:
        def is_first(hit: Column, place: Column) -> Column:
            return ~hit["at"].eqNullSafe(F.get(ordered, place - 1)["at"])

        return F.filter(ordered, is_first)["name"]

    found = F.sort_array(F.filter(F.array(*hits), lambda hit: hit["at"] > 0))
    return F.when(sentence.rlike(NEGATED_GRANT), F.array()).otherwise(
        let(found, first_at_each_word)
    )


def _apply_rules(identifiers: Column, terms: LicenseTerms) -> Column:
    """Rewrite the sequence, spelled ``<A><B>``, putting ``[licence]`` in place of each match."""
    spelled = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for name, _, sequence in terms.rules:
        spelled = F.regexp_replace(
            spelled, _sequence_pattern(sequence.split()), f"[{name}]"
        )
    return F.array_distinct(F.regexp_extract_all(spelled, F.lit(r"\[([^\]]+)\]"), 1))


def _sequence_pattern(steps: Sequence[str]) -> str:
    """A gap holds neither of its neighbours, so texts that never close take linear time too."""

    def of_step(at: int, step: str) -> str:
        if step == _GAP:
            return f"(?:<(?!{steps[at - 1]}>|{steps[at + 1]}>)[^>]*+>)*+"
        return f"(?:<{step[:-1]}>)?" if step.endswith("?") else f"<{step}>"

    return "".join(of_step(at, step) for at, step in enumerate(steps))
