"""Fingerprint texts by their closed syncmers, with built-in functions only.

A run of k characters is a closed syncmer if, of all its runs of s characters, the first or the last
has the least hash (Edgar, "Syncmers are more sensitive than minimizers", 2021). That depends on
those k characters alone, so a passage has the same anchors in every text that contains it, and
matching anchors tell where it lies. About 2 / (k - s + 1) of all positions are anchors, and every
passage of 2k - s - 1 characters holds one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.llm.columns import let, index_range, text_or_empty, with_struct_fields

# In UTF-32 a character can be reached without walking through all before it.
_BYTES_PER_CHARACTER = 4


@dataclass(frozen=True)
class SyncmerSpec:
    """The length ``k`` of an anchor and ``s`` of its inner substrings, in code points."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")


def fingerprint_documents(
    docs: DataFrame,
    spec: SyncmerSpec = SyncmerSpec(),
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``anchors`` and their text form ``fingerprint``, with ``prefix`` before both names.

    A fingerprint is ``position:hash`` of every anchor, comma-joined, the hash in hexadecimal. It
    covers the whole text, however long, and equal texts have equal ones. A null or empty text has
    no anchors and an empty fingerprint. The new columns replace any of the same name; other
    columns, repeated rows and an empty table stay as they are.
    """

    def describe(anchors: Column) -> Column:
        texts = F.transform(
            anchors, lambda a: F.concat_ws(":", a["position"], F.hex(a["hash"]))
        )
        fingerprint = F.array_join(texts, ",").alias(f"{prefix}fingerprint")
        return F.struct(anchors.alias(f"{prefix}anchors"), fingerprint)

    return with_struct_fields(docs, let(closed_syncmers(text, spec), describe))


def closed_syncmers(text: Column | str, spec: SyncmerSpec = SyncmerSpec()) -> Column:
    """A text's anchors in order: ``position`` in code points from 0, and a 40-bit ``hash``.

    An edge that ties for the least hash counts as least. A text that is too short to have a
    syncmer, but is not empty, is its own single anchor.
    """
    reach = spec.k - spec.s

    def anchors_of(characters: Column) -> Column:
        n = (F.length(characters) / _BYTES_PER_CHARACTER).cast("int")

        def run(start: Column, length: Column | int) -> Column:
            first_byte = start * _BYTES_PER_CHARACTER + 1
            return F.substring(
                characters, first_byte, F.lit(length * _BYTES_PER_CHARACTER)
            )

        def anchor(start: Column, length: Column | int = spec.k) -> Column:
            hashed = F.shiftrightunsigned(F.xxhash64(run(start, length)), 24)
            return F.struct(start.alias("position"), hashed.alias("hash"))

        def choose(inner: Column) -> Column:
            first = F.transform(
                inner, lambda h, at: F.when(_is_window_min(h, inner, at, reach), at)
            )
            last = F.transform(
                inner,
                lambda h, at: F.when(_is_window_min(h, inner, at, -reach), at - reach),
            )
            return F.sort_array(
                F.array_union(F.array_compact(first), F.array_compact(last))
            )

        def describe(starts: Column) -> Column:
            whole = F.array(anchor(F.lit(0), n))
            found = F.transform(starts, lambda start: anchor(start))
            return F.when((F.size(starts) == 0) & (n > 0), whole).otherwise(found)

        inner = F.transform(
            index_range(n - (spec.s - 1)), lambda start: F.hash(run(start, spec.s))
        )
        return let(let(inner, choose), describe)

    return let(F.encode(text_or_empty(text), "UTF-32"), anchors_of)


def likeness(anchors: Column | str, others: Column | str) -> Column:
    """The Jaccard similarity of two texts' anchor hashes, from 0 to 1. Two empty texts have 1."""
    own = as_column(anchors)["hash"]
    other = as_column(others)["hash"]
    shared = F.size(F.array_intersect(own, other))
    either = F.size(F.array_union(own, other))
    return F.when(F.size(own) + F.size(other) == 0, 1.0).otherwise(
        F.try_divide(shared, either)
    )


def shared_passages(
    anchors: Column | str, others: Column | str, spec: SyncmerSpec = SyncmerSpec()
) -> Column:
    """Where two texts agree: an array of ``start``, ``other_start`` and ``length``, by start.

    Each shared hash matches its first anchor in one text with its first in the other. Matches
    that touch and are shifted by the same distance make one passage. A text that is its own
    anchor counts as k characters long.
    """

    def tagged(side: int, of_text: Column) -> Column:
        # With the first text's positions negated, both first anchors of a hash sort side by side.
        return F.transform(
            of_text,
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                (a["position"] * side).alias("signed"),
            ),
        )

    def match(merged: Column) -> Column:
        def pair(own: Column, at: Column) -> Column:
            other = F.get(merged, at + 1)
            places = F.struct(
                (-own["signed"]).alias("start"), other["signed"].alias("other_start")
            )
            return F.when(
                (own["hash"] == other["hash"]) & (own["side"] < other["side"]), places
            )

        return F.sort_array(F.array_compact(F.transform(merged, pair)))

    def chain(matches: Column) -> Column:
        def breaks_after(at: Column) -> Column:
            this = F.get(matches, at)
            following = F.get(matches, at + 1)
            step = following["start"] - this["start"]
            joined = (step <= spec.k) & (
                step == following["other_start"] - this["other_start"]
            )
            return ~F.coalesce(joined, F.lit(False))

        return F.zip_with(
            F.filter(matches, lambda _, at: breaks_after(at - 1)),
            F.filter(matches, lambda _, at: breaks_after(at)),
            lambda first, last: first.withField(
                "length", last["start"] - first["start"] + spec.k
            ),
        )

    both = F.concat(tagged(-1, as_column(anchors)), tagged(1, as_column(others)))
    return let(let(F.sort_array(both), match), chain)


def _is_window_min(value: Column, hashes: Column, at: Column, reach: int) -> Column:
    """Whether none of the ``reach`` hashes after ``at``, or before it if negative, is less.

    The tests are nested from the nearest outwards, so that most positions need only one or two.
    """
    steps = range(reach, 0, -1 if reach > 0 else 1)
    tests = [value <= F.get(hashes, at + step) for step in steps]
    return reduce(lambda further, nearer: nearer & further, tests)
