"""Filter URLs by their host's reputation in the link graph.

Reputable sites rarely link to spam. Trust is therefore propagated along links from trusted hosts as
personalised PageRank (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004), and distrust
is propagated along reversed links from blocked hosts (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006). Pages are first reduced to distinct host-level edges, so the iteration runs
on a graph much smaller than the crawl.

A host's distrust is split across all hosts that link to it, making it a weak signal for members of
a large link farm. The verdict uses exposure instead: the damped probability that a random walk from
the host ends at a blocked seed. Exposure is independent of the seed's in-degree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.llm.columns import ascii_lower, text_or_empty
from filingdesk.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    host_of,
    path_of,
)
from filingdesk.operators.joins import join_lookup
from filingdesk.storage.scratch import materialize

# Hostname keywords that mark a host as a blocked seed.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

_SCORES = ("trust", "distrust", "exposure")

# Captures a link's host, skipping rel=nofollow/ugc. Comments and scripts match with an empty host.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\brel\s*+=[\s"']*+[\w ]*\b(?:nofollow|ugc)\b)"""
    r"""[^<>]*?\shref\s*+=[\s"']*+(?:https?:)?//([^/?#"'\s<>]++))"""
)


@dataclass(frozen=True)
class TrustSpec:
    """Configuration for score propagation and host blocking.

    Attributes:
        damping: Fraction of a host's score that is propagated, split evenly across its edges.
        tolerance: Maximum underestimate of total trust and distrust combined, or of any one host's
            exposure. The iteration count grows with log(number of seeds / tolerance).
        min_distrust: Exposure at or above which a host is blocked, unless its trust is at least
            its exposure. Exposure is 1 for a blocked seed and 0 for a trusted seed. For any other
            host it is ``damping`` times the mean exposure of the hosts it links to.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    spec: TrustSpec = TrustSpec(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. The
    longest matching rule sets the verdict, falling back to the host's verdict from ``score_hosts``.
    See that function for the schema of ``seeds``, which defaults to ``seeds_from_names``.

    A null or malformed URL gets an empty host and path, is excluded from the graph and is allowed.
    Null or empty HTML has no links, and long HTML is not truncated. Every row is classified,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input gives
    empty output.
    """
    parsed_urls = pages.select(
        as_column(id_col).alias("page_id"),
        host_of(url_col).alias("host"),
        path_of(url_col).alias("path"),
    )
    links = materialize(extract_host_links(pages, url_col, html_col))
    if seeds is None:
        seeds = seeds_from_names(
            parsed_urls.select("host").union(links.select("target")), rules
        )
    host_scores = score_hosts(links, seeds, spec)
    scored = join_lookup(
        parsed_urls, host_scores, ["host"], "left", spread_by=["page_id", "path"]
    )
    with_rule = scored.withColumn(
        "fit", longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    return with_rule.select(
        *parsed_urls.columns,
        "fit.rule",
        F.coalesce("fit.verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")],
    )


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the distinct (``source``, ``target``) host links, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty(html_col), F.lit(_LINK), 1)
    )
    return (
        pages.select(
            host_of(url_col).alias("source"), F.explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(F.col("target")))
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def seeds_from_names(
    hosts: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Derive trusted and blocked seeds from the ``host`` column.

    A host is blocked if its name contains a blocked word or the rules block its root path.
    Otherwise, it is trusted if an allow rule covers any part of it.
    """
    host = F.col("host")
    has_blocked_word = F.exists(
        F.split(host, "[^a-z]+"), lambda word: word.isin(list(blocked_words))
    )
    is_blocked = has_blocked_word | longest_matching_rule(host, F.lit("/"), rules)[
        "verdict"
    ].eqNullSafe(BLOCK)
    allow_conditions = [rule.covers(host) for rule in rules if rule.verdict == ALLOW]
    seed_hosts = (
        hosts.select("host")
        .distinct()
        .filter(reduce(or_, allow_conditions, is_blocked))
    )
    return seed_hosts.select("host", (~is_blocked).alias("trusted"))


def score_hosts(
    links: DataFrame, seeds: DataFrame, spec: TrustSpec = TrustSpec()
) -> DataFrame:
    """Score the seeds and every host that their scores propagate to.

    Returns ``host``, ``trust``, ``distrust``, ``exposure`` and ``verdict``.

    ``links`` is the materialized output of ``extract_host_links``. ``seeds`` has ``host`` and a
    boolean ``trusted``, which is false for blocked seeds. Seed hosts are case-insensitive, rows
    with nulls are dropped, and a host listed as both trusted and blocked is blocked. Seeds keep
    their own verdict, and other hosts are allowed when trust and exposure tie.

    Trust and distrust equal personalised PageRank up to a constant factor: redistributing the
    scores of dangling nodes to the seeds would only scale all scores proportionally.
    """
    seeds = materialize(
        seeds.filter("host != '' AND trusted IS NOT NULL")
        .groupBy(ascii_lower(F.col("host")).alias("host"))
        .agg(F.bool_and("trusted").alias("trusted"))
    )
    edges = materialize(_build_weighted_edges(links, spec.damping))
    edges = edges.unionByName(materialize(_build_exposure_edges(edges, seeds)))
    score_kinds = F.when(F.col("trusted"), F.lit(["trust"])).otherwise(
        F.lit(["distrust", "exposure"])
    )
    deltas = [
        seeds.withColumn("kind", F.explode(score_kinds)).withColumn("score", F.lit(1.0))
    ]
    while _residual_bound(deltas[-1], spec.damping) > spec.tolerance:
        contributions = join_lookup(
            edges, deltas[-1], ["host", "kind"], spread_by=["receiver"]
        )
        by_receiver = contributions.groupBy(F.col("receiver").alias("host"), "kind")
        deltas.append(
            materialize(by_receiver.agg(F.expr("sum(score * share) AS score")))
        )

    def sum_scores(kind: str) -> Column:
        # Round so that nondeterministic floating-point summation cannot break ties.
        score = F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)
        return F.round(F.sum(score), 9).alias(kind)

    totals = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deltas,
        )
        .groupBy("host")
        .agg(*map(sum_scores, _SCORES), F.max("trusted").alias("seed"))
    )
    is_suspect = (F.col("exposure") >= spec.min_distrust) & (
        F.col("exposure") > F.col("trust")
    )
    verdict = F.when(F.coalesce(~F.col("seed"), is_suspect), BLOCK).otherwise(ALLOW)
    return materialize(totals.select("host", *_SCORES, verdict.alias("verdict")))


def _residual_bound(delta: DataFrame, damping: float) -> float:
    """Return an upper bound on the score that the remaining iterations can add.

    Trust and distrust must be bounded by their sum, because a score spread across a link farm can
    converge on one host again. Exposure is a mean, so it is bounded by its maximum.
    """
    is_exposure = F.col("kind") == "exposure"
    score = F.col("score")
    bound = F.greatest(
        F.sum(F.when(~is_exposure, score)), F.max(F.when(is_exposure, score))
    )
    return (delta.agg(bound).first()[0] or 0.0) * damping / (1 - damping)


def _build_weighted_edges(links: DataFrame, damping: float) -> DataFrame:
    """Build trust and distrust edges from ``host`` to ``receiver``, weighted by ``share``."""
    trust_edges = links.selectExpr(
        "source AS host", "'trust' AS kind", "target AS receiver"
    )
    edges = trust_edges.union(links.selectExpr("target", "'distrust'", "source"))
    weights = edges.groupBy("host", "kind").agg((damping / F.count("*")).alias("share"))
    return join_lookup(
        edges, materialize(weights), ["host", "kind"], spread_by=["receiver"]
    )


def _build_exposure_edges(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Reverse the trust edges, so that weights are normalised by the receiver's out-degree.

    Edges into seeds are excluded because a seed's exposure is fixed.
    """
    trust_edges = edges.filter("kind = 'trust'")
    non_seed_edges = join_lookup(
        trust_edges, seeds, ["host"], "left_anti", spread_by=["receiver"]
    )
    reversed_cols = ("receiver AS host", "host AS receiver")
    return non_seed_edges.selectExpr(*reversed_cols, "'exposure' AS kind", "share")
