"""Tests for link trust scoring and URL classification. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from filingdesk.llm.link_trust import (
    TrustSpec,
    classify_urls,
    extract_host_links,
    score_hosts,
)
from filingdesk.llm.queries import url_verdicts
from filingdesk.llm.settings import URL_RULES
from filingdesk.llm.urls import UrlRule
from tests.llm.corpus import PAGE_SCHEMA, table, with_conflicting_columns
from tests.support import collect_records, values

LINK_SCHEMA = "source string, target string"
SEED_SCHEMA = "host string, trusted boolean"


def make_page(page_id, host, *targets):
    html = "".join(f'<a href="https://{target}/x">x</a>' for target in targets)
    return page_id, f"https://{host}/en/{page_id}", html


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?a=/b#c": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.example.com/de/": (
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://planet/fr/": ("planet", "/fr/", None, "allow"),
        "http://casino.example.org/fr/1": (
            "casino.example.org",
            "/fr/1",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/en/1": (
            "casino.example.org",
            "/en/1",
            None,
            "block",
        ),
        "http://roads.example.org/en/1": ("roads.example.org", "/en/1", None, "allow"),
        "http://example.net?to=http://b.org/fr/": ("example.net", "", None, "block"),
        "x://ÉA.org#/fr/": ("Éa.org", "", None, "allow"),
        "file:///fr/\nx": ("", "/fr/\nx", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(spark, [(n, url, None) for n, url in enumerate(cases)], PAGE_SCHEMA)
    actual = values(
        classify_urls(pages, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_extracts_only_followable_external_links(spark):
    html = """<A class=x HREF='HTTP://One.example/a'>1</a> <a href=//two.example>2</a>
        <a href="https://one.example/b">again</a> <a href="/local">3</a>
        <a href="https://own.example/">4</a> <a href="mailto:a@b.example">5</a>
        <a href="https://paid.example" rel="sponsored nofollow">6</a>
        <a data-href="https://data.example">7</a> <area href="https://area.example">
        <!-- <a href="https://old.example"> --> <script>"<a href='//script.example'>"</script>"""
    malformed_html = "<a " * 50_000 + '<a href="//last.example">'
    pages = table(
        spark,
        [(1, "http://own.example/", html + malformed_html), (2, None, html)],
        PAGE_SCHEMA,
    )
    assert [target for _, target in values(extract_host_links(pages))] == [
        "last.example",
        "one.example",
        "two.example",
    ]


def test_scores_match_linear_system_solution(spark):
    rng, n = random.Random(0), 30
    links = {(rng.randrange(n), rng.randrange(n)) for _ in range(70)}
    links = {(a, b) for a, b in links | {(9, b) for b in range(n)} if a != b}
    spec = TrustSpec(damping=0.3, tolerance=1e-4)

    def solve(edges, seeds):
        transition_matrix = np.zeros((n, n))
        for source, target in edges:
            transition_matrix[target, source] = 1
        transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
        return np.linalg.solve(
            np.eye(n) - spec.damping * transition_matrix, np.isin(range(n), seeds) * 1.0
        )

    seeds = [
        ("0", True),
        ("1", True),
        ("1", True),
        ("2", False),
        ("2", True),
        ("3", False),
    ]
    seeds += [(None, True), ("4", None)]
    links_df = table(spark, [(str(a), str(b)) for a, b in links], LINK_SCHEMA)
    actual = np.zeros((2, n))
    for row in collect_records(
        score_hosts(links_df, table(spark, seeds, SEED_SCHEMA), spec)
    ):
        actual[:, int(row["host"])] = row["trust"], row["distrust"]
    assert actual[0] == pytest.approx(solve(links, [0, 1]), abs=2e-4)
    assert actual[1] == pytest.approx(
        solve([(b, a) for a, b in links], [2, 3]), abs=2e-4
    )


def test_distrust_blocks_linking_hosts_unless_offset_by_trust(spark):
    rows = [
        make_page(0, "casino.example", "victim.example"),
        make_page(1, "farm.example", "casino.example"),
        make_page(2, "feeder.example", "farm.example"),
        make_page(3, "victim.example"),
        make_page(4, "school.org", "news.example"),
        make_page(5, "news.example", "casino.example"),
        make_page(6, "lonely.example"),
    ]
    actual = values(
        classify_urls(table(spark, rows, PAGE_SCHEMA), URL_RULES), "page_id", "verdict"
    )
    assert [page_id for page_id, verdict in actual if verdict == "block"] == [0, 1, 2]


def test_distrust_split_across_link_farm_accumulates_at_hub(spark):
    doorways = [f"door{n}.example" for n in range(2000)]
    links = [(host, "casino.example") for host in doorways] + [
        ("hub", host) for host in doorways
    ]
    seeds = table(spark, [("Casino.Example", False)], SEED_SCHEMA)
    blocked = score_hosts(table(spark, links, LINK_SCHEMA), seeds).filter(
        "verdict = 'block'"
    )
    expected = {"casino.example": 1, "hub": 0.7225} | dict.fromkeys(doorways, 0.000425)
    assert dict(values(blocked, "host", "distrust")) == expected


@pytest.mark.parametrize("n_doorways", [8, 2000])
def test_verdicts_are_independent_of_link_farm_size(spark, n_doorways):
    links = [(f"door-{n}", "bad") for n in range(n_doorways)]
    links += [(f"feeder-{n}", f"door-{n}") for n in range(n_doorways)]
    links += [
        ("index", target)
        for target in ["bad", "door-0", *(f"shop-{n}" for n in range(18))]
    ]
    links += [("good", "index"), ("reader", "good")]
    seeds = table(spark, [("bad", False), ("good", True)], SEED_SCHEMA)
    verdicts = values(
        score_hosts(table(spark, links, LINK_SCHEMA), seeds), "host", "verdict"
    )
    assert {(host.partition("-")[0], verdict) for host, verdict in verdicts} == {
        *((name, "block") for name in ("bad", "door", "feeder")),
        *((name, "allow") for name in ("good", "index", "shop", "reader")),
    }


def test_tied_scores_allow_and_tied_rules_block(spark):
    rows = [
        make_page(0, "good", "between"),
        make_page(1, "between", "bad"),
        make_page(2, "both"),
    ]
    rules = [UrlRule("allow", "both"), UrlRule("block", "both")]
    seeds = table(spark, [("good", True), ("bad", False)], SEED_SCHEMA)
    classified_df = classify_urls(table(spark, rows, PAGE_SCHEMA), rules, seeds)
    assert values(classified_df, "page_id", "verdict", "trust", "distrust")[1:] == [
        (1, "allow", 0.85, 0.85),
        (2, "block", 0, 0),
    ]


def test_handles_edge_cases_and_rejects_invalid_config(spark):
    rows = [make_page(1, "spam.example")] * 2 + [
        (None, None, None),
        (2, "http://a.example", ""),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    )
    expected = [(None, "allow"), (1, "block"), (1, "block"), (2, "allow")]
    assert values(classified_df, "page_id", "verdict") == expected
    assert (
        collect_records(classify_urls(table(spark, [], PAGE_SCHEMA), URL_RULES)) == []
    )
    with pytest.raises(ValueError):
        TrustSpec(damping=1)
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")


def test_classifies_all_sample_pages(spark, sample_dir):
    classified_df = url_verdicts(spark, sample_dir)
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert values(classified_df, "page_id") == values(pages, "page_id")
    assert set(values(classified_df, "verdict")) == {("allow",), ("block",)}
