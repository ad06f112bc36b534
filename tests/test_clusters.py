"""Test connected-component clustering against a brute-force pairwise reference."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from os.path import commonprefix

import pytest

from filingdesk import classify_items, clean_items
from filingdesk.analytics.accounts import account_invoice_groups
from filingdesk.quality.names import entity_name_clusters
from filingdesk.sources.tables import read_items
from filingdesk.spec import INVOICE_KEY
from tests.support import components, create_df, item, values


def normalize_name(name):
    return re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", name)).upper()


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def generate_edge_case_names():
    """Return synthetic names: spelling variants, a chain of edits, and short and very long names."""
    rng = random.Random(5)
    long_name = "Fondo " + "salud " * 4000
    names = [
        "EPS Ñandú",
        "eps  nandu.",
        "EPS Ñandú",
        "EPS NANDU",
        "EPS NANUD",
        "straße",
    ]
    names += ["MUTUAL" + "X" * n for n in range(30)] + [
        None,
        "",
        "...",
        "日本",
        "Q",
        "STRASSE",
    ]
    names += [
        long_name + "a",
        long_name + "b",
        long_name + "ccc",
        "x" + long_name + "a",
    ]
    names += ["".join(rng.choices("AB", k=rng.randrange(7, 11))) for _ in range(80)]
    return names + names[1:3] * 2


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_name_clusters(spark, sample_dir, tables):
    synthetic_df = create_df(
        spark,
        [
            item(row, nom_terce=name)
            for row, name in enumerate(generate_edge_case_names())
        ],
    )
    items = (
        clean_items(synthetic_df) if tables == "odd" else read_items(spark, sample_dir)
    )
    counts = Counter(
        name for (name,) in values(items, "entity") if name and normalize_name(name)
    )
    normalized = {name: normalize_name(name) for name in counts}
    pairs = combinations_with_replacement(counts, 2)
    expected = [
        (
            name,
            normalized[name],
            counts[name],
            min(names, key=lambda n: (-counts[n], n)),
            len(names),
        )
        for names in components(
            (a, b) for a, b in pairs if is_one_edit_apart(normalized[a], normalized[b])
        )
        for name in names
    ]
    assert values(entity_name_clusters(items)) == sorted(expected)


@pytest.mark.parametrize("tables", ["odd", "chain"])
def test_account_groups(spark, odd_dir, tables):
    accounts = random.Random(2).sample(range(-50, 400), 300)
    chain_rows = [
        item(2 * n + i, n, gr_docn=str(accounts[n + i]))
        for n in range(299)
        for i in (0, 1)
    ]
    null_key_bridge_rows = [item(900 + i, None, gr_docn=str(900 + i)) for i in (0, 1)]
    disconnected_rows = [
        item(910, 900, gr_docn="900"),
        item(911, 901, gr_docn="901"),
        item(912, 901, 3),
    ]
    synthetic_df = create_df(
        spark, chain_rows + null_key_bridge_rows + disconnected_rows
    )
    items = read_items(spark, odd_dir) if tables == "odd" else clean_items(synthetic_df)

    edges, categories = [], defaultdict(str)
    classified_df = classify_items(items)
    for *key, account, category in values(
        classified_df, *INVOICE_KEY, "account_no", "category"
    ):
        if account and None not in key:
            edges.append((tuple(key), account))
            categories[tuple(key)] = category
    expected = []
    for nodes in components(edges):
        keys = [node for node in nodes if isinstance(node, tuple)]
        account_numbers = nodes.difference(keys)
        all_filed = all(categories[key] == "T1" for key in keys)
        expected += [
            (*key, min(account_numbers), len(keys), len(account_numbers), all_filed)
            for key in keys
        ]
    assert values(account_invoice_groups(items)) == sorted(expected)
