import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from filingdesk.llm import near_duplicates
from filingdesk.llm.minmax import MinHashSpec, MinMaxHasher, hash_shingles
from filingdesk.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from filingdesk.llm.queries import near_duplicate_groups
from filingdesk.sqltext import statement
from tests.llm.corpus import (
    create_documents_df,
    prose,
    replace_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, components, collect_records, values

SPEC = MinHashSpec(percent=85)


def plain_set(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def reference_groups(texts, threshold_percent):
    sets = list(map(plain_set, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    component_ids = {
        member: min(group) for group in components(edges) for member in group
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in enumerate(sets)
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    spec = MinHashSpec(percent=50, band_size=6)
    hasher = MinMaxHasher(spec)
    shingles = np.random.default_rng(0).permutation(hash_shingles(prose(1, 5004), 5))
    matches = hasher.signature(shingles[:4000]) == hasher.signature(shingles[1000:])
    assert len(matches) == spec.n_bands * spec.band_size
    assert [half.mean() for half in np.split(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.03
    )


def test_band_collision_rate_matches_theory_at_threshold():
    hasher, collision_rates = MinMaxHasher(SPEC), []
    for seed in range(400):
        words = prose(seed, 24).split()
        shingle_sets = [
            hash_shingles(" ".join(part), 5) for part in (words, words[:21])
        ]
        collision_rates.append(
            (hasher.buckets(shingle_sets[0]) == hasher.buckets(shingle_sets[1])).mean()
        )
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.85**6, abs=0.02
    )
    assert (1 - 0.85**6) ** SPEC.n_bands <= SPEC.miss_rate


def test_groups_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 4000)
    rng = random.Random(0)
    base_text = prose(1, 160)
    passage = prose(2, 120)
    chain_words = prose(3, 400).split()
    # Cover near-threshold variants of a base text (itself excluded), texts that only share a
    # passage, and a chain in which only adjacent texts are similar.
    texts = [
        replace_words(
            base_text, *rng.sample(range(0, 160, 4), rng.randint(2, 4)), seed=n % 3
        )
        for n in range(220)
    ]
    texts += [f"{passage} {prose(100 + n, rng.randint(8, 40))}" for n in range(80)]
    texts += [" ".join(chain_words[i : i + 120]) for i in range(0, 280, 8)]
    # Sharing 17 of 20 shingles is exactly at the threshold; 17 of 21 is below it.
    texts += [prose(4, 24), prose(4, 21), prose(5, 25), prose(5, 21)]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "É",
        "é",
        "a\u00a0b",
        *[prose(6)] * 30,
    ]
    texts += [
        prose(7, 20_000),
        replace_words(prose(7, 20_000), 5),
        f"{prose(7, 9000)} {prose(8, 9000)}",
    ]
    rng.shuffle(texts)
    assert values(
        group_near_duplicates(create_documents_df(spark, texts), SPEC)
    ) == reference_groups(texts, 85)


def test_tiled_comparison_finds_edges_missed_by_hubs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 500)
    monkeypatch.setattr(
        MinMaxHasher, "buckets", lambda self, shingles: np.zeros(1, np.int64)
    )
    texts = [replace_words(prose(n % 12, 150), 9, seed=n) for n in range(30)] + [
        prose(50),
        prose(51),
    ]
    assert values(
        group_near_duplicates(create_documents_df(spark, texts), SPEC)
    ) == reference_groups(texts, 85)


def test_handles_null_and_duplicate_ids(spark):
    first, second, third = (prose(n, 150) for n in range(3))
    rows = [
        (None, first),
        (2, replace_words(first, 9)),
        (2, replace_words(first, 9)),
        (3, first),
    ]
    rows += [
        (3, second),
        (4, replace_words(second, 9)),
        (None, third),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    assert values(group_near_duplicates(docs_df), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 2, False),
        *[(2, 2, True)] * 2,
        (3, 2, False),
        (3, 3, True),
        (4, 3, False),
        *[(5, 5, True)] * 2,
        (6, 6, True),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [rows[n] for n in (6, 1, 4, 7, 9)]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_records(group_near_duplicates(table(spark, []))) == []
    with pytest.raises(ValueError):
        MinHashSpec(percent=0)


def test_sample_groups_match_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    groups_df = near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, statement("near_duplicate_groups"), data_dir)
