import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filingdesk.llm import settings
from filingdesk.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    mix_sources,
    plan_mixture,
    select_mixture,
)
from filingdesk.llm.queries import source_mixture
from tests.llm.corpus import table, token_ids, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, values

SIZED_DOCUMENT_SCHEMA = "doc_id long, domain string, lang string, n_tokens long"
UNIFORM_LEVELS = (MixtureLevel("domain"), MixtureLevel("lang"))


def compute_budgets(spark, leaves, recipe):
    docs = table(
        spark, [(n, *leaf) for n, leaf in enumerate(leaves)], SIZED_DOCUMENT_SCHEMA
    )
    return [
        row[2]
        for row in values(plan_mixture(docs, recipe), "level_0", "level_1", "budget")
    ]


def allocate_budget(budget, capacities, weights):
    """Allocate by weight, capping each child at its capacity and redistributing the remainder."""
    allocations = {}
    while unallocated := capacities.keys() - allocations.keys():
        rate = (budget - sum(allocations.values())) / sum(
            weights[name] for name in unallocated
        )
        capped = {
            name for name in unallocated if capacities[name] < weights[name] * rate
        }
        allocations |= {
            name: min(capacities[name], weights[name] * rate)
            for name in capped or unallocated
        }
    return allocations


def test_shortfall_is_redistributed_to_siblings_first(spark):
    leaves = [("a", "de", 10), ("a", "en", 1000), ("b", "de", 1000), ("b", "en", 1000)]
    assert compute_budgets(
        spark, leaves, MixtureRecipe(UNIFORM_LEVELS, tokens=400, max_epochs=2)
    ) == [20, 180, 100, 100]


def test_shortfall_propagates_to_parent_when_siblings_are_exhausted(spark):
    leaves = [("a", "de", 10), ("a", "en", 50), ("b", "de", 1000), ("b", "en", 1000)]
    assert compute_budgets(
        spark, leaves, MixtureRecipe(UNIFORM_LEVELS, tokens=400, max_epochs=2)
    ) == [20, 100, 140, 140]


def test_path_weights_override_name_weights_and_zero_weight_excludes_source(spark):
    leaves = [
        ("a", "de", 900),
        ("a", "en", 900),
        ("b", "de", 900),
        ("b", "en", 30),
        ("c", "en", 9),
    ]
    levels = (
        MixtureLevel("domain", {"c": 0}),
        MixtureLevel("lang", {"de": 3, "b/de": 0}),
    )
    assert compute_budgets(
        spark, leaves, MixtureRecipe(levels, tokens=430, max_epochs=1)
    ) == [300, 100, 0, 30, 0]


def test_many_siblings_reach_capacity_simultaneously(spark):
    capacities = {f"host{n:04d}": (10, 20, 40, 5000)[n % 4] for n in range(2000)}
    weight_overrides = {"host0001": 2, "host0002": 4, "host0003": 7}
    recipe = MixtureRecipe(
        (MixtureLevel("domain"), MixtureLevel("lang", weight_overrides)),
        tokens=85_600,
        max_epochs=1,
    )
    expected = allocate_budget(
        recipe.tokens, capacities, dict.fromkeys(capacities, 1) | weight_overrides
    )
    actual = compute_budgets(
        spark, [("web", *leaf) for leaf in capacities.items()], recipe
    )
    assert actual == [round(expected[name]) for name in capacities]
    assert actual[:8] == [10, 20, 40, 700, 10, 20, 40, 100]


def test_multi_epoch_selection_matches_reference_implementation(spark):
    rng = random.Random(0)
    languages = ["en"] * 6 + ["de", None]
    rows = [
        (n, rng.choice("aaaabc"), rng.choice(languages), rng.randint(1, 90))
        for n in range(900)
    ]
    domain_weights = {"a": 1, "b": 2, "c": 4}
    lang_weights = {"en": 2, "de": 1, None: 0.5}
    levels = (
        MixtureLevel("domain", domain_weights),
        MixtureLevel("lang", {"en": 2, "de": 1}, default=0.5),
    )
    recipe = MixtureRecipe(levels, share=0.9, max_epochs=2.5, seed=7)
    docs = table(spark, rows, SIZED_DOCUMENT_SCHEMA)
    epoch_ranks = F.array(
        *[F.xxhash64(F.lit(7), F.lit(n).cast("bigint"), "doc_id") for n in range(3)]
    )
    ranks_by_doc = dict(docs.select("doc_id", epoch_ranks).collect())

    leaves = defaultdict(lambda: defaultdict(dict))
    for doc_id, domain, lang, n_tokens in rows:
        leaves[domain][lang][doc_id] = n_tokens
    leaf_capacities = {
        domain: {
            lang: int(2.5 * sum(token_counts.values()))
            for lang, token_counts in langs.items()
        }
        for domain, langs in leaves.items()
    }
    domain_capacities = {
        domain: sum(langs.values()) for domain, langs in leaf_capacities.items()
    }
    expected = []
    for domain, domain_budget in allocate_budget(
        0.9 * sum(r[3] for r in rows), domain_capacities, domain_weights
    ).items():
        for lang, budget in allocate_budget(
            domain_budget, leaf_capacities[domain], lang_weights
        ).items():
            token_counts, remaining = leaves[domain][lang], round(budget)
            for epoch, _, doc_id in sorted(
                (e, ranks_by_doc[n][e], n) for n in token_counts for e in range(3)
            ):
                if remaining > 0:
                    expected.append((doc_id, epoch, ranks_by_doc[doc_id][epoch]))
                remaining -= token_counts[doc_id]

    mixed = mix_sources(docs, recipe)
    assert values(mixed, "doc_id", "epoch", "rank") == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert_same_rows(mixed, mix_sources(docs.repartition(7), recipe))


def test_handles_duplicates_nulls_and_edge_case_token_counts(spark):
    rows = [
        *[(1, "twins", "en", 10)] * 2,
        *[(None, "nameless", "en", 10)] * 2,
        (2, None, None, 10**12),
        (3, "hollow", "en", None),
        (4, "hollow", "en", -5),
    ]
    docs = with_conflicting_columns(table(spark, rows, SIZED_DOCUMENT_SCHEMA))
    mixed = mix_sources(docs, MixtureRecipe(UNIFORM_LEVELS, tokens=15))
    assert values(mixed, "doc_id", "epoch") == [
        (None, 0),
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
    ]
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert set(values(mixed, "row", "cut", "uses", "`a.b`")) == {("mine",) * 4}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    docs = table(spark, [], SIZED_DOCUMENT_SCHEMA)
    recipe = MixtureRecipe(UNIFORM_LEVELS)
    plan = plan_mixture(docs, recipe)
    assert (
        collect_records(plan)
        == collect_records(select_mixture(docs, plan, recipe))
        == []
    )
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError):
        MixtureRecipe(())


def test_sample_domain_proportions_match_configured_weights(spark, sample_dir):
    documents = collect_records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    token_counts = {row["doc_id"]: len(token_ids(row["text"])) for row in documents}
    mixed = collect_records(source_mixture(spark, sample_dir))
    assert all(
        row["n_tokens"] == token_counts[row["doc_id"]] and row["epoch"] < 3
        for row in mixed
    )
    tokens_by_domain = Counter()
    for row in mixed:
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    for domain, weight in settings.RECIPE.levels[0].weights.items():
        assert 100 * tokens_by_domain[
            domain
        ] / tokens_by_domain.total() == pytest.approx(weight, abs=5)
