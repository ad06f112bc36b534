import bisect
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filingdesk import classify_items, clean_items, invoice_summary
from filingdesk.catalog import QUERIES
from filingdesk.estimates import samples, screening, sketches
from filingdesk.sources.tables import read_items
from filingdesk.spec import INVOICE_KEY
from filingdesk.storage.editions import Editions
from filingdesk.storage.files import store
from tests.support import (
    assert_same_rows,
    create_df,
    item,
    nulls_first,
    collect_records,
    values,
)


@pytest.fixture(params=["odd", "larger"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def key_of(row):
    return tuple(row[name] for name in INVOICE_KEY)


def test_approx_period_counts_are_within_tolerance(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in collect_records(read_items(spark, data_dir)):
        day = row["objection_date"]
        for period in ["all", *([f"{day:%Y}", f"{day:%Y-%m}"] if day else ["undated"])]:
            keys_by_period[period].append(key_of(row))
    actual = values(QUERIES["approx_invoice_counts"](spark, data_dir))
    assert [row[0] for row in actual] == sorted(keys_by_period)
    for period, n_items, n_invoices, n_patients in actual:
        keys = keys_by_period[period]
        assert n_items == len(keys)
        assert n_invoices == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert n_patients == pytest.approx(
            len({key[2] for key in keys} - {None}), rel=0.05, abs=2
        )


def test_quantiles_are_input_amounts_within_rank_tolerance(spark, data_dir):
    amounts = defaultdict(list)
    classified_df = classify_items(read_items(spark, data_dir))
    for category, amount in values(classified_df, "category", "amount"):
        amounts[category].append(amount)
    actual = values(QUERIES["approx_amount_quantiles"](spark, data_dir))
    assert len(actual) == 5 * len(amounts)
    for category, percent, n_items, amount in actual:
        sorted_amounts = amounts[category]
        min_rank = bisect.bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect.bisect_right(sorted_amounts, amount)
        tolerance = 0.001 * n_items + 1
        assert n_items == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= percent / 100 * n_items <= max_rank + tolerance


def test_quantile_preserves_precision_of_large_amount(spark):
    items = clean_items(
        create_df(spark, [item(1, vr_glosa="999999999999999999,999999")])
    )
    actual = values(sketches.amount_quantiles(items, [50]), "approx_amount")
    assert actual == [(Decimal("999999999999999999.999999"),)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    def generate_keys(start, end):
        return spark.range(start, end).select(
            F.lit("FE").alias("series"),
            F.col("id").alias("invoice_no"),
            F.pmod(F.xxhash64("id"), F.lit(10**7)).alias("patient_no"),
        )

    def get_size_bytes(folder):
        return sum(
            path.stat().st_size for path in (tmp_path / folder).glob("*.parquet")
        )

    known_keys_df = store(generate_keys(0, 100_000), str(tmp_path / "keys"))
    bloom_filter_df = store(
        screening.build_bloom_filter(known_keys_df), str(tmp_path / "filter")
    )
    screened_df = screening.screen_invoices(
        generate_keys(50_000, 150_000), bloom_filter_df
    )
    positive_counts_df = (
        screened_df.filter("maybe_known").groupBy(F.col("invoice_no") < 100_000).count()
    )
    assert dict(values(positive_counts_df))[True] == 50_000
    assert dict(values(positive_counts_df))[False] < 0.01 * 50_000
    assert get_size_bytes("filter") < get_size_bytes("keys") / 5


def test_audit_sample_draws_uniformly_from_each_stratum(spark, data_dir, tmp_path):
    items = read_items(spark, data_dir)
    strata = defaultdict(list)
    for row in collect_records(invoice_summary(items)):
        strata[
            row["category"], row["objection_date"] and row["objection_date"].year
        ].append(row)
    sample = collect_records(QUERIES["audit_sample"](spark, data_dir, str(tmp_path)))
    sizes = Counter((row["category"], row["objection_year"]) for row in sample)
    assert sizes == {stratum: min(25, len(rows)) for stratum, rows in strata.items()}
    assert sum(row["weight"] for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )

    sampled_keys = {key_of(row) for row in sample}
    in_first_half = []
    for rows in strata.values():
        keys = sorted(map(key_of, rows), key=nulls_first)
        if len(keys) > 25:
            in_first_half += [
                i < len(keys) / 2 for i, key in enumerate(keys) if key in sampled_keys
            ]
    assert (
        len(sampled_keys) == len(sample)
        and 0.3 <= sum(in_first_half) / len(in_first_half) <= 0.7
    )

    written_df = spark.read.parquet(Editions(spark, tmp_path).current().path("items"))
    assert_same_rows(
        written_df,
        [row for row in collect_records(items) if key_of(row) in sampled_keys],
    )


def test_audit_sample_depends_on_seed_not_partitioning(spark, odd_dir):
    items = read_items(spark, odd_dir)
    baseline = values(samples.audit_sample(items, 3))
    assert values(samples.audit_sample(items.repartition(5, "amount"), 3)) == baseline
    assert values(samples.audit_sample(items, 3, seed=2)) != baseline


def test_monetary_unit_sample_selects_first_item_reaching_each_point(spark):
    amounts = ["5", "-100", "9,999999", "0,000001", "0", "30"]
    items = clean_items(
        create_df(spark, [item(n, vr_glosa=text) for n, text in enumerate(amounts)])
    )
    sample_df = samples.monetary_unit_sample(items, start=5, interval=10)
    assert values(sample_df, "source_row", "running_amount", "n_points") == [
        (0, 5, 1),
        (3, 15, 1),
        (5, 45, 3),
    ]
    with pytest.raises(ValueError):
        samples.monetary_unit_sample(items, interval=0)
