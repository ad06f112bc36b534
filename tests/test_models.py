import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingdesk import clean_items, invoice_summary
from filingdesk.catalog import QUERIES
from filingdesk.models import anomalies, filing, segments
from filingdesk.models.forecast import forecast_monthly_objections
from filingdesk.models.linkage import link_invoice_records
from filingdesk.sources.tables import read_items
from filingdesk.spec import INVOICE_KEY
from filingdesk.storage.scratch import materialize
from tests.support import assert_same_rows, create_df, item, collect_records, values


@pytest.fixture(scope="module")
def invoices(spark, data_root):
    return materialize(invoice_summary(read_items(spark, str(data_root / "sf0.01"))))


def build_invoice_summary(spark, rows):
    return invoice_summary(clean_items(create_df(spark, rows)))


def get_train_test_data(scored_df, invoices, label_col):
    """Return the training labels by entity and the labeled test rows as (entity, row) pairs."""
    entities = {
        tuple(key): entity for *key, entity in values(invoices, *INVOICE_KEY, "entity")
    }
    train, test = defaultdict(list), []
    for row in collect_records(scored_df):
        entity = entities.pop(tuple(row[name] for name in INVOICE_KEY))
        if row["split"] == "train" and row[label_col] is not None:
            train[entity].append(row[label_col])
        if row["split"] == "test" and row[label_col] is not None:
            test.append((entity, row))
    assert not entities
    return train, test


def test_filing_probability_meets_baseline_without_label_leakage(
    spark, invoices, tmp_path
):
    scored_df = filing.predict_filing(invoices, str(tmp_path / "a"))
    train, test = get_train_test_data(scored_df, invoices, "is_filed")
    global_rate = mean(label for labels in train.values() for label in labels)
    smoothed_rates = {
        e: (sum(train[e]) + 5 * global_rate) / (len(train[e]) + 5) for e, _ in test
    }
    model_brier = mean((row["probability"] - row["is_filed"]) ** 2 for _, row in test)
    baseline_brier = mean(
        (smoothed_rates[entity] - row["is_filed"]) ** 2 for entity, row in test
    )
    assert model_brier <= baseline_brier
    errors = spark.read.parquet(str(tmp_path / "a/errors")).first()
    assert (errors.model, errors.baseline) == pytest.approx(
        (model_brier, baseline_brier)
    )

    is_train = F.col("objection_date") < F.lit(date(2024, 1, 1))
    masked_df = invoices.withColumn(
        "category", F.when(is_train, F.col("category")).otherwise("T3")
    )
    rescored_df = filing.predict_filing(masked_df, str(tmp_path / "b"))
    assert_same_rows(rescored_df.drop("is_filed"), scored_df.drop("is_filed"))


def test_filing_days_meet_baseline_without_label_leakage(spark, invoices, tmp_path):
    scored_df = filing.predict_filing_days(invoices, str(tmp_path / "a"))
    train, test = get_train_test_data(scored_df, invoices, "actual_days")
    global_median = median(days for labels in train.values() for days in labels)
    entity_medians = {
        e: median(train[e]) if len(train[e]) >= 5 else global_median for e, _ in test
    }
    model_mae = mean(abs(row["predicted_days"] - row["actual_days"]) for _, row in test)
    baseline_mae = mean(
        abs(entity_medians[entity] - row["actual_days"]) for entity, row in test
    )
    assert model_mae <= baseline_mae
    errors = spark.read.parquet(str(tmp_path / "a/errors")).first()
    assert (errors.model, errors.baseline) == pytest.approx((model_mae, baseline_mae))

    is_train = F.col("objection_date") < F.lit(date(2024, 1, 1))
    masked_df = invoices.withColumn(
        "filing_date", F.when(is_train, F.col("filing_date"))
    )
    rescored_df = filing.predict_filing_days(masked_df, str(tmp_path / "b"))
    assert_same_rows(rescored_df.drop("actual_days"), scored_df.drop("actual_days"))


@pytest.mark.parametrize("year, probability, days", [(2024, 0.5, 0), (2023, 1.0, 65)])
def test_models_predict_constants_with_insufficient_data(
    spark, tmp_path, year, probability, days
):
    rows = [item(1, 1, gl_fecha=datetime(year, 12, 31)), item(2, 2, gl_fecha=None)]
    invoices_df = build_invoice_summary(spark, rows)
    probabilities_df = filing.predict_filing(invoices_df, str(tmp_path / "a"))
    assert values(probabilities_df, "probability") == [(probability,)] * 2
    filing_days_df = filing.predict_filing_days(invoices_df, str(tmp_path / "b"))
    assert values(filing_days_df, "predicted_days") == [(days,)] * 2


def test_forecast_beats_seasonal_naive_baseline_without_leakage(invoices):
    forecast_df = forecast_monthly_objections(invoices)
    rows = collect_records(forecast_df)
    model_error, baseline_error = (
        sum(abs(row[name] - row["actual_invoices"]) for row in rows)
        for name in ("forecast_invoices", "last_year_invoices")
    )
    assert model_error <= 0.9 * baseline_error

    counts = defaultdict(int)
    for entity, day in values(invoices, "entity", "objection_date"):
        if entity is not None and day:
            counts[entity, day.replace(day=1)] += 1
            counts[entity] += date(2022, 1, 1) <= day < date(2024, 7, 1)
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(
        (e, date(2024, m, 1), counts[e, date(2024, m, 1)], counts[e, date(2023, m, 1)])
        for e, n in list(counts.items())
        if isinstance(e, str) and n >= 30
        for m in range(7, 13)
    )
    train_df = invoices.filter(F.col("objection_date") < F.lit(date(2024, 7, 1)))
    reforecast_df = forecast_monthly_objections(train_df)
    assert_same_rows(
        reforecast_df.drop("actual_invoices"), forecast_df.drop("actual_invoices")
    )


def test_segments_converge_and_meet_quantile_baseline(invoices):
    rows = collect_records(
        segments.entity_segments(invoices).orderBy("share_t1", "entity")
    )
    points = np.array([[row[name] for name in segments.SHARE_COLUMNS] for row in rows])
    labels = np.array([row["segment"] for row in rows]) - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    actual = np.array([row["distance"] for row in rows])
    assert actual == pytest.approx(distances[np.arange(len(rows)), labels])
    assert (actual - distances.min(axis=1)).max() <= 2 * segments.CONVERGENCE_TOLERANCE
    buckets = np.array_split(points, 4)
    assert (actual**2).sum() <= sum(((b - b.mean(axis=0)) ** 2).sum() for b in buckets)


@pytest.mark.parametrize("states", [[1], [1, 1, 1, 1, 1, 3], [1] * 12 + [2, 3, 4]])
def test_few_distinct_payer_profiles_get_one_segment_each(spark, states):
    rows = [item(n, n, state, nom_terce=f"Payer {n}") for n, state in enumerate(states)]
    segments_df = segments.entity_segments(
        build_invoice_summary(spark, rows), min_invoices=1
    )
    actual = values(segments_df, "segment", "distance")
    assert set(actual) == {(segment, 0.0) for segment in range(1, len(set(states)) + 1)}


def test_anomalies_are_scored_per_payer(spark):
    rng = random.Random(4)

    def make_invoice(number, payer, amount, days=30, **overrides):
        filed_at = datetime(2024, 1, 10) + timedelta(
            days=round(days * rng.uniform(0.7, 1.4))
        )
        raw_amount = str(round(amount * rng.uniform(0.5, 2)))
        return (
            item(
                number,
                number,
                nom_terce=payer,
                vr_glosa=raw_amount,
                fecha_rep=str(filed_at),
            )
            | overrides
        )

    rows = [make_invoice(n, "Small", 1e3) for n in range(300)]
    rows += [
        make_invoice(n, "Large", 1e7, days=300, estatus1="C3") for n in range(300, 600)
    ]
    rows += [
        make_invoice(901, "small.", 1e7),
        make_invoice(902, "Small", 1e3, days=300),
        make_invoice(903, "Small", 1e3, estatus1="C3"),
    ]
    features_df = anomalies.bin_invoice_features(clean_items(create_df(spark, rows)))
    ranked_df = anomalies.rank_invoices(
        features_df, anomalies.fit_surprisal_scores(features_df)
    )
    actual = values(ranked_df, "position", "invoice_no", "reason")
    assert [position for position, _, _ in actual] == list(range(1, 604))
    assert {row[1:] for row in actual[:3]} == {
        (901, "amount"),
        (902, "delays"),
        (903, "statuses"),
    }


def test_links_corrupted_keys_but_not_adjacent_invoices(spark, tmp_path):
    rng, rows, ground_truth = random.Random(6), [], {}

    def add_record(origin, key, true_key, n_items, **fields):
        ground_truth[origin, *key] = true_key
        raw_key = [None if part is None else str(part) for part in key]
        fields |= dict(
            zip(["fc_serie", "fc_docn", "gl_docn"], raw_key), source_file=origin
        )
        rows.extend(item(len(rows), **fields) for _ in range(n_items))

    def make_random_fields():
        day = datetime(2023, 1, 1) + timedelta(days=rng.randrange(700))
        answered_at = day + timedelta(days=rng.randrange(30))
        return {
            "nom_terce": f"Payer {rng.randrange(20)}",
            "gl_fecha": day,
            "fecha_gl": answered_at,
        }

    # The keys are synthetic and deliberately corrupted to mimic the errors found in exports.
    for n in range(240):
        key = series, number, patient = "FE", 100_037 + 1000 * n, 5_000_000 + 137 * n
        fields = make_random_fields()
        add_record("main", key, key, 3, **fields)
        adjacent_key = (series, number + 1, patient)
        add_record("main", adjacent_key, adjacent_key, 2, **make_random_fields())
        corrupted_keys = [
            ("fe ", number, patient),
            (None, number, patient),
            ("FF", number, patient),
            (series, None, patient),
            (series, number * 10, patient),
            (series, number + 36, patient),
            (series, number, None),
            (series, number, patient // 10),
        ]
        add_record(
            rng.choice(["main", "other"]), corrupted_keys[n % 8], key, 1, **fields
        )

    items = clean_items(create_df(spark, rows)).withColumn(
        "origin", F.col("source_file")
    )
    linked_df = link_invoice_records(items, str(tmp_path))
    actual = values(
        linked_df, "origin", *INVOICE_KEY, *[f"linked_{name}" for name in INVOICE_KEY]
    )
    assert len(actual) == len(ground_truth)
    assert mean(ground_truth[row[:4]] == row[4:] for row in actual) >= 0.99
    assert (tmp_path / "model.json").exists()


def test_recurring_patients_with_similar_numbers_are_not_linked(spark, tmp_path):
    # Two patients share invoice 500, and each also has a separate invoice.
    # A third patient's number appears twice with a ".0" suffix.
    keys = [(500, "1000341"), (500, "1000421"), (7100, "1000341"), (82_000, "1000421")]
    keys += [
        (number, patient)
        for number in (630, 9999)
        for patient in ("2000555", "2000555.0")
    ]
    keys += [(44, "3000777"), (44, "3000777"), (44, "3000778")]
    rows = [
        item(row, number, gl_docn=patient) for row, (number, patient) in enumerate(keys)
    ]
    items = clean_items(create_df(spark, rows)).withColumn("origin", F.lit("main"))
    linked_df = link_invoice_records(items, str(tmp_path)).filter(
        "patient_no != linked_patient_no"
    )
    assert values(linked_df, "patient_no", "linked_patient_no") == [
        (3000778, 3000777),
        *[(20005550, 2000555)] * 2,
    ]


def test_null_key_with_ambiguous_matches_is_not_linked(spark, tmp_path):
    rows = [
        item(1, 500, gl_docn="111"),
        item(2, 500, gl_docn="999"),
        item(3, 500, gl_docn=None),
    ]
    items = clean_items(create_df(spark, rows)).withColumn("origin", F.lit("main"))
    linked_df = link_invoice_records(items, str(tmp_path))
    assert values(linked_df, "linked_patient_no", "n_records") == [
        (None, 1),
        (111, 1),
        (999, 1),
    ]


@pytest.mark.parametrize(
    "name, estimate, highest",
    [
        ("predict_filing", "probability", 1),
        ("predict_filing_days", "predicted_days", 365),
        ("forecast_monthly_objections", "forecast_invoices", math.inf),
        ("entity_segments", "distance", 2),
        ("invoice_anomaly_scores", "score", math.inf),
        ("link_invoice_records", "n_records", math.inf),
    ],
)
def test_estimates_stay_in_range_on_edge_case_data(
    spark, odd_dir, name, estimate, highest
):
    actual = [value for (value,) in values(QUERIES[name](spark, odd_dir), estimate)]
    assert actual and all(
        math.isfinite(value) and 0 <= value <= highest for value in actual
    )
