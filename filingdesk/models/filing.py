"""Predict whether an invoice will be fully billed and filed, and how many days filing takes.

Both jobs take invoice summaries, save a model under ``folder/model``, score every invoice with the
saved model, and write the test errors of the model and a simple baseline to ``folder/errors``. To
avoid leakage, models use only features known at objection time and labels from the training set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import hash_columns
from filingdesk.layout import FILED
from filingdesk.models.features import (
    DEFAULT_SPLIT,
    TimeSplit,
    signed_log_bin,
    payer_id,
)
from filingdesk.operators.joins import join_lookup
from filingdesk.spec import INVOICE_KEY
from filingdesk.storage.files import HadoopPath, store
from filingdesk.storage.scratch import materialize

# Pseudo-count for smoothing each payer's filing rate toward the global rate.
PRIOR_INVOICES = 5
MAX_FILING_DAYS = 365


def predict_filing(
    invoices: DataFrame, folder: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return each invoice's ``split``, ``is_filed`` label and predicted filing ``probability``."""
    examples = _build_examples(invoices, split, is_filed=F.col("category") == FILED)
    train = examples.filter(F.col("split") == "train")
    global_rate = fit_filing_model(train, f"{folder}/model")
    scored = store(score_filing(examples, f"{folder}/model"), f"{folder}/scores")

    label = F.col("is_filed").cast("double")
    _write_error_metrics(
        scored,
        _filed_counts(train, "spelling"),
        {"model": F.col("probability"), "baseline": _smoothed_filing_rate(global_rate)},
        lambda prediction: (prediction - label) ** 2,
        "mean_squared_error",
        folder,
    )
    return scored.select(*INVOICE_KEY, "split", "is_filed", "probability")


def fit_filing_model(train: DataFrame, path: str) -> float:
    """Fit and save a logistic regression on payer filing rate, invoice size and invoice amount.

    The features are binned, so one aggregation reduces any number of invoices to a bounded table
    of counts to train on. Returns the global filing rate, or 0.5 if ``train`` is empty.
    """
    n_invoices, n_filed = _filed_counts(train).first()
    global_rate = n_filed / n_invoices if n_invoices else 0.5
    has_both_classes = 0 < n_filed < n_invoices
    payers = store(_filed_counts(train, "payer"), f"{path}/payers")
    if has_both_classes:
        # Exclude each invoice's own label from its payer's rate, as it is for an unseen invoice.
        leave_one_out = join_lookup(
            train, payers, ["payer"], spread_by=INVOICE_KEY
        ).withColumns(
            {
                "n": F.col("n") - 1,
                "n_filed": F.col("n_filed") - F.col("is_filed").cast("int"),
            }
        )
        weighted_examples = (
            leave_one_out.groupBy(
                _features(global_rate), F.col("is_filed").cast("double").alias("label")
            )
            .count()
            .orderBy("features", "label")
            .withColumn("features", array_to_vector("features"))
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1 / n_invoices, maxIter=30
        )
        regression.fit(weighted_examples).save(f"{path}/regression")
    HadoopPath(train.sparkSession, f"{path}/overall.json").write_json(
        {"share": global_rate, "learned": has_both_classes}
    )
    return global_rate


def score_filing(examples: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` using the model saved at ``path``."""
    spark = examples.sparkSession
    metadata = HadoopPath(spark, f"{path}/overall.json").read_json()
    if not metadata["learned"]:
        return examples.withColumn("probability", F.lit(metadata["share"]))
    payers = spark.read.parquet(f"{path}/payers")
    featurized = join_lookup(
        examples, payers, ["payer"], "left", INVOICE_KEY
    ).withColumn("features", array_to_vector(_features(metadata["share"])))
    scored = LogisticRegressionModel.load(f"{path}/regression").transform(featurized)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_filing_days(
    invoices: DataFrame, folder: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return each invoice's ``split``, ``actual_days`` to filing and ``predicted_days``.

    ``actual_days`` is null unless the invoice was fully filed in 0 to ``MAX_FILING_DAYS`` days.
    """
    days = F.datediff("filing_date", "objection_date")
    has_valid_label = (F.col("category") == FILED) & days.between(0, MAX_FILING_DAYS)
    examples = _build_examples(
        invoices, split, actual_days=F.when(has_valid_label, days)
    )
    train = examples.filter((F.col("split") == "train") & F.isnotnull("actual_days"))
    global_median = fit_days_model(train, f"{folder}/model")
    scored = store(score_days(examples, f"{folder}/model"), f"{folder}/scores")

    baseline = F.when(F.col("n") >= PRIOR_INVOICES, F.col("median")).otherwise(
        global_median
    )
    _write_error_metrics(
        scored,
        _median_days(train, "spelling"),
        {"model": F.col("predicted_days"), "baseline": baseline},
        lambda prediction: F.abs(prediction - F.col("actual_days")),
        "mean_absolute_error",
        folder,
    )
    return scored.select(*INVOICE_KEY, "split", "actual_days", "predicted_days")


def fit_days_model(train: DataFrame, path: str) -> float:
    """Save each payer's median days. Returns the global median, or 0 if ``train`` is empty."""
    global_median = _median_days(train).first()["median"] or 0.0
    _median_days(train, "payer").write.parquet(f"{path}/payers")
    HadoopPath(train.sparkSession, f"{path}/overall.json").write_json(
        {"median": global_median}
    )
    return global_median


def score_days(examples: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_days``: the payer median smoothed toward the global one (pseudo-count 1)."""
    spark = examples.sparkSession
    global_median = F.lit(
        HadoopPath(spark, f"{path}/overall.json").read_json()["median"]
    )
    payers = spark.read.parquet(f"{path}/payers")
    smoothed = (F.col("n") * F.col("median") + global_median) / (F.col("n") + 1)
    return join_lookup(examples, payers, ["payer"], "left", INVOICE_KEY).select(
        *examples.columns, F.coalesce(smoothed, global_median).alias("predicted_days")
    )


def add_invoice_features(invoices: DataFrame) -> DataFrame:
    """Add the feature columns that the saved models need to score invoice summaries."""
    return invoices.withColumns(
        {
            "payer": payer_id(),
            "size": signed_log_bin(F.col("n_items"), 2),
            "worth": signed_log_bin(
                F.greatest(F.col("amount").cast("double"), F.lit(0.0))
            ),
        }
    )


def _build_examples(
    invoices: DataFrame, split: TimeSplit, **labels: Column
) -> DataFrame:
    columns = {"split": split.column(), "spelling": hash_columns("entity"), **labels}
    featurized = add_invoice_features(invoices).withColumns(columns)
    return materialize(
        featurized.select(*INVOICE_KEY, "payer", "size", "worth", *columns)
    )


def _filed_counts(train: DataFrame, *keys: str) -> DataFrame:
    return train.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if("is_filed").alias("n_filed")
    )


def _median_days(train: DataFrame, *keys: str) -> DataFrame:
    """Compute exact median days. Spark keeps a count per distinct value, at most 366 here."""
    return train.groupBy(*keys).agg(
        F.count("*").alias("n"), F.median("actual_days").alias("median")
    )


def _smoothed_filing_rate(global_rate: float) -> Column:
    smoothed = (F.col("n_filed") + PRIOR_INVOICES * global_rate) / (
        F.col("n") + PRIOR_INVOICES
    )
    return F.coalesce(smoothed, F.lit(global_rate))


def _features(global_rate: float) -> Column:
    rate = _smoothed_filing_rate(global_rate)
    return F.array(F.round(F.log(rate / (1 - rate)), 1), "size", "worth").alias(
        "features"
    )


def _write_error_metrics(
    scored: DataFrame,
    baseline_stats: DataFrame,
    predictions: dict[str, Column],
    loss: Callable[[Column], Column],
    metric: str,
    folder: str,
) -> None:
    test = scored.filter(F.col("split") == "test")
    join_lookup(
        test, materialize(baseline_stats), ["spelling"], "left", INVOICE_KEY
    ).agg(
        F.lit(metric).alias("metric"),
        F.count(loss(predictions["model"])).alias("n_invoices"),
        *[
            F.avg(loss(prediction)).alias(name)
            for name, prediction in predictions.items()
        ],
    ).write.parquet(
        f"{folder}/errors"
    )
