"""Forecast how many invoices each payer objects to per month.

Per-payer counts are too noisy to estimate seasonality, so trend and seasonality are fitted to the
total across all payers. Each payer's forecast is that curve scaled by its recency-weighted share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import count_sum
from filingdesk.storage.scratch import materialize

HISTORY_START = date(2022, 1, 1)
HISTORY_MONTHS = 30
SHARE_HALF_LIFE_MONTHS = 18
MAX_MONTHLY_GROWTH = 0.1


def forecast_monthly_objections(
    invoices: DataFrame,
    start: date = HISTORY_START,
    history_months: int = HISTORY_MONTHS,
    months_ahead: int = 6,
    min_invoices: int = 30,
) -> DataFrame:
    """Return forecast, actual and prior-year invoice counts per payer and forecast month.

    Forecasts use only the history period and cover payers with at least ``min_invoices`` in it.
    """
    objection_date = F.col("objection_date")
    month = F.col("month")
    month_offset = (
        (F.year(objection_date) - start.year) * 12
        + F.month(objection_date)
        - start.month
    )
    horizon = range(history_months, history_months + months_ahead)
    counts = materialize(
        invoices.filter(F.isnotnull("entity") & month_offset.between(-12, horizon[-1]))
        .groupBy("entity", month_offset.alias("month"))
        .count()
    )
    in_history = month.between(0, history_months - 1)
    totals = dict(counts.filter(in_history).groupBy("month").sum("count").collect())
    fitted_totals = _fit_trend_and_seasonality(totals, horizon.stop)

    decay = 0.5 ** (np.arange(history_months)[::-1] / SHARE_HALF_LIFE_MONTHS)
    weights = decay / (
        sum(decay[offset] * total for offset, total in totals.items()) or 1
    )
    payer_share = F.sum(F.col("count") * F.get(F.lit(weights.tolist()), month))

    def build_forecast_struct(offset: int) -> Column:
        return F.struct(
            F.add_months(F.lit(start.replace(day=1)), offset).alias("forecast_month"),
            count_sum("count", month == offset).alias("actual_invoices"),
            count_sum("count", month == offset - 12).alias("last_year_invoices"),
            (payer_share * float(fitted_totals[offset])).alias("forecast_invoices"),
        )

    return (
        counts.groupBy("entity")
        .agg(
            count_sum("count", in_history).alias("n_history"),
            F.array(*map(build_forecast_struct, horizon)).alias("months"),
        )
        .filter(F.col("n_history") >= min_invoices)
        .select("entity", F.inline("months"))
    )


def _fit_trend_and_seasonality(totals: dict[int, int], n_months: int) -> np.ndarray:
    """Fit a log-linear trend with month-of-year effects and return the fitted monthly totals."""
    if not totals:
        return np.zeros(n_months)
    months, counts = np.array(sorted(totals.items())).T
    offsets = np.arange(n_months)
    design = np.column_stack(
        [np.ones(n_months), offsets - months[-1], np.eye(12)[offsets % 12]]
    )
    # Weight by count, since the variance of a log count is about 1 / count. The ridge penalty
    # shrinks the trend and seasonal effects toward zero when counts are too small to estimate them.
    weighted = design[months].T * counts
    penalty = np.diag([0, 1000, *[25] * 12])
    coefs = np.linalg.solve(
        weighted @ design[months] + penalty, weighted @ np.log(counts)
    )
    coefs[1] = np.clip(coefs[1], -MAX_MONTHLY_GROWTH, MAX_MONTHLY_GROWTH)
    return np.exp(design @ coefs)
