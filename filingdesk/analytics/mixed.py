"""Reports on mixed invoices: their state patterns, where they occur, and the items responsible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingdesk.functions.common import count_sum, money_sum
from filingdesk.functions.states import (
    STATE_COUNTS,
    STATES,
    category_from_mask,
    has_filing_date,
    mask_has_state,
    aggregate_state_mask,
)
from filingdesk.layout import MIXED
from filingdesk.operators.invoices import invoice_summary, with_state
from filingdesk.operators.joins import join_lookup, order_keys_strings_last
from filingdesk.operators.windows import group_min, with_window_measures, running_max
from filingdesk.spec import INVOICE_KEY, ITEM_ID
from filingdesk.storage.scratch import materialize

# Maximum gap in days between consecutive objections in the same round.
MAX_GAP_DAYS = 14


def mixed_invoice_patterns(items: DataFrame) -> DataFrame:
    """Aggregate mixed invoices by state combination, such as ``1+2+4``, into at most 11 rows."""
    pattern = F.concat_ws(
        "+", *[F.when(mask_has_state("states", s), str(s)) for s in STATES]
    )
    patterns = (
        items.groupBy(*INVOICE_KEY)
        .agg(
            aggregate_state_mask().alias("states"),
            F.count("*").alias("n_items"),
            money_sum().alias("amount"),
            money_sum(where=~has_filing_date()).alias("unfiled_amount"),
        )
        .filter(F.bit_count("states") > 1)
        .groupBy(pattern.alias("pattern"))
        .agg(
            F.count("*").alias("n_invoices"),
            F.sum("n_items").alias("n_items"),
            money_sum().alias("amount"),
            money_sum("unfiled_amount").alias("unfiled_amount"),
        )
    )
    n_mixed = F.sum("n_invoices").over(Window.partitionBy())
    return patterns.withColumn("invoice_share", F.col("n_invoices") / n_mixed)


def mixed_invoice_worklist(items: DataFrame) -> DataFrame:
    """Return items that are not in their invoice's most common state, each with a reference item.

    The reference (``model_*`` columns) is the closest preceding item in the most common state,
    falling back to the invoice's first item in that state.
    """
    state_counts = F.array(*STATE_COUNTS)
    modal_state = F.array_position(state_counts, F.array_max(state_counts)).cast("int")
    mixed_invoices = materialize(
        invoice_summary(items, first=())
        .filter(F.col("category") == MIXED)
        .select(*INVOICE_KEY, modal_state.alias("usual_state"))
    )
    output_cols = [*ITEM_ID, *INVOICE_KEY, "state", "usual_state", "amount"]
    mixed_items = join_lookup(with_state(items), mixed_invoices, INVOICE_KEY)
    is_modal_state = F.col("state") == F.col("usual_state")
    reference_item = F.when(
        is_modal_state, F.struct(*ITEM_ID, "account_no", "filing_date")
    )
    with_references = with_window_measures(
        materialize(mixed_items.select(*output_cols, "account_no", "filing_date")),
        INVOICE_KEY,
        ITEM_ID,
        earlier=running_max(reference_item),
        first=group_min(reference_item),
    )
    nearest_reference = F.coalesce("earlier", "first")
    return with_references.filter(~is_modal_state).select(
        *output_cols,
        nearest_reference["source_file"].alias("model_file"),
        nearest_reference["source_row"].alias("model_row"),
        nearest_reference["account_no"].alias("model_account_no"),
        nearest_reference["filing_date"].alias("model_filing_date"),
    )


def mixed_invoice_drivers(
    items: DataFrame, min_invoices: int = 20, min_lift_percent: int = 150
) -> DataFrame:
    """Find combinations of payer, series and year with an unusually high rate of mixed invoices.

    Single-item invoices are excluded because they cannot be mixed. ``lift`` is a group's mixed
    rate divided by the overall rate. The lift threshold is checked with exact decimal arithmetic.
    """
    dimensions = ["entity", "series", "objection_year"]
    grouped_by = F.concat_ws(
        "+", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    subtotals = materialize(
        invoice_summary(items, first=["entity", "objection_date"])
        .filter(F.col("n_items") > 1)
        .groupBy("entity", "series", F.year("objection_date").alias("objection_year"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("category") == MIXED).alias("mixed"),
        )
    )
    total_invoices, total_mixed = subtotals.agg(
        count_sum("n"), count_sum("mixed")
    ).first()
    observed = F.col("n_mixed").cast("decimal(19,0)") * total_invoices
    expected = F.col("n_invoices").cast("decimal(19,0)") * total_mixed
    return (
        subtotals.cube(*dimensions)
        .agg(
            grouped_by.alias("grouped_by"),
            F.sum("n").alias("n_invoices"),
            F.sum("mixed").alias("n_mixed"),
        )
        .filter((F.col("grouped_by") != "") & (F.col("n_invoices") >= min_invoices))
        .filter(
            (F.col("n_mixed") > 0) & (observed * 100 >= expected * min_lift_percent)
        )
        .select(
            "grouped_by",
            *dimensions,
            "n_invoices",
            "n_mixed",
            (observed.cast("double") / expected.cast("double")).alias("lift"),
        )
    )


def objection_rounds(items: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionize each invoice's dated items into objection rounds and classify each round.

    Items are pre-aggregated by invoice and day, so a window partition has at most one row per day.
    """
    key_cols = order_keys_strings_last(items, INVOICE_KEY)
    date_window = Window.partitionBy(*key_cols).orderBy("objection_date")
    gap_days = F.datediff("objection_date", F.lag("objection_date").over(date_window))
    return (
        items.filter(F.col("objection_date").isNotNull())
        .groupBy(*key_cols, "objection_date")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("amount"),
            aggregate_state_mask().alias("states"),
        )
        .withColumn("gap_days", F.when(gap_days > max_gap_days, gap_days))
        .withColumn("round_no", (F.count("gap_days").over(date_window) + 1).cast("int"))
        .groupBy(*INVOICE_KEY, "round_no")
        .agg(
            F.min("objection_date").alias("first_date"),
            F.max("objection_date").alias("last_date"),
            F.sum("n").alias("n_items"),
            money_sum().alias("amount"),
            category_from_mask(F.bit_or("states")).alias("round_category"),
            F.max("gap_days").alias("gap_days"),
        )
    )
