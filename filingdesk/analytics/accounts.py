"""Collection accounts, and the invoices that they tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import any_null, money_sum
from filingdesk.functions.states import has_account, has_filing_date
from filingdesk.operators.components import connected_components
from filingdesk.operators.joins import join_lookup
from filingdesk.operators.windows import with_window_measures, row_number
from filingdesk.spec import INVOICE_KEY
from filingdesk.storage.scratch import materialize


def collection_account_statement(items: DataFrame) -> DataFrame:
    """What each account gathers, and whether it is ``filed``, ``partial`` or ``unfiled``."""
    # Counting two things distinctly repeats each row, so the items are summed per invoice first.
    parts = (
        items.filter(has_account())
        .groupBy("account_no", *INVOICE_KEY, "entity", has_filing_date().alias("filed"))
        .agg(
            F.count("*").alias("n_items"),
            F.sum("amount").alias("amount"),
            F.min("filing_date").alias("first"),
            F.max("filing_date").alias("last"),
        )
    )
    status = F.when(F.bool_and("filed"), "filed").when(F.bool_or("filed"), "partial")
    return parts.groupBy("account_no").agg(
        F.sum("n_items").alias("n_items"),
        F.count_distinct(F.struct(*INVOICE_KEY)).alias("n_invoices"),
        F.count_distinct("entity").alias("n_entities"),
        money_sum().alias("amount"),
        money_sum(where=~F.col("filed")).alias("unfiled_amount"),
        F.min("first").alias("first_filing_date"),
        F.max("last").alias("last_filing_date"),
        status.otherwise("unfiled").alias("filing_status"),
    )


def account_filing_priorities(items: DataFrame) -> DataFrame:
    """The accounts whose filing alone would complete invoices, the most money first.

    An invoice waits for one account if all its items have an account and all the unfiled ones are
    on that one. Filing it turns the invoice into T1. ``amount`` is the whole of those invoices,
    and ``unfiled_amount`` the part that waits.
    """
    unfiled = ~has_filing_date()
    waiting_on = F.when(unfiled, F.col("account_no"))
    waits_for_one = F.bool_and(has_account()) & (F.min(waiting_on) == F.max(waiting_on))
    accounts = materialize(
        items.groupBy(*INVOICE_KEY)
        .agg(
            F.when(waits_for_one, F.min(waiting_on)).alias("account_no"),
            money_sum().alias("amount"),
            money_sum(where=unfiled).alias("unfiled_amount"),
            F.min(F.when(unfiled, F.col("objection_date"))).alias("waiting_since"),
        )
        .filter(F.isnotnull("account_no"))
        .groupBy("account_no")
        .agg(
            F.count("*").alias("n_invoices"),
            money_sum().alias("amount"),
            money_sum("unfiled_amount").alias("unfiled_amount"),
            F.min("waiting_since").alias("waiting_since"),
        )
    )
    ordered = accounts.withColumn("descending", -F.col("amount"))
    ranked = with_window_measures(
        ordered, [], ["descending", "account_no"], position=row_number()
    )
    return ranked.select("position", *accounts.columns)


def account_invoice_groups(items: DataFrame) -> DataFrame:
    """For each invoice with an account, the group that must be settled together with it.

    Invoices are tied by sharing an account, through chains of any length. A group is named after
    its least account. The graph has accounts as nodes, and only an invoice with several accounts
    links any, so an account with very many invoices adds nothing to it.
    """
    account = F.when(has_account(), F.col("account_no"))
    bookings = materialize(
        items.filter(~any_null(INVOICE_KEY))
        .groupBy(*INVOICE_KEY, account.alias("account"))
        .agg(F.bool_and(has_account() & has_filing_date()).alias("filed"))
    )
    invoices = materialize(
        bookings.groupBy(*INVOICE_KEY)
        .agg(
            F.min("account").alias("node"),
            F.count("account").alias("n_accounts"),
            F.bool_and("filed").alias("filed"),
        )
        .filter(F.col("n_accounts") > 0)
    )
    linking = invoices.filter(F.col("n_accounts") > 1).select(*INVOICE_KEY, "node")
    links = join_lookup(bookings, linking, INVOICE_KEY, spread_by=["account"])
    roots = connected_components(links.select("account", "node").distinct())

    members = join_lookup(invoices, roots, ["node"], "left", INVOICE_KEY).select(
        *INVOICE_KEY, F.coalesce("root", "node").alias("group_account"), "filed"
    )
    further_accounts = roots.withColumnRenamed("root", "group_account")
    groups = materialize(
        members.unionByName(further_accounts, allowMissingColumns=True)
        .groupBy("group_account")
        .agg(
            F.count("filed").alias("n_invoices"),
            (F.count("node") + 1).alias("n_accounts"),
            F.bool_and("filed").alias("all_filed"),
        )
    )
    return join_lookup(
        members.drop("filed"), groups, ["group_account"], spread_by=INVOICE_KEY
    )
