"""Check that the physical plans scale to large inputs."""

import re

import pytest

from filingdesk import clean_items, filing_report, invoice_summary
from filingdesk.catalog import QUERIES
from filingdesk.operators import joins
from filingdesk.sources.tables import read_table
from tests.support import DEFAULT_LIMITS, get_physical_plan

FORBIDDEN_OPERATORS = "Python|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def items(spark, sample_dir):
    return clean_items(read_table(spark, sample_dir))


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def test_cleaning_pushes_down_filters_and_prunes_columns(items):
    plan = get_physical_plan(items.select("amount"))
    assert re.search(r"PushedFilters: \[.*In\(estatus1", plan)
    assert "ReadSchema: struct<vr_glosa:string,estatus1:string>" in plan
    assert find_shuffles(plan) == []


def test_summary_uses_partial_aggregation_before_single_shuffle(items):
    plan = get_physical_plan(invoice_summary(items))
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert "partial_" in plan.partition("Exchange")[2]


def test_report_does_not_broadcast_above_size_limit(items):
    assert "Broadcast" not in get_physical_plan(filing_report(items))


def test_report_shuffles_items_once_and_avoids_single_partition(items, monkeypatch):
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", DEFAULT_LIMITS[joins, "MAX_BROADCAST_BYTES"]
    )
    plan = get_physical_plan(filing_report(items))
    assert len(re.findall(r"FileScan parquet \[[^\]]*estatus1", plan)) == 1
    assert find_shuffles(plan).count("shufflepartitionidpassthrough") == 1
    assert not re.search(f"SinglePartition|SortMergeJoin|{FORBIDDEN_OPERATORS}", plan)


def test_top_n_per_payer_applies_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_unfiled_invoices"](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["classify_items", "month_end_categories", "daily_unfiled_backlog", "report_diff"],
)
def test_query_avoids_python_udfs_and_cross_joins(spark, sample_dir, name):
    assert not re.search(
        FORBIDDEN_OPERATORS, get_physical_plan(QUERIES[name](spark, sample_dir))
    )
