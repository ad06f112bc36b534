"""Spark jobs that build filing reports for objected invoice items.

This module exports the core API: clean raw items, classify their invoices, reconcile the counts
and format the report. These functions take and return DataFrames.
"""

from filingdesk.layout import Layout
from filingdesk.operators.audit import reconcile_categories
from filingdesk.operators.cleaning import clean_items
from filingdesk.operators.groups import pure_groups, residual_items
from filingdesk.operators.invoices import classify_items, invoice_summary
from filingdesk.operators.report import filing_report
from filingdesk.spec import MissingColumnsError, ReportSpec

__all__ = [
    "Layout",
    "MissingColumnsError",
    "ReportSpec",
    "classify_items",
    "clean_items",
    "filing_report",
    "invoice_summary",
    "pure_groups",
    "reconcile_categories",
    "residual_items",
]
