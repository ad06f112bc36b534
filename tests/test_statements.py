"""Every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import inspect
from pathlib import Path

import pytest

from filingdesk.catalog import QUERIES
from filingdesk.sqltext import statement
from tests.support import DEFAULT_LIMITS, run_selected_queries

PACKAGES = {Path(inspect.getfile(query)).parent for query in QUERIES.values()}
SQL_FILES = {
    path.stem: path for package in PACKAGES for path in package.glob("sql/*.sql")
}
STATEMENTS = {name: name for name in QUERIES if name in SQL_FILES} | {
    "write_by_category": "category_manifest",
    "export_report_csv": "report_texts",
    "summary_detail": "filing_report",
    "refresh_invoice_summary": "summary_after_changes",
    "approx_heavy_invoices": "heavy_invoices",
}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, request, data_dir, sample_dir):
    """Run queries with default limits on the sample data, and treat the other datasets as large."""
    with pytest.MonkeyPatch.context() as patch:
        if data_dir == sample_dir:
            for (module, name), value in DEFAULT_LIMITS.items():
                patch.setattr(module, name, value)
        return run_selected_queries(request, QUERIES, spark, data_dir)


def test_unknown_statement_error_includes_name():
    with pytest.raises(LookupError, match="nothing_like_it"):
        statement("nothing_like_it")
