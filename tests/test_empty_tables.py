"""Test that queries without a SQL statement handle empty input tables."""

import pytest

from filingdesk.catalog import QUERIES
from tests.support import run_selected_queries
from tests.test_statements import STATEMENTS


@pytest.fixture(scope="module")
def outcomes(spark, request, empty_dir):
    return run_selected_queries(request, QUERIES, spark, empty_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_returns_no_rows(outcomes, name):
    assert outcomes[name].result().num_rows == 0
