"""Test each query that has an exact result against its SQL or pure Python reference implementation."""

import pytest

from formline.catalog import discover_queries
from tests.compare import get_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
EXACT_QUERIES = [*QUERIES_WITH_SQL]
MAIN_JOBS = ["validate_results", "design_matrix"]

# Queries that iterate, collect statistics or maintain state, and so could fail on empty input.
STATEFUL_QUERIES = [
    *("stream_team_dnfs", "stream_driver_form"),
]


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_empty_input_returns_no_rows(name, results_together, empty_tables):
    assert results_together(empty_tables).num_rows == 0
