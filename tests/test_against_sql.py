"""Compare each query with its reference SQL statement, where one exists."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_table, run_sql, write_tables
from tillbook.catalog import discover_queries
from tillbook.plain_sql import load_statements

QUERIES = discover_queries()
STATEMENTS = load_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]

# These return unrounded floats that accumulate rounding error. All others must match exactly.
UNROUNDED_QUERIES = {
    "amount_percentiles",
    "discount_response",
    "monthly_label_drift",
    "open_day_estimates",
    "price_volume_bridge",
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables_dir, name):
    expected = run_sql(STATEMENTS[name], tables_dir)
    assert expected.num_rows > 0
    tolerance = 1e-11 if name in UNROUNDED_QUERIES else 0.0
    assert_same_table(QUERIES[name](spark, tables_dir), expected, tolerance)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    expected_counts = {
        "row_count_audit": 1,
        "column_profile": 12,
        "open_day_estimates": 42,
    }
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_counts.get(
        name, 0
    )
