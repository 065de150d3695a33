"""Compare each exact built-in query with its reference SQL or a brute-force replay."""

import re

import pytest

from tests.brute_force import REPLAYS, compute_expected_rows
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    setting,
    run_checks_concurrently,
    get_reference_sql,
)
from tickloom.operators.slices import SLICE_ROWS_CONF
from tickloom.plans.catalog import discover_queries

pytestmark = pytest.mark.slow

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query in REPLAYS or get_reference_sql(query)
}
# Streaming jobs are tested on the edge-case data in test_restarts, across several micro-batches.
BATCH_QUERY_NAMES = [
    name
    for name in EXACT_QUERIES
    if not EXACT_QUERIES[name].__module__.endswith(("ingestion", "live"))
]
PYTHON_UDF_QUERIES = {
    "backtest_rule",
    "return_correlation",
    "ticker_book_check",
    "user_scalar_column",
    "user_struct_column",
    "user_table_rows",
}


@pytest.fixture(scope="module")
def on_market_data(request, spark, tables):
    def check_query(name):
        result_df = EXACT_QUERIES[name](spark, tables)
        plan = get_physical_plan(result_df)
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert bool(re.search("EvalPython|InPandas|InArrow", plan)) == (
            name in PYTHON_UDF_QUERIES
        )
        assert_same_rows(result_df, compute_expected_rows(EXACT_QUERIES[name], tables))

    return run_checks_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_sliced_odd_rows(request, spark, odd_tables):
    def check_query(name):
        assert_same_rows(
            EXACT_QUERIES[name](spark, odd_tables),
            compute_expected_rows(EXACT_QUERIES[name], odd_tables),
        )

    with setting(spark, SLICE_ROWS_CONF, "5"):
        return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_result_and_plan_on_market_data(on_market_data, name):
    on_market_data[name].result()


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_result_on_sliced_edge_case_data(on_sliced_odd_rows, name):
    on_sliced_odd_rows[name].result()


def test_only_separately_tested_queries_lack_an_exact_reference():
    assert discover_queries().keys() - EXACT_QUERIES.keys() == {
        "approx_distinct_trades",
        "approx_latency_quantiles",
        "approx_spread_quantiles",
        "forecast_volatility",
        "ingest_freshness",
        "learn_trade_side",
        "liquidity_regimes",
        "load_csv_files",
        "publish_in_order",
    }
