"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import pytest

from tests.helpers import assert_same_rows, collect_rows, run_duckdb
from tickloom.operators.quality import QUANTILES, estimate_distinct_trades
from tickloom.plans import live, quality, quality_sql

RANK_ERROR = 0.005


def assert_quantiles_within_bounds(estimates, groups, count_column, unit):
    key_columns = [name for name in groups[0] if name != "observed"]
    observed_by_key = {
        tuple(group[key] for key in key_columns): group["observed"] for group in groups
    }
    assert len(estimates) == len(groups)
    for row in estimates:
        values = observed_by_key[tuple(row[key] for key in key_columns)]
        assert row[count_column] == len(values)
        for name, quantile in QUANTILES.items():
            estimate = row[f"{name}_{unit}"]
            assert estimate in values
            assert sum(v < estimate for v in values) <= (quantile + RANK_ERROR) * len(
                values
            )
            assert sum(v <= estimate for v in values) >= (quantile - RANK_ERROR) * len(
                values
            )


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def test_spread_quantiles(spark, any_tables):
    estimates = collect_rows(quality.approx_spread_quantiles(spark, any_tables))
    groups = run_duckdb(any_tables, quality_sql.SPREADS_PER_MARKET).to_pylist()
    assert_quantiles_within_bounds(estimates, groups, "num_books", "bps")


def test_latency_quantiles(spark, any_tables):
    estimates = collect_rows(live.approx_latency_quantiles(spark, any_tables))
    groups = run_duckdb(any_tables, quality_sql.LATENCIES_PER_HOUR).to_pylist()
    assert_quantiles_within_bounds(estimates, groups, "num_trades", "us")


def test_distinct_counts_are_exact_below_sketch_capacity(spark, any_tables):
    estimates_df = quality.approx_distinct_trades(spark, any_tables)
    exact_counts = run_duckdb(any_tables, quality_sql.EXACT_DISTINCT_TRADES).to_pylist()
    assert_same_rows(
        estimates_df.withColumnRenamed("approx_trades", "num_trades"), exact_counts
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    trades_df = spark.range(300_000).selectExpr(
        "'A-B' AS symbol",
        "string(id % 2) AS exchange",
        "id div 2 AS trade_id",
        "timestamp_seconds(id % 3 * 86400) AS ts",
    )
    estimates_df = estimate_distinct_trades(trades_df)
    for row in collect_rows(estimates_df):
        assert abs(row["approx_trades"] / row["num_ticks"] - 1) < 0.05
    with_duplicates_df = estimate_distinct_trades(
        trades_df.union(trades_df.sample(0.5, seed=1)).repartition(5)
    )
    assert_same_rows(
        with_duplicates_df.drop("num_ticks"), estimates_df.drop("num_ticks")
    )
