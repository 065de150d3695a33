from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import (
    assert_same_rows,
    ts_at,
    book,
    make_books_df,
    run_duckdb,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.functions.times import instant
from tickloom.models import regimes, trade_side, volatility
from tickloom.plans import models, models_sql
from tickloom.sources.tables import read_table

TRAIN_TEST_CUTOFF = instant(models.TRAINING_END)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_regimes_are_a_fixed_point_of_k_means(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result_df = models.liquidity_regimes(spark, folder)
    expected_points = run_duckdb(folder, models_sql.LIQUIDITY_POINTS).to_pylist()
    assert_same_rows(result_df.select("seq", *regimes.FEATURE_COLUMNS), expected_points)

    pdf = result_df.toPandas()
    means = pdf.groupby("regime").mean()
    centroids = means[["centre_spread", "centre_depth"]].to_numpy()
    assert (
        list(means.index) == [1, 2, 3, 4]
        and means["centre_spread"].is_monotonic_increasing
    )
    assert (
        np.linalg.norm(
            means[list(regimes.FEATURE_COLUMNS)].to_numpy() - centroids, axis=1
        ).max()
        <= 0.01
    )
    distances = np.linalg.norm(
        pdf[list(regimes.FEATURE_COLUMNS)].to_numpy()[:, None] - centroids, axis=2
    )
    assert (distances.argmin(axis=1) + 1 == pdf["regime"]).all()


@pytest.mark.parametrize(
    ("sizes", "count"),
    [([], 0), ([1, 1, 1], 1), ([1, 1, 1, 5], 2), ([1, 1.001, 1.002, 1e9], 4)],
)
def test_regime_count_is_limited_only_by_distinct_points(spark, sizes, count):
    books_df = make_books_df(
        spark, *[book(n, n, bid=[(99, size)]) for n, size in enumerate(sizes)]
    )
    assert set(collect_values(regimes.liquidity_regimes(books_df), "regime")) == set(
        range(1, count + 1)
    )


def test_trade_side_model_beats_majority_baseline_on_holdout(spark, tables):
    predictions_pdf = models.learn_trade_side(spark, tables).toPandas()
    holdout_df = read_table(spark, tables, "trades").where(
        col("ts") >= TRAIN_TEST_CUTOFF
    )
    assert sorted(predictions_pdf["seq"]) == sorted(
        set(collect_values(holdout_df, "seq"))
    )
    assert predictions_pdf["p_buy"].between(0, 1).all()
    labelled_pdf = predictions_pdf[predictions_pdf["side"].isin(["buy", "sell"])]
    baseline_accuracy = labelled_pdf["side"].value_counts(normalize=True).max()
    assert (
        labelled_pdf["side"] == labelled_pdf["predicted_side"]
    ).mean() > baseline_accuracy + 0.15


def test_trades_at_the_ask_are_classified_as_buys(spark):
    sides = Random(2).choices(["buy", "sell"], k=80)
    prices = {"buy": 101, "sell": 99}
    labelled = [trade(n, n, prices[side], side=side) for n, side in enumerate(sides)]
    holdout = [{**row, "side": None} for row in labelled[60:]]
    trade_without_book = trade(99, 70, price=0, symbol="NEW-USD", side="unknown")
    trades_df = make_trades_df(
        spark, *labelled[:60], *holdout, *holdout[:3], trade_without_book
    )
    predictions_df = trade_side.predict_sides(
        trades_df, make_books_df(spark, book(1, -1)), ts_at(60)
    ).orderBy("seq")
    assert collect_values(predictions_df, "predicted_side")[:-1] == sides[60:]
    assert 0 < collect_values(predictions_df, "p_buy")[-1] < 1


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_tables, small_slices):
    trades_df, books_df = (
        read_table(spark, odd_tables, name) for name in ("trades", "books")
    )
    relabelled_df = trades_df.withColumn(
        "side",
        when(col("ts") < instant("2024-02-29 11:40"), col("side")).otherwise("sell"),
    )
    expected_df, actual_df = (
        trade_side.predict_sides(df, books_df, "2024-02-29 11:40").drop("side")
        for df in (trades_df, relabelled_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_both_sides_are_equally_likely_without_training_data(spark):
    predictions_df = trade_side.predict_sides(
        make_trades_df(spark, trade(1, 0)), make_books_df(spark), TRAIN_TEST_CUTOFF
    )
    assert collect_values(predictions_df, "p_buy") == [0.5]


def test_forecast_beats_previous_hour_baseline(spark, tables):
    result_df = models.forecast_volatility(spark, tables)
    expected = run_duckdb(tables, models_sql.RANGES_TO_FORECAST).to_pylist()
    assert_same_rows(result_df.drop("forecast_bps"), expected)
    pdf = result_df.toPandas()
    mse = (
        pdf[["forecast_bps", "prev_range_bps"]]
        .sub(pdf["range_bps"], axis=0)
        .pow(2)
        .mean()
    )
    assert (pdf["forecast_bps"] >= 0).all()
    assert mse["forecast_bps"] < 0.8 * mse["prev_range_bps"]


def test_forecast_predicts_alternating_range(spark):
    prices = [
        (hour, price)
        for hour in range(60)
        for price in (0, 100, 100, 101 + hour % 2 * 2)
    ]
    rows = [
        trade(n, hour * 3600, price)
        for n, (hour, price) in enumerate(prices)
        if hour != 50
    ]
    forecast_pdf = volatility.forecast_ranges(
        make_trades_df(spark, *rows), ts_at(40 * 3600)
    ).toPandas()
    assert len(forecast_pdf) == 18
    assert (forecast_pdf["forecast_bps"] - forecast_pdf["range_bps"]).abs().max() < 1
    assert (
        forecast_pdf["prev_range_bps"] - forecast_pdf["range_bps"]
    ).abs().min() > 100


def test_forecast_has_no_lookahead_bias(spark, tables):
    shock_hour = instant("2024-02-29 06:00")
    trades_df = read_table(spark, tables, "trades")
    shock_factor = when(col("ts") >= shock_hour, col("seq") % 7 + 1).otherwise(1)
    original_df, shocked_df = (
        volatility.forecast_ranges(df, TRAIN_TEST_CUTOFF)
        .where(col("ts_hour") <= shock_hour)
        .drop("range_bps")
        for df in (
            trades_df,
            trades_df.withColumn("price", col("price") * shock_factor),
        )
    )
    assert_same_rows(shocked_df, original_df)
