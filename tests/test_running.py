"""Compare sliced running aggregates with standard window functions partitioned by key."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, row_number, spark_partition_id

from tests.helpers import assert_same_rows, ts_at, make_df, setting, collect_values
from tickloom.operators import changes, ordering, running
from tickloom.operators.slices import SLICE_COLUMN, SLICE_ROWS_CONF, SlicedFrame

SCHEMA = "key string, ts timestamp, seq bigint, value bigint"


@pytest.fixture
def rows(spark):
    choice = Random(5).choice
    keys = ["hot", "hot", "hot", None, None, "", 'quo"te\\', "Ø"]
    timestamps = [None, *[ts_at(n * 1e-6) for n in range(30)]]
    values = [None, None, None, *range(-3, 4)]
    return make_df(
        spark,
        SCHEMA,
        [(choice(keys), choice(timestamps), n, choice(values)) for n in range(400)],
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(rows, any_slicing, by):
    window = Window.partitionBy(*by).orderBy("ts", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    agg_pairs = {
        "number": (running.count(), row_number().over(window)),
        "total": (running.total("value"), F.sum("value").over(window)),
        "peak": (
            running.running_max("value").before(),
            F.max("value").over(preceding_window),
        ),
        "previous": (
            running.latest("value").before(),
            last("value", True).over(preceding_window),
        ),
    }
    sliced_aggs, window_aggs = (
        {name: pair[i] for name, pair in agg_pairs.items()} for i in (0, 1)
    )
    actual_df = running.with_running_aggregates(rows, by, ["ts", "seq"], **sliced_aggs)
    assert_same_rows(actual_df, rows.withColumns(window_aggs))


@pytest.mark.parametrize(
    "kind", ["decimal(26, 8)", "decimal(38, 18)", "decimal(12, 10)"]
)
def test_sliced_decimal_sums_preserve_type_and_precision(rows, small_slices, kind):
    decimal_df = rows.withColumn(
        "value", (col("value") * expr("0.12345677BD")).cast(kind)
    )
    expected_df = decimal_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("seq"))
    )
    actual_df = running.with_running_aggregates(
        decimal_df, ["key"], ["seq"], total=running.total("value")
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_row_positions_respect_mixed_sort_directions(rows, small_slices):
    order_by = ["-ts", "key", "-seq"]
    sorted_seqs = collect_values(rows.orderBy(*ordering.sort_columns(order_by)), "seq")
    actual = collect_values(
        running.with_row_positions(rows, order_by), "row_index", "reverse_index", "seq"
    )
    assert sorted(actual) == [(n, 399 - n, seq) for n, seq in enumerate(sorted_seqs)]


@pytest.mark.parametrize("hot_order", ["id", "0"], ids=["busy key", "identical copies"])
def test_skewed_key_is_split_across_slices(spark, hot_order):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {hot_order}, id) AS seq",
    )
    with setting(spark, SLICE_ROWS_CONF, "1000"):
        slices = SlicedFrame.of(skewed_df, ["key"], ["seq"])
    assert (
        slices.rows.groupBy(SLICE_COLUMN, "key").count().agg(F.max("count")).first()[0]
        < 3000
    )
    numbered_df = running.prefix_scan(slices, number=running.count()).result()
    assert sorted(collect_values(numbered_df.where("key = -1"), "number")) == list(
        range(1, 20_001)
    )


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 2 = 0, 4000, id) AS seq")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sorted_df = ordering.sort_rows(df, ["-seq"]).withColumn(
            "task", spark_partition_id()
        )
        offsets, partition_ids = zip(*collect_values(sorted_df, "seq", "task"))
    assert list(offsets) == sorted(collect_values(df, "seq"), reverse=True)
    assert max(map(partition_ids.count, set(partition_ids))) < 2000


@pytest.mark.parametrize("length", [1, 2, 5])
def test_rolling_sums_match_sliding_window(rows, length):
    sliding_sum = F.sum("value").over(Window.orderBy("seq").rowsBetween(1 - length, 0))
    actual_df = running.with_rolling_sums(rows, [], "seq", length, total=col("value"))
    assert_same_rows(actual_df, rows.withColumn("total", sliding_sum))


def test_rolling_sum_keeps_precision_after_large_value_leaves_window(spark):
    df = make_df(spark, "n bigint, value double", enumerate([1e30, 0.1, 0.2, 0.0, 0.0]))
    totals_df = running.with_rolling_sums(df, [], "n", 2, total=col("value")).orderBy(
        "n"
    )
    assert collect_values(totals_df, "total") == [1e30, 1e30, 0.1 + 0.2, 0.2, 0.0]


@pytest.mark.parametrize("count", [0, 3, ordering.MAX_UNSALTED_ROWS + 20])
def test_tail_by_returns_last_n_rows_per_key(rows, count):
    recency = row_number().over(
        Window.partitionBy("key").orderBy(desc("ts"), desc("seq"))
    )
    expected_df = rows.withColumn("recency", recency).where(col("recency") <= count)
    assert_same_rows(
        ordering.tail_by(rows, count, ["key"], rank="recency"), expected_df
    )


@pytest.mark.parametrize("count", [1, 4])
def test_changelog_matches_diffs_between_successive_views(spark, any_slicing, count):
    rng = Random(count)
    arrivals = [
        (seq % 7 > 0, seq, ts_at(seq // 6 - rng.randrange(4))) for seq in range(200)
    ]
    expected, view = [], set()
    for cycle in sorted({cycle for *_, cycle in arrivals}):
        seqs_per_key = [
            [s for k, s, c in arrivals if k == key and c <= cycle]
            for key in (False, True)
        ]
        view, prev_view = {seq for seqs in seqs_per_key for seq in seqs[-count:]}, view
        expected += [
            (cycle, "added" if seq in view else "removed", seq)
            for seq in view ^ prev_view
        ]
    df = make_df(spark, "key boolean, seq bigint, cycle_ts timestamp", arrivals)
    changelog_df = changes.tail_changelog(df, count, ["key"])
    assert sorted(
        collect_values(changelog_df, "cycle_ts", "change_type", "seq")
    ) == sorted(expected)


def test_diff_tables_counts_duplicate_rows(spark):
    before_df = make_df(spark, "x int", [(1,), (1,), (1,), (None,)])
    after_df = make_df(spark, "x int", [(1,), (2,), (None,)])
    actual = collect_values(
        changes.diff_tables(before_df, after_df), "change_type", "x"
    )
    assert sorted(actual) == [("added", 2), ("removed", 1), ("removed", 1)]
