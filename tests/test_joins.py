from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    assert_same_rows,
    ts_at,
    make_df,
    get_physical_plan,
    setting,
    collect_values,
)
from tickloom.operators import joins

LEFT = "key string, ts timestamp"
QUOTES_SCHEMA = "key string, quote_ts timestamp, seq bigint, bid double"


def test_asof_join_matches_single_row_without_lookahead(spark, any_slicing):
    seconds = [5, 10, 15, 25] * 10
    left_df = make_df(
        spark,
        LEFT,
        [*[("a", ts_at(s)) for s in seconds], ("b", ts_at(30)), (None, ts_at(30))],
    )
    quotes = [
        ("a", ts_at(10), 2, 1.0),
        ("a", ts_at(10), 1, 9.0),
        ("a", ts_at(20), 0, None),
    ]
    right_df = make_df(
        spark, QUOTES_SCHEMA, [*quotes, (None, ts_at(0), 3, 7.0), ("b", None, 4, 7.0)]
    )
    joined_df = joins.asof_join(left_df, right_df, ["key"], "quote_ts", tiebreak="seq")
    assert joined_df.count() == 42
    assert set(collect_values(joined_df, "ts", "quote_ts", "bid")) == {
        (ts_at(5), None, None),
        (ts_at(10), ts_at(10), 1.0),
        (ts_at(15), ts_at(10), 1.0),
        (ts_at(25), ts_at(20), None),
        (ts_at(30), None, None),
    }


def test_asof_join_tolerance_is_inclusive(spark):
    left_df = make_df(spark, LEFT, [("a", ts_at(60)), ("a", ts_at(60.000001))])
    right_df = make_df(spark, QUOTES_SCHEMA, [("a", ts_at(0), 0, 1.0)])
    joined_df = joins.asof_join(
        left_df, right_df, ["key"], "quote_ts", tolerance="1 minute"
    )
    assert collect_values(joined_df.orderBy("ts"), "bid") == [1.0, None]


def test_lookup_join_rejects_conflicting_column_names(spark):
    df = make_df(spark, LEFT, [])
    with pytest.raises(ValueError, match="rename"):
        joins.lookup_join(df, df, ["key"])


def test_lookup_join_fails_only_when_duplicate_key_is_matched(spark):
    right_df = make_df(
        spark, "key string, bid double", [("a", 1.0), ("b", 2.0), ("b", 3.0)]
    )
    unambiguous_df = make_df(spark, "key string", [("a",), ("a",), ("c",)])
    bids = collect_values(
        joins.lookup_join(unambiguous_df, right_df, ["key"]).orderBy("key"), "bid"
    )
    assert bids == [1.0, 1.0, None]
    with pytest.raises(PySparkException, match='more than one lookup row.*"b"'):
        joins.lookup_join(
            make_df(spark, "key string", [("b",)]), right_df, ["key"]
        ).count()


def test_lookup_join_supports_aqe_skew_handling(spark):
    left_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id % 999) AS key", "id"
    )
    right_df = spark.range(999).selectExpr("id AS key", "id * 2 AS twice")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(setting(spark, key, value))
        joined_df = joins.lookup_join(left_df, right_df, ["key"])
        assert len(joined_df.toArrow()) == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_join_lookup_broadcasts_only_within_key_limit(
    spark, monkeypatch, how, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    skewed_df = spark.range(0, 3200, 1, 32).selectExpr(
        "if(id % 4 > 0, 0, id % 9) AS key", "id"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 2 AS twice")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
        assert strategy in get_physical_plan(joined_df)
        partition_ids = collect_values(
            joined_df.selectExpr("spark_partition_id() AS task"), "task"
        )
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_attach_scalar_adds_value_or_null_when_empty(spark):
    df = spark.range(2)
    clock_df = make_df(spark, "now timestamp", [(ts_at(0),)])
    assert collect_values(joins.attach_scalar(df, clock_df), "now") == [
        ts_at(0),
        ts_at(0),
    ]
    assert collect_values(joins.attach_scalar(df, clock_df.limit(0)), "now") == [
        None,
        None,
    ]
