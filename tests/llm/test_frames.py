from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    setting,
    collect_values,
)
from tickloom.llm import frames
from tickloom.llm.components import find_connected_components


@pytest.mark.parametrize("by", [[], ["key"]])
def test_exclusive_prefix_sums_match_window_function(spark, many_partitions, by):
    choice = Random(1).choice
    data = [
        (choice(["hot", "hot", None, "a", "b"]), n, choice([0, 1, 7]))
        for n in range(300)
    ]
    df = make_df(spark, "key string, n long, size long", data)
    expected_sum = F.sum("size").over(Window.partitionBy(*by).orderBy("n")) - col(
        "size"
    )
    result_df = frames.with_exclusive_prefix_sums(df, ["n"], {"before": "size"}, by)
    assert_same_rows(result_df, df.withColumn("before", expected_sum))


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    df = make_df(spark, "key long", [(1,), (None,), (3,)])
    lookup_df = make_df(spark, "key long, name string", [(1, "one"), (None, "none")])
    for limit in (1, 2):
        monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            joined_df = frames.join_lookup_table(df, lookup_df, ["key"], "left")
            assert ("Broadcast" in get_physical_plan(joined_df)) == (limit == 2)
            assert dict(collect_values(joined_df, "key", "name")) == {
                1: "one",
                None: "none",
                3: None,
            }


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (500, 500),
    ]
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    actual = collect_values(
        find_connected_components(make_df(spark, "a long, b long", edges * 2)),
        "node",
        "root",
    )
    assert sorted(actual) == sorted(expected.items())
