"""Skew-tolerant joins that never duplicate left rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    first,
    lit,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tickloom.functions.times import Duration, micros, micros_between
from tickloom.operators import running
from tickloom.operators.ordering import SALT_BUCKETS
from tickloom.workspace import materialize

# A table with this many narrow rows (e.g. one per symbol) uses tens of megabytes of memory.
MAX_BROADCAST_KEYS = 250_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    right_time: str,
    left_time: str = "ts",
    tiebreak: str | None = None,
    tolerance: Duration | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are resolved by the greatest ``tiebreak`` value. All right columns come from the
    matched row, and are null if there is no match or it is older than ``tolerance``. The inputs are
    unioned into a single timeline, so no row pairs are generated and each row is shuffled once.
    """
    value_cols = _added_columns(left, right, [*by, tiebreak])
    candidates_df = right.dropna(subset=[*by, right_time]).select(
        *by,
        col(right_time).alias(left_time),
        (col(tiebreak) if tiebreak else lit(0)).alias("_precedence"),
        struct(*value_cols).alias("_offer"),
    )
    timeline_df = left.withColumn("_is_left", lit(True)).unionByName(
        materialize(candidates_df).withColumn("_is_left", lit(False)),
        allowMissingColumns=True,
    )
    joined_df = running.with_running_aggregates(
        timeline_df,
        by,
        [left_time, "_is_left", "_precedence"],
        _match=running.latest("_offer"),
    ).where("_is_left")
    match = col("_match")
    if tolerance is not None:
        match = when(
            micros_between(match[right_time], left_time) <= micros(tolerance), match
        )
    return joined_df.select(
        *left.columns, *[match[name].alias(name) for name in value_cols]
    )


def lookup_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join each row to at most one right row, using null-safe key equality.

    The query fails if a left row matches multiple right rows. Duplicate right keys are allowed as
    long as no left row matches them.
    """
    value_cols = _added_columns(left, right, on)
    # Joining on a struct forces a separate shuffle of the lookup side, which adaptive query
    # execution needs in order to split skewed partitions on the left side.
    join_key = struct(*on)
    lookup_df = (
        right.groupBy(*on)
        .agg(
            count("*").alias("_matches"),
            *[first(name).alias(name) for name in value_cols],
        )
        .select(join_key.alias("_key"), "_matches", *value_cols)
    )
    error_message = concat(
        lit("more than one lookup row matches the key "), to_json(join_key)
    )
    return (
        left.join(lookup_df, join_key == col("_key"), "left")
        .where(when(col("_matches") > 1, raise_error(error_message)).otherwise(True))
        .select(*left.columns, *value_cols)
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a materialized lookup table with one narrow row per key.

    The lookup table is broadcast if it has at most ``MAX_BROADCAST_KEYS`` rows. Otherwise the join
    is salted: each lookup row is replicated per salt bucket, so that a skewed key is spread across
    many tasks. ``how`` may also be 'left_semi'.
    """
    if lookup_df.offset(MAX_BROADCAST_KEYS).isEmpty():
        return rows.join(broadcast(lookup_df), list(on), how)
    salted_df = rows.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    # Spark's size estimate ignores the replication, so force a sort-merge join to avoid a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def attach_scalar(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row table to every row.

    The columns are null if that table is empty, and the query fails if it has more than one row.
    """
    value_cols = _added_columns(rows, single_row_df, [])
    scalar_subquery = single_row_df.select(struct(*value_cols)).scalar()
    return rows.withColumn("_values", scalar_subquery).select(
        *rows.columns, "_values.*"
    )


def _added_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str | None]
) -> list[str]:
    value_cols = [name for name in right.columns if name not in keys]
    if conflicting_cols := sorted(set(value_cols) & set(left.columns)):
        raise ValueError(
            f"both sides have the columns {conflicting_cols}; rename them on one side"
        )
    return value_cols
