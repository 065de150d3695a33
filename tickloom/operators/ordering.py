"""Sorting and selection of the first or last rows, globally or per key.

DataFrames are unordered, so every operator here takes a sort order: a list of column names, with a
leading minus for a descending column. Null sorts as the smallest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from tickloom.schemas import TIME_ORDER_COLUMNS

# Up to this many rows per key, the limit that Spark applies before the shuffle is enough to handle
# skewed keys without salting.
MAX_UNSALTED_ROWS = 100
SALT_BUCKETS = 256


def column_name(key: str) -> str:
    """Return the column name of a sort key."""
    return key.removeprefix("-")


def is_descending(key: str) -> bool:
    """Return whether a sort key is descending."""
    return key.startswith("-")


def reverse_order(order_by: Sequence[str]) -> list[str]:
    """Reverse the direction of each sort key."""
    return [column_name(key) if is_descending(key) else f"-{key}" for key in order_by]


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert sort keys to column expressions for ``orderBy``."""
    return [
        desc(column_name(key)) if is_descending(key) else asc(key) for key in order_by
    ]


def sort_rows(df: DataFrame, order_by: Sequence[str] = TIME_ORDER_COLUMNS) -> DataFrame:
    """Sort all rows. Unlike a plain ``orderBy``, this salts ties to spread them across tasks."""
    salted = df.withColumn("_salt", spark_partition_id())
    return salted.orderBy(*sort_columns(order_by), "_salt").drop("_salt")


def last_by(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str] = TIME_ORDER_COLUMNS
) -> DataFrame:
    """Return the last row for each key, with all its columns."""
    return tail_by(df, 1, by, order_by)


def head_by(
    df: DataFrame,
    count: int,
    by: Sequence[str],
    order_by: Sequence[str] = TIME_ORDER_COLUMNS,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the ``rank`` column if given.

    Large limits are first applied within salted groups, so no task gets all rows of a skewed key.
    """
    if count < 0:
        raise ValueError("the row count must not be negative")

    def limit_per_key(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
        )
        return candidates.withColumn("_place", row_number).where(col("_place") <= count)

    if count > MAX_UNSALTED_ROWS:
        salted = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
        df = limit_per_key(salted, [*by, "_salt"]).drop("_salt", "_place")
    ranked = limit_per_key(df, by)
    return ranked.withColumnRenamed("_place", rank) if rank else ranked.drop("_place")


def tail_by(
    df: DataFrame,
    count: int,
    by: Sequence[str],
    order_by: Sequence[str] = TIME_ORDER_COLUMNS,
    rank: str | None = None,
) -> DataFrame:
    """Return the last ``count`` rows per key; ``rank`` is 1 for the last row."""
    return head_by(df, count, by, reverse_order(order_by), rank)


def tail(
    df: DataFrame, count: int, order_by: Sequence[str] = TIME_ORDER_COLUMNS
) -> DataFrame:
    """Return the last ``count`` rows in sort order, numbered from 1 in ``row_no``."""
    last_rows = df.orderBy(*sort_columns(reverse_order(order_by))).limit(count)
    row_no = F.row_number().over(Window.orderBy(*sort_columns(order_by)))
    return last_rows.select(row_no.cast("bigint").alias("row_no"), "*").orderBy(
        "row_no"
    )
