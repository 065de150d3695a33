"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    exists,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tickloom.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a narrow table, and the number of salt buckets per skewed key.
BROADCAST_ROWS = 200_000
SALTS = 1024

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column, kind: str = "long") -> Column:
    """Return the sum of an array column."""
    return aggregate(values, lit(0).cast(kind), lambda acc, x: acc + x)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_text() -> Column:
    """Return ``text`` sanitised for Python: never null, with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The join keys come from the left side."""
    left = left.alias("left_side")
    right = right.alias("right_side")
    right_keys = [col(f"right_side.{key}") for key in keys]
    conditions = [
        col(f"left_side.{key}").eqNullSafe(right_key)
        for key, right_key in zip(keys, right_keys)
    ]
    joined = left.join(right, conditions, how)
    return joined if how in ("semi", "anti") else joined.drop(*right_keys)


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table, which is materialized and counted first.

    A small table is broadcast. A large one is shuffled directly from its files, which produces a
    plan in which adaptive query execution can split skewed partitions.
    """
    table = stored(table)
    return null_safe_join(
        rows, broadcast(table) if table.count() <= BROADCAST_ROWS else table, keys, how
    )


def with_min_per_duplicate_key(
    rows: DataFrame, keys: Sequence[str], value: str, name: str, how: str = "inner"
) -> DataFrame:
    """Return the rows with duplicate keys, adding the key's minimum ``value`` as column ``name``.

    With ``how="left"``, rows with unique keys are also kept, with null. Keys are salted by
    ``value`` to avoid skew: for any key, a task receives at most one salt bucket's rows, or one row
    per bucket.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(value), lit(SALTS)))
    key_window = Window.partitionBy(*keys)
    min_per_key = (
        salted.groupBy(*keys, "salt")
        .agg(F.min(value).alias(name), F.count("*").alias("occurrences"))
        .withColumns(
            {
                name: F.min(name).over(key_window),
                "occurrences": F.sum("occurrences").over(key_window),
            }
        )
        .filter(col("occurrences") > 1)
        .drop("occurrences")
    )
    return salted.join(min_per_key, [*keys, "salt"], how).drop("salt")


def with_exclusive_prefix_sums(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the sum of ``column`` over all preceding rows.

    Sums restart for each ``by`` group. Rows are range-partitioned by the sort order, summed within
    each partition, then adjusted using an offset table with at most one row per partition.
    """
    partitioned = stored(
        rows.repartitionByRange(*by, *order).withColumn("range", spark_partition_id())
    )

    def exclusive_sum(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    partition_offsets = (
        partitioned.groupBy("range", *by)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            "range",
            *by,
            array(*(exclusive_sum(n, by, ["range"]) for n in totals)).alias("carried"),
        )
        .filter(exists("carried", lambda offset: offset != 0))
    )
    prefix_sums = {
        name: exclusive_sum(column, ["range", *by], order)
        + coalesce(col("carried")[i], lit(0))
        for i, (name, column) in enumerate(totals.items())
    }
    joined = null_safe_join(
        partitioned, broadcast(partition_offsets), ["range", *by], "left"
    )
    return joined.withColumns(prefix_sums).drop("range", "carried")


def unpack_row_struct(rows: DataFrame, added: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct. ``added`` columns replace same-named fields or are appended."""
    overrides = {name.lower(): column.alias(name) for name, column in added.items()}
    struct_cols = [
        overrides.pop(name.lower(), col("row").getField(name).alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*struct_cols, *overrides.values())
