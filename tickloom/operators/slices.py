"""Ordered per-key processing that stays parallel under data skew.

A window partitioned by symbol processes the busiest symbol's entire history in one task. This
module range-partitions skewed keys into *slices* of consecutive rows, using sampled boundaries.
Each slice is processed independently and then adjusted with a one-row summary of the preceding
slices. Sampling only affects load balancing: the result is the same for any boundaries.

For example, a running count per key with boundaries at (B, 3) and (B, 5)::

    key, time            A,1 A,7 B,1 B,2 | B,3 B,4 | B,5 B,6 C,2
    slice                 0   0   0   0  |  1   1  |  2   2   2
    count in the slice    1   2   1   2  |  1   2  |  1   2   1
    carried over          -   -   -   -  |  2   2  |  4   4   -

Only one key spans each boundary, so there is one summary per boundary regardless of key
cardinality. Most callers should use ``running.with_running_aggregates``, which handles slicing
internally.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    posexplode,
    rand,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.columns import compute_once
from tickloom.operators.ordering import column_name, is_descending, sort_columns
from tickloom.workspace import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_CONF = "spark.tickloom.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# With fewer slices, the extra sampling and summary passes cost more than they save.
MIN_SLICES = 6

# Slices are hash-partitioned, so a balanced load needs several per partition. However, every task
# holds all boundaries, which is negligible for about a hundred but slow for tens of thousands.
FREE_SLICES = 96
SLICES_PER_PARTITION = 4

# These limit the size of the collected sample and of the broadcast summaries.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

_TIEBREAK_COLUMN = "_tiebreak"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame whose ``SLICE_COLUMN`` is non-decreasing in sort order within each key.

    ``cuts`` is an array literal of slice boundaries (the first row of each slice after the first),
    or None if no key needs splitting. ``count`` is the target number of slices. ``is_derived``
    indicates that the rows were transformed after slicing, so reading them twice is expensive.
    """

    rows: DataFrame
    by: tuple[str, ...]
    order_by: tuple[str, ...]
    cuts: Column | None
    count: int
    is_derived: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        row_cost: int = 1,
    ) -> SlicedFrame:
        """Split the skewed keys of ``rows`` into slices.

        The input is read several times, so it should be materialized. A ``row_cost`` above 1
        produces smaller slices, for expensive per-row operations.
        """
        by, order_by = tuple(by), tuple(order_by)
        num_rows = rows.count()
        count = _slice_count(rows, num_rows * row_cost)
        boundaries = (
            _sample_boundaries(rows, by, order_by, num_rows / count)
            if count >= MIN_SLICES
            else []
        )
        if not boundaries:
            return cls(rows.withColumn(SLICE_COLUMN, lit(0)), by, order_by, None, count)
        if len(set(boundaries)) < len(boundaries) and _TIEBREAK_COLUMN not in order_by:
            # More than one slice's worth of rows share a sort key. Any tiebreak order is valid, as
            # long as it is the same on every pass.
            with_tiebreak = materialize(rows.withColumn(_TIEBREAK_COLUMN, rand()))
            return cls.of(with_tiebreak, by, (*order_by, _TIEBREAK_COLUMN), row_cost)
        schema = ArrayType(rows.select(*map(column_name, by + order_by)).schema)
        sliced_rows = _with_slice_number(rows, by + order_by, boundaries, schema)
        return cls(
            sliced_rows, by, order_by, _boundaries_literal(boundaries, schema), count
        )

    @property
    def within(self) -> WindowSpec:
        """Window over the ordered rows of one key within one slice."""
        return Window.partitionBy(SLICE_COLUMN, *self.by).orderBy(
            *sort_columns(self.order_by)
        )

    @property
    def across(self) -> WindowSpec:
        """Window over the summaries of one key, ordered by slice."""
        return Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)

    @property
    def _next_cut(self) -> Column:
        return get(self.cuts, col(SLICE_COLUMN))

    def continuing(self) -> DataFrame:
        """Filter each slice to the rows of the key that continues into the next slice."""
        same_key = [self._next_cut[key].eqNullSafe(col(key)) for key in self.by]
        return self.rows.where(_all_of([self._next_cut.isNotNull(), *same_key]))

    def cut_keys(self) -> DataFrame:
        """Return one row per boundary, with the slice it ends and the key it splits."""
        one_row = self.rows.sparkSession.range(1, numPartitions=1)
        boundaries = one_row.select(posexplode(self.cuts).alias(SLICE_COLUMN, "cut"))
        return boundaries.select(
            SLICE_COLUMN, *[col("cut")[key].alias(key) for key in self.by]
        )

    def summarise(self, continuing_rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate ``continuing_rows`` to exactly one row per boundary, including empty groups.

        Each group is padded with a row of nulls, so the aggregates must ignore nulls.
        """
        summaries = (
            continuing_rows.unionByName(self.cut_keys(), allowMissingColumns=True)
            .groupBy(SLICE_COLUMN)
            .agg(*[value.alias(name) for name, value in aggregates.items()])
        )
        return summaries.withColumns({key: self._next_cut[key] for key in self.by})

    def hand_on(
        self, rows: DataFrame, summaries: DataFrame, **carryover_cols: Column
    ) -> DataFrame:
        """Left-join ``rows`` to the previous slice's summary values for the same key."""
        carryover = summaries.select(
            (col(SLICE_COLUMN) + 1).alias("_next_slice"),
            struct(SLICE_COLUMN, *self.by).alias("_owner"),
            *[value.alias(name) for name, value in carryover_cols.items()],
        )
        same_key = [col("_owner")[key].eqNullSafe(col(key)) for key in self.by]
        join_cond = _all_of([col("_next_slice") == col(SLICE_COLUMN), *same_key])
        # There is one summary per boundary, so at most 2 * MAX_SLICES rows are broadcast.
        return rows.join(broadcast(carryover), join_cond, "left").drop(
            "_next_slice", "_owner"
        )

    def with_rows(self, rows: DataFrame) -> SlicedFrame:
        """Return a copy with the same slice boundaries and the given derived rows."""
        return replace(self, rows=rows, is_derived=True)

    def result(self) -> DataFrame:
        """Return the rows without the internal slicing columns."""
        return self.rows.drop(SLICE_COLUMN, _TIEBREAK_COLUMN)


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def _slice_count(rows: DataFrame, total_cost: int) -> int:
    conf = rows.sparkSession.conf
    target_slices = math.ceil(
        total_cost / int(conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    )
    slice_limit = FREE_SLICES + SLICES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return max(1, min(target_slices, slice_limit, MAX_SLICES))


def _sample_boundaries(
    rows: DataFrame,
    by: tuple[str, ...],
    order_by: tuple[str, ...],
    rows_per_slice: float,
) -> list[str]:
    """Sample evenly spaced boundaries for keys larger than one slice, as sorted JSON rows."""
    step = max(1, min(SAMPLES_PER_SLICE, int(rows_per_slice)))
    key_cols = [column_name(key) for key in by + order_by]
    # The limit is twice the largest expected sample. Apply it before the sort; otherwise Spark
    # merges the per-task sorted samples sequentially, which is slow with many tasks.
    sample = (
        rows.select(*key_cols)
        .sample(min(1.0, step / rows_per_slice), seed=0)
        .limit(2 * MAX_SLICES * step)
        .orderBy(*sort_columns(by + order_by))
        .select(
            xxhash64(lit(0), *by), to_json(struct(*key_cols), _LOSSLESS_JSON_OPTIONS)
        )
    )
    candidates = sample.collect()[::step]
    boundaries_per_key = Counter(key for key, _ in candidates)
    return [boundary for key, boundary in candidates if boundaries_per_key[key] > 1]


def _boundaries_literal(boundaries: Sequence[str], schema: ArrayType) -> Column:
    return from_json(lit(f"[{','.join(boundaries)}]"), schema, _LOSSLESS_JSON_OPTIONS)


def _with_slice_number(
    rows: DataFrame,
    order_by: Sequence[str],
    boundaries: Sequence[str],
    schema: ArrayType,
) -> DataFrame:
    """Add each row's slice number, which is the count of boundaries at or before the row.

    A binary search resolves one bit per projection: the first step compares against the median
    boundary, the second against one of the two quartiles, and so on. Each step embeds only the
    boundaries it can reach, so every boundary appears once in the query plan.
    """
    keys = struct(*map(column_name, order_by))
    rows = rows.withColumns({"_keys": keys, SLICE_COLUMN: lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        candidates = _boundaries_literal(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], schema
        )
        at_or_after = _is_at_or_after(col("_cut"), order_by).eqNullSafe(True)
        rows = rows.withColumn("_cut", get(candidates, col(SLICE_COLUMN)))
        rows = rows.withColumn(
            SLICE_COLUMN, shiftleft(SLICE_COLUMN, 1).bitwiseOR(at_or_after.cast("int"))
        )
    return compute_once(rows.drop("_keys", "_cut"), **{SLICE_COLUMN: col(SLICE_COLUMN)})


def _is_at_or_after(boundary: Column, order_by: Sequence[str]) -> Column:
    """Check that ``boundary`` is non-null and the row sorts at or after it.

    ``boundary`` is a struct with the same schema as ``_keys``.
    """
    if not any(map(is_descending, order_by)):
        # Comparing whole structs keeps the stage's generated method small enough to JIT-compile.
        # Field-by-field comparison is already five times slower with four keys and 100 boundaries.
        return col("_keys") >= boundary
    at_or_after = lit(True)
    for key in reversed(order_by):
        row_value = col(column_name(key))
        boundary_value = boundary[column_name(key)]
        low, high = (
            (row_value, boundary_value)
            if is_descending(key)
            else (boundary_value, row_value)
        )
        is_after = coalesce(high > low, low.isNull())
        at_or_after = when(row_value.eqNullSafe(boundary_value), at_or_after).otherwise(
            is_after
        )
    return boundary.isNotNull() & at_or_after
