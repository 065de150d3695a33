"""Running counts, sums, maxima and last values per key, computed in parallel across slices."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.operators.ordering import is_descending
from tickloom.operators.slices import SlicedFrame
from tickloom.workspace import materialize

RUNS_PER_BLOCK = 64


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of non-null ``value`` per key, up to and including the current row.

    ``combine`` merges the partial results of two consecutive row ranges; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow

    def before(self) -> Self:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, frame_end=-1)

    def summary(self, value: Column, order_by: Sequence[str]) -> Column:
        """Aggregate a whole range of rows without relying on their input order."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(value)
        if any(map(is_descending, order_by)):
            raise ValueError("the latest value needs an ascending order")
        return max_by(value, when(value.isNotNull(), struct(*order_by)))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(old: Column, new: Column) -> Column:
    return coalesce(old + new, new, old)


def total(value: ColumnLike) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def count() -> RunningAggregate:
    """Build a running row count."""
    return total(lit(1))


def running_max(value: ColumnLike) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(as_column(value), F.max, greatest)


def latest(value: ColumnLike) -> RunningAggregate:
    """Build an aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        as_column(value), _last_non_null, lambda old, new: coalesce(new, old)
    )


def prefix_scan(sliced: SlicedFrame, **columns: RunningAggregate) -> SlicedFrame:
    """Add running aggregate columns whose types and values do not depend on slice boundaries.

    Without boundaries, chained scans share one shuffle and one sort. With boundaries, a scan reads
    its input twice, so the output of an earlier scan is materialized first and each scan in a
    chain incurs its full cost.
    """
    local_aggs = {
        f"_own_{name}": agg.aggregate(agg.value).over(
            sliced.within.rowsBetween(Window.unboundedPreceding, agg.frame_end)
        )
        for name, agg in columns.items()
    }
    if sliced.cuts is None:
        return sliced.with_rows(
            sliced.rows.withColumns(dict(zip(columns, local_aggs.values())))
        )
    if sliced.is_derived:
        sliced = sliced.with_rows(materialize(sliced.rows))

    values = {f"_value_{name}": agg.value for name, agg in columns.items()}
    has_value = reduce(operator.or_, map(isnotnull, values))
    summaries = sliced.summarise(
        sliced.continuing().withColumns(values).where(has_value),
        **{
            name: agg.summary(col(f"_value_{name}"), sliced.order_by)
            for name, agg in columns.items()
        },
    )
    carryover_aggs = {
        f"_carried_{name}": agg.aggregate(col(name)).over(sliced.across)
        for name, agg in columns.items()
    }
    rows = sliced.hand_on(
        sliced.rows.withColumns(local_aggs), summaries, **carryover_aggs
    )

    def merge_partials(name: str) -> Column:
        partials = (f"_carried_{name}", f"_own_{name}")
        dtype = rows.schema[f"_own_{name}"].dataType
        if (
            not isinstance(dtype, DecimalType)
            or columns[name].combine is not _null_safe_add
        ):
            return columns[name].combine(*map(col, partials))
        # Spark rounds decimal sums that could exceed 38 digits, so leave one digit of headroom.
        operand_type = DecimalType(min(dtype.precision, 37), min(dtype.scale, 37))
        return _null_safe_add(
            *(col(part).cast(operand_type) for part in partials)
        ).cast(dtype)

    rows = rows.withColumns({name: merge_partials(name) for name in columns})
    return sliced.with_rows(rows.drop(*local_aggs, *carryover_aggs))


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns per key, or over the whole table if ``by`` is empty."""
    return prefix_scan(SlicedFrame.of(rows, by, order_by), **columns).result()


def with_row_number(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a one-based ``row_no`` column that follows the given sort order."""
    return with_running_aggregates(rows, [], order_by, row_no=count()).select(
        "row_no", *rows.columns
    )


def with_row_positions(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend zero-based row indexes for the given sort order and its reverse."""
    return with_row_number(rows, order_by).select(
        (col("row_no") - 1).alias("row_index"),
        (lit(rows.count()) - col("row_no")).alias("reverse_index"),
        *rows.columns,
    )


def with_rolling_sums(
    rows: DataFrame, by: Sequence[str], number: str, length: int, **values: Column
) -> DataFrame:
    """Add rolling sums of ``values`` over the current row and the ``length - 1`` preceding rows.

    ``number`` names a column of consecutive row numbers per key. Rows are split into runs of
    ``length``, so each window is a suffix of one run plus a prefix of the next (van Herk 1992).
    This takes constant work per row and avoids subtraction, where one very large value would
    degrade the precision of all later sums. Runs are grouped into blocks, and each block also
    receives a copy of the previous block's last run.
    """
    if length < 1:
        raise ValueError("a trailing window needs at least one row")
    run, block = col("_run"), col("_block")
    run_block = floor(run / RUNS_PER_BLOCK)
    next_run_block = floor((run + 1) / RUNS_PER_BLOCK)
    run_window = Window.partitionBy(block, *by, run).rowsBetween(
        Window.unboundedPreceding, 0
    )
    block_window = Window.partitionBy(block, *by).orderBy(run, number)

    def suffix_sum(value: Column) -> Column:
        return F.sum(value).over(run_window.orderBy(desc(number)))

    def rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(values[name]).over(run_window.orderBy(number))
        is_partial = pmod(col(number) + 1, length) > 0
        prev_run_suffix = when(
            is_partial, lag(f"_rest_{name}", length - 1).over(block_window)
        )
        return _null_safe_add(prev_run_suffix, prefix_sum)

    suffix_sums = {f"_rest_{name}": suffix_sum(value) for name, value in values.items()}
    return (
        rows.withColumn("_run", floor(col(number) / length))
        .withColumn("_block", explode(sequence(run_block, next_run_block)))
        .repartition(block, *by)
        .withColumns(suffix_sums)
        .withColumns({name: rolling_sum(name) for name in values})
        .where(block == run_block)
        .drop("_run", "_block", *suffix_sums)
    )
