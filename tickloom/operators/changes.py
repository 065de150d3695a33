"""The rows that enter and leave a view from one update cycle to the next."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tickloom.functions.columns import named_struct
from tickloom.functions.payloads import present
from tickloom.operators.ordering import head_by, reverse
from tickloom.operators.slices import SLICE, Slices

ADDED, REMOVED = "added", "removed"

_CYCLE = "_cycle"


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows by which two versions of any table differ, tagged with their ``change_type``."""
    tagged = before.withColumn("_gain", lit(-1)).unionByName(
        after.withColumn("_gain", lit(1))
    )
    gain = col("_gain")
    kinds = array_repeat(
        when(gain > 0, ADDED).otherwise(REMOVED), F.abs(gain).cast("int")
    )
    return (
        tagged.groupBy(*before.columns)
        .agg(F.sum(gain).alias("_gain"))
        .select(explode(kinds).alias("change_type"), *before.columns)
    )


def tail_changes(
    rows: DataFrame,
    count: int,
    by: Sequence[str],
    order_by: Sequence[str] = ("seq",),
    cycle: str = "cycle_ts",
) -> DataFrame:
    """The whole change log of a view of each key's last ``count`` rows in the given order.

    The stored ``rows`` arrive in the cycles given by their column ``cycle``. A row leaves the view
    in the cycle that brings the ``count``-th row after it. If that is no later than its own cycle,
    it is never seen. No version of the view is ever built.
    """
    if count < 1:
        raise ValueError("the view needs room for at least one row")
    slices = Slices.of(rows.withColumnRenamed(cycle, _CYCLE), by, reverse(order_by))
    timeline = slices.rows.withColumn("_inherited", _no_cycles())
    if slices.cuts is not None:
        timeline = slices.hand_on(
            slices.rows,
            _earliest_cycles_per_slice(slices, count),
            _inherited=col("_earliest"),
        )
    timeline = _with_earliest_cycles(timeline, slices.within, count)
    arrival = col(_CYCLE)
    departure = get("_earliest", count - 1)
    changes = array(
        named_struct(**{cycle: arrival}, change_type=lit(ADDED)),
        named_struct(**{cycle: departure}, change_type=lit(REMOVED)),
    )
    return (
        timeline.where(departure.isNull() | (departure > arrival))
        .select(inline(changes), *[name for name in rows.columns if name != cycle])
        .where(isnotnull(cycle))
    )


def _no_cycles() -> Column:
    return array_repeat(_CYCLE, 0)


def _with_earliest_cycles(rows: DataFrame, window: WindowSpec, count: int) -> DataFrame:
    """Add ``_earliest``: the ``count`` smallest cycles among ``_inherited`` and the rows before.

    A row can only make the k-th smallest the greater of its own cycle and the (k-1)-th smallest
    before it, so each rank is a running minimum over the rank below. All share one sort.
    """
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    ranks = [f"_rank_{rank}" for rank in range(count)]
    candidate: Column = col(_CYCLE)
    for rank, name in enumerate(ranks):
        smallest = least(F.min(candidate).over(before), get("_inherited", rank))
        rows = rows.withColumn(name, smallest)
        candidate = when(present(name, _CYCLE), greatest(name, _CYCLE))
    return rows.withColumn("_earliest", array(*ranks)).drop(*ranks, "_inherited")


def _earliest_cycles_per_slice(slices: Slices, count: int) -> DataFrame:
    """Per cut, the smallest cycles of its key in all slices up to that cut."""
    place = [SLICE, *slices.by]
    earliest = head_by(
        slices.continuing().select(*place, _CYCLE), count, place, [_CYCLE]
    )
    timeline = earliest.unionByName(slices.cut_keys(), allowMissingColumns=True)
    timeline = timeline.withColumn("_inherited", _no_cycles())
    cuts_last = Window.partitionBy(*slices.by).orderBy(SLICE, asc_nulls_last(_CYCLE))
    return _with_earliest_cycles(timeline, cuts_last, count).where(isnull(_CYCLE))
