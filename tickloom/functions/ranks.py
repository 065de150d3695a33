"""Scalar sort keys that order like ``(ts, seq)``, for selecting first and last rows.

Spark uses hash aggregation only when every aggregation buffer is fixed-width, so ``min_by`` or
``max_by`` on the pair itself would sort the whole input. Both ranks below avoid that sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftleft, shiftright, unix_micros

RANK_COLUMN = "_rank"
ERA_COLUMNS = ("_time_era", "_seq_era")

# Bit layout of the 63-bit integer rank.
_TIME_BITS, _SEQ_BITS = 35, 28


def with_exact_rank(df: DataFrame) -> DataFrame:
    """Add a ``RANK_COLUMN`` that encodes all of ``(ts, seq)``, so one aggregation is enough.

    The rank is a high-precision decimal, which is slow to compare. Use it for one or two
    ``min_by``/``max_by`` aggregates per group.
    """
    epoch_micros = unix_micros("ts").cast("decimal(18, 0)")
    return df.withColumn(RANK_COLUMN, epoch_micros * expr("1E20BD") + col("seq"))


def with_rank_in_era(df: DataFrame) -> DataFrame:
    """Add the low bits of ``(ts, seq)`` as ``RANK_COLUMN`` and the high bits as ``ERA_COLUMNS``.

    The integer rank is comparable only within an era, which spans about nine hours or 268 million
    offsets. Include the era columns in the grouping key, then merge the few partial results in a
    second aggregation. Use it when there are many ``min_by``/``max_by`` aggregates.
    """
    epoch_micros = unix_micros("ts")
    seq = col("seq")
    eras = (shiftright(epoch_micros, _TIME_BITS), shiftright(seq, _SEQ_BITS))
    rank = shiftleft(_low_bits(epoch_micros, _TIME_BITS), _SEQ_BITS) + _low_bits(
        seq, _SEQ_BITS
    )
    return df.withColumns({**dict(zip(ERA_COLUMNS, eras)), RANK_COLUMN: rank})


def _low_bits(number: Column, count: int) -> Column:
    return number.bitwiseAND(2**count - 1)
