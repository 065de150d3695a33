"""DataFrame reshaping operations that have no direct Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    inline,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType


def explode_parallel_arrays(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Zip and explode array columns into one row per index. Defaults to all array columns.

    A null array counts as empty. Arrays of unequal length fail the query instead of being padded.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
    if not columns:
        return df
    lengths = array(*[zeroifnull(array_size(name)) for name in columns])
    length_error = raise_error(f"the lists {', '.join(columns)} differ in length")
    zipped = when(array_min(lengths) == array_max(lengths), arrays_zip(*columns))
    other_columns = [name for name in df.columns if name not in columns]
    exploded = df.select(*other_columns, inline(zipped.otherwise(length_error)))
    return exploded.select(*df.columns)


def move_columns(
    df: DataFrame, front: Sequence[str] = (), back: Sequence[str] = ()
) -> DataFrame:
    """Move the given columns to the front or back, preserving the order of the rest."""
    return df.select(
        *front, *[c for c in df.columns if c not in (*front, *back)], *back
    )
