"""General-purpose Column and DataFrame helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, try_divide

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: ColumnLike) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into a downstream filter once per reference.
    Spark cannot do that with generator output, so a single-row generator acts as a barrier.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(named_struct(**columns))))


def basis_points(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator`` in basis points, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 10_000


def relative_change(new: ColumnLike, old: ColumnLike) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return try_divide(new, old) - 1
