"""Apply a user-defined table transformation to each key's rows.

The transformation is written against ``KeyedTable`` as if for a single key. It is called once, and
each step adds the key columns to the underlying Spark operation. All keys are therefore processed
together but independently, and a key's rows do not have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from tickloom.functions.columns import ColumnLike
from tickloom.operators import joins, ordering
from tickloom.operators.running import RunningAggregate, count, with_running_aggregates
from tickloom.schemas import TIME_ORDER_COLUMNS

MAX_PANDAS_ROWS = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame wrapper whose operations apply per key. Key columns are always preserved."""

    rows: DataFrame
    by: tuple[str, ...]

    def _with(self, df: DataFrame) -> KeyedTable:
        return KeyedTable(df, self.by)

    def where(self, condition: ColumnLike) -> KeyedTable:
        """Filter rows by a condition."""
        return self._with(self.rows.where(condition))

    def select(self, *names: str, **derived: Column) -> KeyedTable:
        """Select the named and derived columns, along with the key columns."""
        non_key_cols = [name for name in names if name not in self.by]
        derived_cols = [expr.alias(name) for name, expr in derived.items()]
        return self._with(self.rows.select(*self.by, *non_key_cols, *derived_cols))

    def union(self, other: KeyedTable) -> KeyedTable:
        """Union both tables by column name, filling missing columns with null."""
        return self._with(self.rows.unionByName(other.rows, allowMissingColumns=True))

    def aggregate(self, *by: str, **aggregates: Column) -> KeyedTable:
        """Aggregate rows, grouping by the key and any additional ``by`` columns."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self._with(self.rows.groupBy(*self.by, *by).agg(*agg_exprs))

    def running(
        self, order_by: Sequence[str], **columns: RunningAggregate
    ) -> KeyedTable:
        """Add running counts, sums, maxima or last values per key."""
        return self._with(
            with_running_aggregates(self.rows, self.by, order_by, **columns)
        )

    def tail(
        self, count: int, order_by: Sequence[str] = TIME_ORDER_COLUMNS
    ) -> KeyedTable:
        """Return the last ``count`` rows per key."""
        return self._with(ordering.tail_by(self.rows, count, self.by, order_by))

    def asof_join(
        self, other: KeyedTable, right_time: str, **options: str
    ) -> KeyedTable:
        """Join each row to the latest row of ``other`` at or before it; see ``joins.asof_join``."""
        return self._with(
            joins.asof_join(self.rows, other.rows, self.by, right_time, **options)
        )

    def lookup_join(self, other: KeyedTable, on: Sequence[str] = ()) -> KeyedTable:
        """Left join each row to the single row of ``other`` with the same key and ``on`` values."""
        return self._with(joins.lookup_join(self.rows, other.rows, [*self.by, *on]))

    def in_pandas(
        self,
        func: Callable[..., pd.DataFrame],
        schema: str,
        other: KeyedTable | None = None,
        max_rows: int = MAX_PANDAS_ROWS,
    ) -> KeyedTable:
        """Apply a pandas function to each key's rows, cogrouped with ``other`` if provided.

        Each key must fit in a single task here, so a ``ValueError`` is raised up front if any key
        has more than ``max_rows`` rows. Use ``in_pandas_chunks`` for larger keys. ``schema`` is
        the output schema, including the key columns.
        """
        for table in filter(None, (self, other)):
            group_sizes_df = table.rows.groupBy(*self.by).agg(
                F.count("*").alias("rows")
            )
            if oversized_group := group_sizes_df.where(col("rows") > max_rows).first():
                raise ValueError(
                    f"too large for pandas, aggregate first: {oversized_group.asDict()}"
                )
        grouped = self.rows.groupBy(*self.by)
        grouped_inputs = (
            grouped.cogroup(other.rows.groupBy(*self.by)) if other else grouped
        )
        return self._with(grouped_inputs.applyInPandas(func, schema))

    def in_pandas_chunks(
        self,
        func: Callable[[pd.DataFrame], pd.DataFrame],
        schema: str,
        order_by: Sequence[str] = TIME_ORDER_COLUMNS,
        chunk_rows: int = MAX_PANDAS_ROWS // 2,
        lookback: int = 0,
    ) -> KeyedTable:
        """Apply a pandas function to keys of any size, in sorted chunks processed in parallel.

        Rows get a 1-based ``row_no`` within their key. To support trailing windows, each chunk is
        prefixed with the preceding ``lookback`` rows, flagged by ``is_lookback``.
        """
        if chunk_rows < 1 or not 0 <= lookback <= chunk_rows:
            raise ValueError(
                "a chunk needs at least one row, and at least lookback rows"
            )

        def sort_and_apply(chunk: pd.DataFrame) -> pd.DataFrame:
            return func(
                chunk.drop(columns="_chunk").sort_values("row_no", ignore_index=True)
            )

        primary_chunk, last_chunk = (
            F.expr(f"(row_no - 1 + {n}) div {chunk_rows}") for n in (0, lookback)
        )
        chunked_df = (
            with_running_aggregates(self.rows, self.by, order_by, row_no=count())
            .withColumn("_chunk", explode(sequence(primary_chunk, last_chunk)))
            .withColumn("is_lookback", col("_chunk") != primary_chunk)
        )
        return self._with(
            chunked_df.groupBy(*self.by, "_chunk").applyInPandas(sort_and_apply, schema)
        )


def transform_per_key(
    func: Callable[..., KeyedTable], by: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` per key to one or more DataFrames and return the combined result."""
    return func(*[KeyedTable(df, tuple(by)) for df in dfs]).rows
