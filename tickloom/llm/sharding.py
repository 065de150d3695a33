"""Partition documents into contiguous shards, minimizing the size of the largest shard."""

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
)

from tickloom.llm.frames import (
    null_safe_join,
    join_lookup_table,
    stored,
    text_or_empty,
    unpack_row_struct,
    with_min_per_duplicate_key,
    with_exclusive_prefix_sums,
)

# The cut search keeps about shards^2 boundaries in memory, regardless of corpus size.
MAX_SHARDS = 1024

_DOCUMENT_KEY_COLUMNS = ["doc_id", "digest"]


def assign_shards(docs_df: DataFrame, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a gapless, 0-based index per shard) to every row.

    A row's size is the UTF-8 byte length of its text plus one. Identical texts form a group that is
    never split. Groups are ordered by their minimum ``doc_id`` and packed greedily into shards of
    the minimum feasible capacity. An oversized group gets its own shard and does not raise the
    capacity of the others. With few groups, trailing shards may be empty.

    Null and empty texts form one group. Null IDs sort first, duplicate rows get consecutive slots,
    and ties on the minimum ID are broken by digest. Empty input produces empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    keyed_df = docs_df.select(
        "doc_id",
        unhex(md5(text_or_empty())).alias("digest"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        struct("*").alias("row"),
    )
    offsets_df = stored(_compute_document_offsets(keyed_df))
    groups_df = stored(
        offsets_df.groupBy("digest").agg(
            F.max(col("start") + col("bytes")).alias("end"),
            F.max(col("position") + col("rows")).alias("rows_so_far"),
        )
    )
    cuts = find_minimax_cuts(groups_df.select("end"), shards)
    rows_before_cut = dict(
        groups_df.filter(col("end").isin(cuts)).select("end", "rows_so_far").collect()
    )

    shard = F.size(
        F.filter(lit(cuts).cast("array<long>"), lambda cut: cut <= col("start"))
    )
    shard_row_offset = lit([0, *(rows_before_cut[cut] for cut in cuts)])[shard]
    slot = col("position") - shard_row_offset
    assignments_df = offsets_df.select(
        *_DOCUMENT_KEY_COLUMNS, "rows", shard.alias("shard"), slot.alias("slot")
    )
    new_columns = {name: col(name) for name in ("size", "shard", "slot")}
    return unpack_row_struct(_assign_row_slots(keyed_df, assignments_df), new_columns)


def write_shards(docs_df: DataFrame, shards: int, path: str) -> None:
    """Write new ``shard=N`` partitions whose files, read in name order, are sorted by ``slot``."""
    partitioned_df = stored(assign_shards(docs_df, shards)).repartitionByRange(
        "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_minimax_cuts(
    boundaries_df: DataFrame, shards: int, cells: int = 4096
) -> list[int]:
    """Return the end offset of each non-empty shard, given each group's cumulative size ``end``.

    The full list of boundaries stays on the cluster. A coarse sketch of it bounds the minimum
    capacity: from below by letting a shard end anywhere within a cell, and from above by cutting
    only at known boundaries. Cells that may contain a cut are refined until they are exact.
    """
    total_size = boundaries_df.agg(F.max("end")).first()[0]
    if total_size is None:
        return []
    sketch = _BoundarySketch(total_size, shards)
    cell_width, unresolved_spans = 1 << total_size.bit_length(), [(1, total_size)]
    while unresolved_spans:
        refined_width = max(
            1, cell_width >> max(2, (cells // len(unresolved_spans)).bit_length())
        )
        unresolved_cells_df = boundaries_df.sparkSession.createDataFrame(
            pa.table({"cell": [last // cell_width for _, last in unresolved_spans]})
        )
        refined_cells_df = (
            boundaries_df.withColumn("cell", expr(f"end div {cell_width}"))
            .join(broadcast(unresolved_cells_df), "cell", "semi")
            .groupBy(expr(f"end div {refined_width}"))
            .agg(F.min("end"), F.max("end"), count("*"))
        )
        sketch.replace(
            unresolved_spans, [row[1:] for row in refined_cells_df.collect()]
        )
        cell_width, unresolved_spans = refined_width, sketch.unclear_spans()
    return sorted(
        set(sketch.greedy_cuts(sketch.least_capacity(hopeful=False), hopeful=False))
    )


class _BoundarySketch:
    """Sorted ``(first, last)`` spans between known boundaries; all others lie inside a span.

    ``hopeful=True`` gives the optimistic estimate, which allows a cut anywhere within a span.
    """

    def __init__(self, size: int, shards: int) -> None:
        self._size, self._shards = size, shards
        self._spans = [(0, 0)]

    def replace(
        self, old_spans: list[tuple[int, int]], cells: list[tuple[int, int, int]]
    ) -> None:
        spans = set(self._spans).difference(old_spans)
        for first, last, num_boundaries in cells:
            spans.update(
                [(first, last)]
                if num_boundaries > 2
                else [(first, first), (last, last)]
            )
        self._spans = sorted(spans)

    def _span_at(self, position: int) -> int:
        return bisect_right(self._spans, (position, self._size)) - 1

    def greedy_cuts(self, capacity: int, hopeful: bool) -> list[int]:
        cuts = [0]
        for _ in range(self._shards):
            max_end = cuts[-1] + capacity
            first, last = self._spans[self._span_at(max_end)]
            candidate_cut = min(max_end, last) if hopeful or max_end >= last else first
            cuts.append(max(candidate_cut, self._after_one_group(cuts[-1], hopeful)))
        return cuts[1:]

    def _after_one_group(self, start: int, hopeful: bool) -> int:
        span_idx = self._span_at(start)
        if start < self._spans[span_idx][1]:
            return self._spans[span_idx][1] if hopeful else start
        return start if start == self._size else self._spans[span_idx + 1][0]

    def least_capacity(self, hopeful: bool) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, hopeful)[-1] == self._size

        return bisect_left(range(self._size + 1), True, key=is_feasible)

    def unclear_spans(self) -> list[tuple[int, int]]:
        earliest_cuts = self.greedy_cuts(
            self.least_capacity(hopeful=True), hopeful=False
        )
        latest_cuts = self.greedy_cuts(self.least_capacity(hopeful=False), hopeful=True)
        candidate_spans = set()
        for low, high in zip(earliest_cuts, latest_cuts):
            candidate_spans.update(
                self._spans[self._span_at(low) : self._span_at(high) + 1]
            )
        return [(first, last) for first, last in candidate_spans if first < last]


def _compute_document_offsets(keyed_df: DataFrame) -> DataFrame:
    """Compute each distinct document's byte offset (``start``) and row offset (``position``)."""
    distinct_docs_df = stored(
        keyed_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.sum("size").alias("bytes"), count("*").alias("rows")
        )
    )
    grouped_df = with_min_per_duplicate_key(
        distinct_docs_df, ["digest"], "doc_id", "leader", "left"
    )
    return with_exclusive_prefix_sums(
        grouped_df.withColumn("leader", coalesce("leader", "doc_id")),
        ["leader", "digest", "doc_id"],
        {"start": "bytes", "position": "rows"},
    )


def _assign_row_slots(keyed_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Join each row to its shard and slot, numbering duplicates from their document's slot."""
    unique_rows_df = null_safe_join(
        keyed_df, assignments_df.filter(col("rows") == 1), _DOCUMENT_KEY_COLUMNS
    )
    duplicate_assignments_df = assignments_df.filter(col("rows") > 1)
    if duplicate_assignments_df.isEmpty():
        return unique_rows_df
    numbering_columns = {"copy": monotonically_increasing_id(), "rows": lit(1)}
    duplicate_rows_df = stored(
        join_lookup_table(
            keyed_df, duplicate_assignments_df, _DOCUMENT_KEY_COLUMNS
        ).withColumns(numbering_columns)
    )
    numbered_df = with_exclusive_prefix_sums(
        duplicate_rows_df, ["copy"], {"earlier": "rows"}, by=_DOCUMENT_KEY_COLUMNS
    )
    slotted_df = numbered_df.withColumn("slot", col("slot") + col("earlier"))
    return unique_rows_df.unionByName(slotted_df.select(unique_rows_df.columns))
