"""Price-level order books, rebuilt from the valid rows of ``feeds.decode_depth``.

A product's messages apply in ``seq`` order, from its first snapshot. A snapshot replaces the book.
A change sets a level to a positive size or deletes it with size zero; a negative size is ignored.

Besides 'snapshot' and 'l2update', a message's ``type`` may be 'carry': a checkpoint of existing
levels. Checkpoints initialize a replay from a stored book or from the book at the start of a slice.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.columns import named_struct
from tickloom.functions.levels import SIDES
from tickloom.operators import running
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import head_by
from tickloom.operators.slices import SLICE_COLUMN, SlicedFrame
from tickloom.workspace import materialize

# Default number of output levels per side. Deeper levels are retained, as they may move into range.
BOOK_DEPTH = 2000
CHECKPOINT_SCHEMA = (
    "seq bigint, symbol string, type string,"
    " changes array<struct<is_bid: boolean, price: double, size: double>>"
)

_BOOK_OUTPUT_SCHEMA = (
    "bid_json string, best_bid double, ask_json string, best_ask double"
)
_LEVEL_KEYS = ("symbol", "is_bid", "price")
# Serializing a full book takes about as long as processing this many rows in a regular window.
_REPLAY_COST_FACTOR = 5
_OUTPUT_BATCH_BYTES = 8 << 20


def _explode_changes(messages: DataFrame) -> DataFrame:
    """Return one row per applicable change. In a snapshot, a negative size marks an absent level."""
    exploded = messages.select("*", posexplode("changes").alias("place", "change"))
    exploded = exploded.select("*", "change.*").drop("changes", "change")
    is_applicable = (col("size") >= 0) | (col("type") == "snapshot")
    return exploded.where(is_applicable)


def _last_size() -> Column:
    sort_key = col("seq").cast("decimal(20, 0)") * 2**31 + col("place")
    return max_by("size", sort_key).alias("size")


def _snapshot_seq() -> Column:
    return when(col("type") == "snapshot", col("seq"))


def _is_book_reset() -> Column:
    return col("type").isin("snapshot", "carry")


def _side_name() -> Column:
    return when(col("is_bid"), "bid").otherwise("ask").alias("side")


def _level_as_changes() -> Column:
    return array(named_struct(is_bid="is_bid", price="price", size="size")).alias(
        "changes"
    )


def _book_offsets(messages: DataFrame) -> DataFrame:
    """Return the offsets of the last snapshot and last message for each initialized book."""
    return materialize(
        messages.groupBy("symbol")
        .agg(
            F.max(_snapshot_seq()).alias("reset_seq"),
            F.max("seq").alias("last_seq"),
            bool_or(_is_book_reset()).alias("is_open"),
        )
        .where("is_open")
    )


def _is_since_reset() -> Column:
    return isnull("reset_seq") | (col("seq") >= col("reset_seq"))


def _final_levels(messages: DataFrame, book_offsets: DataFrame) -> DataFrame:
    """Compute the final levels without a replay, using the size of each level's last change."""
    since_reset = join_lookup(messages, book_offsets, ["symbol"]).where(
        _is_since_reset()
    )
    levels = (
        _explode_changes(since_reset)
        .groupBy(*_LEVEL_KEYS, "last_seq")
        .agg(_last_size())
    )
    return levels.where(col("size") > 0)


def final_books(messages: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Return the top ``depth`` levels per side of each final book, one row per level."""
    messages = materialize(messages.select("seq", "symbol", "type", "changes"))
    sort_key = when(col("is_bid"), -col("price")).otherwise(col("price"))
    levels = _final_levels(messages, _book_offsets(messages)).withColumn(
        "distance", sort_key
    )
    top_levels = head_by(
        levels, depth, ["symbol", "is_bid"], ["distance"], rank="level"
    )
    return top_levels.select("symbol", _side_name(), "level", "price", "size")


def build_checkpoints(messages: DataFrame) -> DataFrame:
    """Return the final books of the materialized ``messages`` as 'carry' rows for a later replay.

    Emits one row per level, plus a row without changes per book so empty books stay initialized.
    """
    book_offsets = _book_offsets(messages)
    header = (col("last_seq").alias("seq"), "symbol", lit("carry").alias("type"))
    levels = _final_levels(messages, book_offsets).select(*header, _level_as_changes())
    return levels.unionByName(book_offsets.select(*header), allowMissingColumns=True)


def effective_changes(messages: DataFrame) -> DataFrame:
    """Return the changes that set a positive size or delete an existing level."""
    with_epoch = running.with_running_aggregates(
        materialize(messages),
        ["symbol"],
        ["seq"],
        epoch=running.latest(_snapshot_seq()),
    )
    changes = running.with_running_aggregates(
        materialize(_explode_changes(with_epoch.where(isnotnull("epoch")))),
        ["epoch", *_LEVEL_KEYS],
        ["seq", "place"],
        old_size=running.latest("size").before(),
    )
    is_effective = (col("size") > 0) | (col("old_size") > 0)
    change_no = (col("place") + 1).alias("change_no")
    return changes.where((col("type") == "l2update") & is_effective).select(
        "seq", change_no, "symbol", "ts", _side_name(), "price", "size"
    )


def replay_books(
    messages: DataFrame, depth: int = BOOK_DEPTH, report: Column | None = None
) -> DataFrame:
    """Add the book after each of the materialized ``messages`` as ``bid_json`` and ``ask_json``.

    Each side is a JSON object mapping price to size, best price first; ``best_bid`` and
    ``best_ask`` hold the top prices. Only messages matching ``report`` produce a row, by default
    all except 'carry' rows. Both sides are null before a product's first snapshot. High-volume
    products are split into slices and replayed in parallel, each from its own checkpoint.
    """
    if depth < 1:
        raise ValueError("the depth must be at least 1")
    report = col("type") != "carry" if report is None else report
    slices = SlicedFrame.of(
        messages.withColumn("report", report), ["symbol"], ["seq"], _REPLAY_COST_FACTOR
    )
    df = slices.rows
    if slices.cuts is not None:
        df = df.unionByName(_slice_checkpoints(slices), allowMissingColumns=True)
    # The output is far larger than the input, so sizing partitions by input would give too few tasks.
    num_partitions = min(
        2 * slices.count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    passthrough_df = messages.drop("changes")
    schema = StructType(
        [*passthrough_df.schema, *StructType.fromDDL(_BOOK_OUTPUT_SCHEMA)]
    )
    return (
        df.repartition(num_partitions, SLICE_COLUMN, "symbol")
        .sortWithinPartitions(SLICE_COLUMN, "symbol", "seq")
        .mapInArrow(
            partial(_replay_partition, columns=passthrough_df.columns, depth=depth),
            schema,
        )
    )


def _slice_checkpoints(slices: SlicedFrame) -> DataFrame:
    """Build 'carry' rows for the initial book of each slice that continues a product.

    A level's last size in one slice is propagated to the start of each later slice, up to and
    including the first that changes the level or contains a snapshot.
    """
    continuing = slices.continuing()
    summaries = slices.summarise(
        continuing, reset_seq=F.max(_snapshot_seq()), opens=bool_or(_is_book_reset())
    )
    desc_window = Window.partitionBy("symbol").orderBy(desc(SLICE_COLUMN))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_reset = F.min(when(isnotnull("reset_seq"), col(SLICE_COLUMN))).over(
        later_slices_window
    )
    last_slice = F.max(SLICE_COLUMN).over(desc_window) + 1
    initialized_slices = summaries.select(
        *(SLICE_COLUMN, "symbol", "reset_seq"),
        bool_or("opens").over(slices.across).alias("is_open"),
        coalesce(next_reset, last_slice).alias("stands_until"),
    ).where("is_open")

    # There is one summary row per slice boundary, which bounds the broadcast size.
    since_reset = continuing.join(
        broadcast(initialized_slices), [SLICE_COLUMN, "symbol"]
    ).where(_is_since_reset())
    next_change = lead(SLICE_COLUMN).over(
        Window.partitionBy(*_LEVEL_KEYS).orderBy(SLICE_COLUMN)
    )
    levels = (
        _explode_changes(since_reset)
        .groupBy(*_LEVEL_KEYS, SLICE_COLUMN, "stands_until")
        .agg(_last_size())
        .withColumn("stands_until", least(next_change, "stands_until"))
        .where(col("size") > 0)
        .withColumn(
            SLICE_COLUMN, explode(sequence(col(SLICE_COLUMN) + 1, "stands_until"))
        )
        .select(SLICE_COLUMN, "symbol", _level_as_changes())
    )
    book_markers = initialized_slices.select(
        (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN), "symbol"
    )
    return levels.unionByName(book_markers, allowMissingColumns=True).withColumn(
        "type", lit("carry")
    )


class _BookSide:
    """One side of a book, with levels sorted best first and pre-serialized as JSON members."""

    def __init__(self, is_bid: bool) -> None:
        self.sign = -1 if is_bid else 1
        self.distances: list[float] = []
        self.members: list[str] = []
        self.shown: tuple[str, float | None] | None = None

    def put(self, price: float, size: float) -> None:
        sort_key = self.sign * price
        sort_keys = self.distances
        index = bisect_left(sort_keys, sort_key)
        if index < len(sort_keys) and sort_keys[index] == sort_key:
            del sort_keys[index], self.members[index]
        if size > 0:
            sort_keys.insert(index, sort_key)
            self.members.insert(index, f'"{price!r}":{size!r}')
        self.shown = None

    def show(self, depth: int) -> tuple[str, float | None]:
        """Return the side as JSON and its best price. Both are cached until the side changes."""
        if self.shown is None:
            best_price = self.sign * self.distances[0] if self.distances else None
            self.shown = f"{{{','.join(self.members[:depth])}}}", best_price
        return self.shown


def _replay_partition(
    batches: Iterator[pa.RecordBatch], columns: list[str], depth: int
) -> Iterator[pa.RecordBatch]:
    """Replay sorted slices, keeping one book and one bounded output batch in memory at a time."""
    current_key, book = None, None
    for batch in batches:
        fields = batch["changes"].flatten().flatten()
        changes = zip(
            *[field.to_numpy(zero_copy_only=False).tolist() for field in fields]
        )
        change_counts = (
            batch["changes"].value_lengths().fill_null(0).to_numpy().tolist()
        )
        headers = zip(
            *[
                batch[name].to_pylist()
                for name in (SLICE_COLUMN, "symbol", "type", "report")
            ]
        )
        output_rows, pending_bytes = [], 0
        for row_index, (*group_key, message_type, should_emit) in enumerate(headers):
            if group_key != current_key:
                current_key, book = group_key, None
            if message_type == "snapshot" or (message_type == "carry" and book is None):
                book = {True: _BookSide(is_bid=True), False: _BookSide(is_bid=False)}
            for is_bid, price, size in islice(changes, change_counts[row_index]):
                if book and (size >= 0 or message_type == "snapshot"):
                    book[is_bid].put(price, size)
            if should_emit:
                sides = (
                    (*book[True].show(depth), *book[False].show(depth))
                    if book
                    else [None] * 4
                )
                output_rows.append((row_index, *sides))
                pending_bytes += len(sides[0]) + len(sides[2]) if book else 0
            if output_rows and (
                pending_bytes > _OUTPUT_BATCH_BYTES or row_index == batch.num_rows - 1
            ):
                yield _build_output_batch(batch.select(columns), output_rows)
                output_rows, pending_bytes = [], 0


def _build_output_batch(
    messages: pa.RecordBatch, output_rows: list[tuple]
) -> pa.RecordBatch:
    row_indices, bids, best_bids, asks, best_asks = zip(*output_rows)
    return (
        messages.take(pa.array(row_indices))
        .append_column("bid_json", pa.array(bids, pa.string()))
        .append_column("best_bid", pa.array(best_bids, pa.float64()))
        .append_column("ask_json", pa.array(asks, pa.string()))
        .append_column("best_ask", pa.array(best_asks, pa.float64()))
    )


def check_tickers(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compare each ticker with the best bid and ask of the book rebuilt up to that message."""
    ticker_quotes = tickers.select(
        "seq", "symbol", "type", *[col(side).alias(f"ticker_{side}") for side in SIDES]
    )
    events = ticker_quotes.unionByName(
        messages.select("seq", "symbol", "type", "changes"), allowMissingColumns=True
    )
    replayed = replay_books(
        materialize(events), depth=1, report=col("type") == "ticker"
    )
    best_prices = {f"book_{side}": col(f"best_{side}") for side in SIDES}
    prices_match = equal_null("ticker_bid", "book_bid") & equal_null(
        "ticker_ask", "book_ask"
    )
    return replayed.withColumns(best_prices).select(
        "seq",
        "symbol",
        "ticker_bid",
        "ticker_ask",
        *best_prices,
        prices_match.alias("agrees"),
    )
