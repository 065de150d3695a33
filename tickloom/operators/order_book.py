"""Order-by-order books, rebuilt from a message log and the snapshots fetched for it.

Each snapshot starts an *epoch* of its product, identified by the snapshot's offset. No sequential
replay is needed: sequence checks use running maxima per product, and once they have passed, each
order can be processed independently.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    try_add,
    when,
)

from tickloom.functions.columns import named_struct
from tickloom.functions.levels import SIDES
from tickloom.functions.payloads import (
    decode,
    entries_have_fields,
    parse_number,
    all_not_null,
)
from tickloom.functions.times import event_time, micros_between
from tickloom.operators import running
from tickloom.operators.feeds import taker_side, parse_tuples
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import head_by, last_by
from tickloom.operators.slices import SlicedFrame
from tickloom.workspace import materialize

# Sizes are subtracted from each other, so use exact decimals with the feed's eight decimal places.
SIZE_DECIMAL_TYPE = "decimal(26, 8)"
ORDER = ("order_id", "symbol", "epoch")
POSITION_SCHEMA = (
    "symbol string, epoch bigint, sequence bigint, in_sync boolean, last_seq bigint"
)
RESTING_ORDER_SCHEMA = f"symbol string, epoch bigint, order_id string, side string, price double, size {SIZE_DECIMAL_TYPE}"

_MESSAGE_SCHEMA = (
    "type string, product_id string, sequence bigint, time string, order_id string,"
    " order_type string, side string, price string, size string, remaining_size string,"
    " new_size string, trade_id bigint, maker_order_id string, taker_order_id string,"
    " reason string, bids array<array<string>>, asks array<array<string>>"
)
# Decoded columns that must be non-null for each message type, besides product and sequence.
_REQUIRED_FIELDS = {
    "received": ("order_id", "order_type"),
    "open": ("order_id", "side", "price", "size"),
    "match": ("trade_id", "order_id", "taker_order_id", "side", "price", "size"),
    "change": ("order_id", "size"),
    "done": ("order_id",),
}


def _has_type(*types: str) -> Column:
    return col("type").isin(*types)


def decode_orders(log: DataFrame) -> DataFrame:
    """Decode messages and snapshots into a common schema.

    ``order_id`` is the order a message applies to (the maker for a match), and ``size`` comes from
    the size field of that message type. Only snapshots have ``entries``, and their ``type`` is null.
    """

    def parse_entry(side: str, price: Column, size: Column, order_id: Column) -> Column:
        return named_struct(
            order_id=order_id,
            side=lit(side),
            price=parse_number(price),
            size=parse_number(size, SIZE_DECIMAL_TYPE),
        )

    body = col("body")
    is_snapshot = isnotnull("snapshot_of")
    size = (
        when(body["type"] == "open", body["remaining_size"])
        .when(body["type"] == "change", body["new_size"])
        .otherwise(body["size"])
    )
    maker_order_id = when(body["type"] == "match", body["maker_order_id"])
    entries = concat(
        *[
            parse_tuples(f"body.{side}s", 3, partial(parse_entry, side))
            for side in SIDES
        ]
    )
    has_fields = when(
        is_snapshot, entries_have_fields("entries", "order_id", "price", "size")
    )
    for message_type, columns in _REQUIRED_FIELDS.items():
        has_fields = has_fields.when(_has_type(message_type), all_not_null(*columns))
    passthrough_fields = (
        "sequence",
        "order_type",
        "side",
        "trade_id",
        "taker_order_id",
    )
    return decode(
        log,
        _MESSAGE_SCHEMA,
        all_not_null("symbol", "sequence") & has_fields.otherwise(True),
        symbol=coalesce("snapshot_of", body["product_id"]),
        is_snapshot=is_snapshot,
        type=when(~is_snapshot, body["type"]),
        ts=event_time(body["time"], "receipt_ts"),
        order_id=maker_order_id.otherwise(body["order_id"]),
        price=parse_number(body["price"]),
        size=parse_number(size, SIZE_DECIMAL_TYPE),
        done_reason=body["reason"],
        entries=when(is_snapshot, entries),
        **{name: body[name] for name in passthrough_fields},
    ).drop("snapshot_of")


def check_sequence(
    messages: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Add ``epoch``, ``expected`` and ``status`` to valid, materialized messages.

    After a 'snapshot', a message is 'accepted' if it has the expected sequence number, 'stale' if
    it is lower and a 'gap' if it is higher. Before the first snapshot, and between a gap and the
    next snapshot, messages are 'discarded'. Pass ``positions`` to resume from an earlier run; each
    position adds one row with status 'snapshot', or 'gap' if the product was out of sync.
    """
    df = messages.withColumn("in_sync", lit(True))
    if positions is not None:
        resumed = positions.select(
            col("epoch").alias("seq"), "symbol", "sequence", "in_sync"
        )
        resumed = resumed.withColumn("is_snapshot", lit(True))
        df = df.unionByName(resumed, allowMissingColumns=True)
    is_snapshot = col("is_snapshot")
    seq = col("seq")
    sequence = col("sequence")

    # Until an epoch's first gap, the last accepted sequence number equals the running maximum.
    expected = try_add("highest.sequence", lit(1))
    is_gap = when(is_snapshot, ~col("in_sync")).otherwise(sequence > expected)
    slices = SlicedFrame.of(df, ["symbol"], ["seq"])
    slices = running.prefix_scan(
        slices, epoch=running.running_max(when(is_snapshot, seq))
    )
    slices = running.prefix_scan(
        slices, highest=running.running_max(struct("epoch", sequence)).before()
    )
    slices = running.prefix_scan(
        slices, broken_at=running.running_max(when(is_gap, seq)).before()
    )

    out_of_sync = isnull("epoch") | coalesce(
        col("broken_at") >= col("epoch"), lit(False)
    )
    status = (
        when(out_of_sync, "discarded")
        .when(is_gap, "gap")
        .when(is_snapshot, "snapshot")
        .when(sequence == expected, "accepted")
        .otherwise("stale")
    )
    return slices.result().select(
        *messages.columns,
        "epoch",
        when(~is_snapshot & ~out_of_sync, expected).alias("expected"),
        status.alias("status"),
    )


def gaps(checked: DataFrame) -> DataFrame:
    """Return the messages at sequence gaps, with the expected and received sequence numbers."""
    gap_messages = checked.where((col("status") == "gap") & ~col("is_snapshot"))
    return gap_messages.select(
        "seq", "symbol", "expected", col("sequence").alias("received")
    )


def outages(checked: DataFrame) -> DataFrame:
    """Return each gap with the number of messages discarded after it and the time out of sync.

    ``resumed_ts`` is when the product's next snapshot arrived; it and ``outage_us`` are null if the
    product has not resynced. An epoch has at most one gap, so rows are first aggregated by epoch.
    """
    status, epoch = col("status"), col("epoch")

    def max_for_status(target_status: str, column: str) -> Column:
        return F.max(when(status == target_status, col(column)))

    epochs = (
        checked.where(epoch.isNotNull())
        .groupBy("symbol", "epoch")
        .agg(
            max_for_status("snapshot", "receipt_ts").alias("start_ts"),
            max_for_status("gap", "seq").alias("seq"),
            max_for_status("gap", "receipt_ts").alias("gap_ts"),
            max_for_status("gap", "expected").alias("expected"),
            max_for_status("gap", "sequence").alias("received"),
            count_if(status == "discarded").alias("num_discarded"),
        )
    )
    with_sort_key = materialize(epochs.withColumn("age", bitwise_not(epoch)))
    with_resumed_ts = running.with_running_aggregates(
        with_sort_key,
        ["symbol"],
        ["age"],
        resumed_ts=running.latest("start_ts").before(),
    )
    return (
        with_resumed_ts.where(isnotnull("seq"))
        .select(
            "seq",
            "symbol",
            "expected",
            "received",
            "num_discarded",
            "gap_ts",
            "resumed_ts",
        )
        .withColumn("outage_us", micros_between("gap_ts", "resumed_ts"))
    )


def final_positions(checked: DataFrame) -> DataFrame:
    """Return the final sequence position and sync state of each product that has a snapshot."""
    state_change_seq = when(
        col("status").isin("snapshot", "accepted", "gap"), col("seq")
    )
    return (
        checked.where(isnotnull("epoch"))
        .groupBy("symbol")
        .agg(
            F.max("epoch").alias("epoch"),
            max_by("sequence", state_change_seq).alias("sequence"),
            max_by(col("status") != "gap", state_change_seq).alias("in_sync"),
            F.max("seq").alias("last_seq"),
        )
    )


def order_updates(
    checked: DataFrame, resting_orders: DataFrame | None = None
) -> DataFrame:
    """Return the order state after each snapshot entry and accepted message that affects an order.

    'open' upserts a resting order, 'match' reduces its size and removes it at zero or below,
    'change' sets its size and 'done' removes it. The last three ignore orders not on the book, and
    the last two are no-ops without a price. ``resting_orders`` holds orders left by an earlier run.
    """
    order_columns = ("order_id", "side", "price", "size")
    entries = checked.where("is_snapshot").select(
        "symbol", "epoch", posexplode("entries")
    )
    entries = entries.select("symbol", "epoch", col("pos").alias("place"), "col.*")
    if resting_orders is not None:
        entries = entries.unionByName(resting_orders.withColumn("place", lit(0)))
    messages = (
        checked.where((col("status") == "accepted") & isnotnull("price"))
        .where(_has_type("open", "match", "change", "done"))
        .withColumn("side", when(col("side") == "sell", "ask").otherwise("bid"))
        .select("symbol", "epoch", "seq", "sequence", "ts", "type", *order_columns)
    )
    events = messages.unionByName(
        entries.withColumns({"seq": col("epoch"), "type": lit("entry")}),
        allowMissingColumns=True,
    )

    # An order's remaining size is its last reported size minus everything matched since.
    opens_order = _has_type("entry", "open")
    size, matched = col("size"), col("matched")
    remaining = col("stated") - matched
    removes_order = _has_type("done") | (_has_type("match") & (remaining <= 0))
    slices = running.prefix_scan(
        SlicedFrame.of(events, ORDER, ["seq", "place"]),
        matched=running.total(when(_has_type("match"), size).otherwise(0)),
        opened=running.latest(when(opens_order, struct("seq", "side", "price"))),
    )
    sets_size = opens_order | _has_type("change")
    slices = running.prefix_scan(
        slices, stated=running.latest(when(sets_size, size + matched))
    )
    removal_seq = when(removes_order, col("seq"))
    slices = running.prefix_scan(
        slices, removed_at=running.running_max(removal_seq).before()
    )

    is_resting = isnull("removed_at") | (col("removed_at") < col("opened.seq"))
    return (
        slices.result()
        .where(isnotnull("opened") & is_resting)
        .select(
            *(
                "seq",
                "symbol",
                "sequence",
                "ts",
                "order_id",
                "opened.side",
                "opened.price",
            ),
            when(removes_order, 0)
            .otherwise(remaining)
            .cast(SIZE_DECIMAL_TYPE)
            .alias("size"),
            *("epoch", "place", "type", removes_order.alias("removed")),
        )
    )


def edits(updates: DataFrame) -> DataFrame:
    """Return the order updates, excluding snapshot entries. A removed order has size 0."""
    return (
        updates.where(~_has_type("entry"))
        .withColumn("size", col("size").cast("double"))
        .select("seq", "symbol", "sequence", "ts", "order_id", "side", "price", "size")
    )


def latest_order_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, which may be its removal."""
    return last_by(updates, ORDER, ["seq", "place"])


def final_books(messages: DataFrame) -> DataFrame:
    """Return the resting orders after the last valid message, with exact sizes.

    A snapshot replaces all earlier state, so only each product's last epoch is checked.
    """
    messages = materialize(messages)
    snapshots = messages.where("is_snapshot").groupBy("symbol")
    last_snapshot_offsets = materialize(snapshots.agg(F.max("seq").alias("start")))
    last_epoch = join_lookup(messages, last_snapshot_offsets, ["symbol"]).where(
        col("seq") >= col("start")
    )
    checked = materialize(check_sequence(last_epoch))
    open_orders = latest_order_updates(order_updates(checked)).where(~col("removed"))
    epochs = materialize(final_positions(checked)).select("symbol", "epoch", "in_sync")
    resting_orders = join_lookup(open_orders, epochs, ["symbol", "epoch"])
    return resting_orders.select(
        "symbol", "order_id", "side", "price", "size", "in_sync"
    )


def aggregate_price_levels(orders: DataFrame) -> DataFrame:
    """Aggregate resting orders into price levels, numbered from 1 at each side's best price."""
    sort_key = when(col("side") == "bid", -col("price")).otherwise(col("price"))
    levels = (
        orders.where(col("size") > 0)
        .groupBy("symbol", "side", "price", "in_sync")
        .agg(F.sum("size").cast("double").alias("size"), count("*").alias("num_orders"))
        .withColumn("distance", sort_key)
    )
    ranked = running.with_running_aggregates(
        materialize(levels), ["symbol", "side"], ["distance"], level=running.count()
    )
    return ranked.select(
        "symbol", "side", "level", "price", "size", "num_orders", "in_sync"
    )


def trades_with_order_type(checked: DataFrame) -> DataFrame:
    """Return the accepted matches as trades, each with the taker's order type.

    The type comes from the taker's 'received' message and is cleared by its 'done' or a snapshot.
    """
    order_id = when(_has_type("match"), col("taker_order_id")).otherwise(
        col("order_id")
    )
    events = checked.where(
        (col("status") == "accepted") & _has_type("received", "done", "match")
    )
    type_update = when(
        ~_has_type("match"),
        named_struct(type=when(_has_type("received"), col("order_type"))),
    )
    with_order_type = running.with_running_aggregates(
        events.withColumn("order_id", order_id),
        ORDER,
        ["seq"],
        known=running.latest(type_update),
    )
    return with_order_type.where(_has_type("match")).select(
        *("seq", "symbol", "ts", "trade_id"),
        taker_side("side").alias("side"),
        "price",
        col("size").cast("double"),
        col("known.type").alias("order_type"),
    )


def lifecycles(messages: DataFrame) -> DataFrame:
    """Summarize each received order: its type, whether it rested, its fills, outcome and lifetime.

    Messages are deduplicated by symbol and sequence number. Sequence gaps are ignored.
    """
    deduplicated = head_by(
        messages.where(~col("is_snapshot")), 1, ["sequence", "symbol"], ["seq"]
    )
    roles = array(
        named_struct(role="type", subject="order_id"),
        named_struct(role=when(_has_type("match"), "taker"), subject="taker_order_id"),
    )

    def first_message(role: str, column: str) -> Column:
        message = when(col("role") == role, struct("seq", "receipt_ts", column))
        return F.min(message).alias(role)

    def filled_size(role: str) -> Column:
        return F.sum(when(col("role") == role, col("size")).otherwise(0)).cast("double")

    orders = (
        deduplicated.select("*", inline(roles))
        .where(col("role").isin("received", "open", "match", "taker", "done"))
        .groupBy(col("subject").alias("order_id"), "symbol")
        .agg(
            first_message("received", "order_type"),
            first_message("done", "done_reason"),
            bool_or(col("role") == "open").alias("rested"),
            filled_size("match").alias("maker_size"),
            filled_size("taker").alias("taker_size"),
        )
    )
    return orders.where(isnotnull("received")).select(
        *("symbol", "order_id", "received.order_type"),
        col("received.receipt_ts").alias("received_ts"),
        *("rested", "maker_size", "taker_size", "done.done_reason"),
        micros_between("received.receipt_ts", "done.receipt_ts").alias("lifetime_us"),
    )
