"""JSON encoding and decoding for messages on the trade and book topics.

Timestamps are serialized as epoch nanoseconds, and each book side as a price-to-size map. All
transformations are stateless and work on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    rtrim,
    struct,
    to_json,
    when,
)

from tickloom.functions.levels import (
    SIDES,
    from_price_map,
    is_valid_side,
    levels,
    to_price_map,
)
from tickloom.functions.payloads import (
    decode,
    entries_have_fields,
    finite_or_null,
    all_not_null,
)
from tickloom.functions.times import floor_time, from_epoch_nanos, to_epoch_nanos
from tickloom.schemas import MARKET_KEY_COLUMNS

PRICE_MAP_TYPE = "map<string, double>"
TRADE_PAYLOAD_SCHEMA = (
    "exchange string, symbol string, side string, price double, size double, trade_id string,"
    " ts bigint, receipt_ts bigint"
)
BOOK_PAYLOAD_SCHEMA = (
    f"exchange string, symbol string, ts bigint, receipt_ts bigint, bid {PRICE_MAP_TYPE},"
    f" ask {PRICE_MAP_TYPE}"
)
LATEST_BOOK_PAYLOAD_SCHEMA = (
    f"exchange string, symbol string, ts_latest bigint, ts_1sec bigint, bid {PRICE_MAP_TYPE},"
    f" ask {PRICE_MAP_TYPE}"
)
ORDER_EDIT_PAYLOAD_SCHEMA = (
    "symbol string, sequence bigint, ts bigint, order_id string, side string, price double,"
    " size double"
)
NESTED_SIDE_TYPE = "array<struct<price: double, qty: double>>"
NESTED_BOOK_PAYLOAD_SCHEMA = (
    f"symbol string, bids {NESTED_SIDE_TYPE}, asks {NESTED_SIDE_TYPE}"
)


def _build_market_and_time_columns() -> dict[str, Column]:
    return {
        "exchange": col("body.exchange"),
        "symbol": col("body.symbol"),
        "ts": from_epoch_nanos("body.ts"),
        "ts_ns": col("body.ts"),
        "receipt_ts": from_epoch_nanos("body.receipt_ts"),
    }


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode trade messages. IDs that are not 64-bit integers, quoted or unquoted, become null."""
    trade_id = col("body.trade_id")
    return decode(
        messages,
        TRADE_PAYLOAD_SCHEMA,
        all_not_null(*MARKET_KEY_COLUMNS, "ts", "price", "size"),
        **_build_market_and_time_columns(),
        side=col("body.side"),
        size=finite_or_null("body.size"),
        price=finite_or_null("body.price"),
        trade_id=when(trade_id.rlike(r"\A[+-]?\d+\z"), trade_id.try_cast("bigint")),
    )


def decode_books(messages: DataFrame) -> DataFrame:
    """Decode book messages. Each side keeps all entries, sorted by numeric price, best first."""
    return decode(
        messages,
        BOOK_PAYLOAD_SCHEMA,
        all_not_null(*MARKET_KEY_COLUMNS, "ts")
        & is_valid_side("bid")
        & is_valid_side("ask"),
        **_build_market_and_time_columns(),
        **{side: from_price_map(f"body.{side}", side) for side in SIDES},
    )


def decode_nested_books(messages: DataFrame) -> DataFrame:
    """Decode snapshots whose ``bids`` and ``asks`` are unsorted arrays of price and quantity."""
    side_checks = [
        entries_have_fields(side, "price", "qty") for side in ("bids", "asks")
    ]
    return decode(
        messages,
        NESTED_BOOK_PAYLOAD_SCHEMA,
        all_not_null("symbol") & side_checks[0] & side_checks[1],
        **{name: col(f"body.{name}") for name in ("symbol", "bids", "asks")},
    )


def parse_payload_fields(
    messages: DataFrame, payload_schema: str, *envelope_columns: str
) -> DataFrame:
    """Select ``seq``, ``envelope_columns`` and the parsed payload fields. Assumes valid input."""
    return messages.select(
        "seq", *envelope_columns, inline(array(from_json("payload", payload_schema)))
    )


def decode_latest_books(messages: DataFrame) -> DataFrame:
    """Decode messages from ``encode_latest_books``, including their publish timestamp."""
    side_columns = {side: from_price_map(side, side) for side in SIDES}
    return parse_payload_fields(
        messages, LATEST_BOOK_PAYLOAD_SCHEMA, "broker_ts"
    ).withColumns(side_columns)


def decode_order_edits(messages: DataFrame) -> DataFrame:
    """Decode messages from ``encode_order_edits``."""
    return parse_payload_fields(messages, ORDER_EDIT_PAYLOAD_SCHEMA).withColumn(
        "ts", from_epoch_nanos("ts")
    )


def _to_epoch_nanos_columns(*names: str) -> list[Column]:
    return [to_epoch_nanos(name).alias(name) for name in names]


def _encode_messages(df: DataFrame, *fields: Column | str) -> DataFrame:
    return df.select("seq", "symbol", to_json(struct(*fields)).alias("payload"))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Encode each trade as a message, serializing its ID as a string."""
    trade_id = col("trade_id").cast("string").alias("trade_id")
    timestamps = _to_epoch_nanos_columns("ts", "receipt_ts")
    return _encode_messages(
        trades, *MARKET_KEY_COLUMNS, "side", "price", "size", trade_id, *timestamps
    )


def encode_books(books: DataFrame) -> DataFrame:
    """Encode each book as a message, using the pre-serialized ``bid_json`` and ``ask_json``."""
    header_json = to_json(
        struct(*MARKET_KEY_COLUMNS, *_to_epoch_nanos_columns("ts", "receipt_ts"))
    )
    json_prefix = rtrim(header_json, lit("}"))
    side_fragments = [lit(',"bid":'), "bid_json", lit(',"ask":'), "ask_json", lit("}")]
    return books.select(
        "seq", "symbol", concat(json_prefix, *side_fragments).alias("payload")
    )


def encode_latest_books(books: DataFrame) -> DataFrame:
    """Encode each book's levels and its timestamp, both exact and truncated to the second."""
    return _encode_messages(
        books,
        *MARKET_KEY_COLUMNS,
        to_epoch_nanos("ts").alias("ts_latest"),
        to_epoch_nanos(floor_time("ts", "1 second")).alias("ts_1sec"),
        *[to_price_map(levels(side)).alias(side) for side in SIDES],
    )


def encode_order_edits(edits: DataFrame) -> DataFrame:
    """Encode each edit to a resting order as a message."""
    order_columns = ("order_id", "side", "price", "size")
    return _encode_messages(
        edits, "symbol", "sequence", *_to_epoch_nanos_columns("ts"), *order_columns
    )
