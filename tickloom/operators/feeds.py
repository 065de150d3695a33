"""Parse raw exchange messages into normalized trades, tickers and order book changes."""

import logging
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    inline,
    isnull,
    lit,
    split,
    transform,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column, named_struct
from tickloom.functions.levels import SIDES
from tickloom.functions.payloads import (
    decode,
    entries_have_fields,
    parse_number,
    all_not_null,
    filter_valid_messages,
    with_parsed_body,
)
from tickloom.functions.times import event_time
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import last_by
from tickloom.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

# Message types routed to each handler. Messages without a type are also ignored.
MESSAGE_ROUTES = {
    "ticker": ("ticker",),
    "trade": ("match", "last_match"),
    "l2_snapshot": ("snapshot",),
    "l2_update": ("l2update",),
    "order": ("open", "done", "change", "received"),
    "ignored": ("activate", "subscriptions"),
}
# Maximum number of invalid values listed in a warning, most frequent first.
MAX_WARNING_EXAMPLES = 20

_PRODUCT_ID_PATTERN = r"\A[^-]+-[^-]+\z"
_DEPTH_TYPES = MESSAGE_ROUTES["l2_snapshot"] + MESSAGE_ROUTES["l2_update"]
_COMMON_FIELDS_SCHEMA = "type string, product_id string, time string"


def instrument_catalog(products: DataFrame) -> DataFrame:
    """Return one instrument per valid ``BASE-QUOTE`` id, keeping the last entry for duplicates."""
    deduplicated_df = last_by(
        products.where(col("id").rlike(_PRODUCT_ID_PATTERN)), ["id"], ["entry_no"]
    )
    assets = split("id", "-")
    return deduplicated_df.select(
        array_join(assets, "-").alias("symbol"),
        col("id").alias("product_id"),
        get(assets, 0).alias("base_asset"),
        get(assets, 1).alias("quote_asset"),
        parse_number("quote_increment", "decimal(28, 10)").alias("tick_size"),
        lit("spot").alias("instrument_type"),
    )


def malformed_products(products: DataFrame) -> DataFrame:
    """Return the products excluded from the catalog because their id is null or malformed."""
    return products.where(isnull("id") | ~col("id").rlike(_PRODUCT_ID_PATTERN))


def report(
    invalid_df: DataFrame, column: str, description: str, folder: str | None = None
) -> DataFrame:
    """Write the ``count`` of invalid rows per value of ``column``, and return the written table.

    The table is written to ``folder``, which must not exist yet, or to a scratch folder by
    default. If there are invalid rows, log a warning with their count, the output path and the
    most frequent values.
    """
    spark = invalid_df.sparkSession
    counts_df = invalid_df.groupBy(column).count()
    folder = folder or f"{create_scratch_folder(spark, 'report')}/data"
    counts_df.write.parquet(folder)
    report_df = spark.read.schema(counts_df.schema).parquet(folder)
    num_values, num_rows = report_df.agg(count("*"), F.sum("count")).first()
    if num_values:
        examples = dict(
            report_df.orderBy(desc("count"), column)
            .limit(MAX_WARNING_EXAMPLES)
            .collect()
        )
        log_format = "%s: %d rows with %d values, all listed in %s; most frequent: %s"
        logger.warning(log_format, description, num_rows, num_values, folder, examples)
    return report_df


def filter_subscribed(
    df: DataFrame, products: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows whose symbol is listed in ``products`` and, if provided, in ``symbols``."""
    listed_df = products.select(col("id").alias("symbol"))
    if symbols is not None:
        listed_df = listed_df.where(col("symbol").isin(*symbols))
    return join_lookup(df, listed_df, ["symbol"], "left_semi").select(*df.columns)


def route(messages: DataFrame) -> DataFrame:
    """Assign each message a handler: a key of ``MESSAGE_ROUTES``, 'unknown' or 'unparsable'."""
    msg_type = col("body.type")
    handler = when(isnull("body"), "unparsable").when(msg_type.isNull(), "ignored")
    for name, types in MESSAGE_ROUTES.items():
        handler = handler.when(msg_type.isin(*types), name)
    return with_parsed_body(messages, _COMMON_FIELDS_SCHEMA).select(
        "seq",
        msg_type.alias("msg_type"),
        "body.product_id",
        handler.otherwise("unknown").alias("route"),
    )


def taker_side(maker_side: ColumnLike) -> Column:
    """Convert the maker side reported in a match message to the taker side used for trades."""
    return when(as_column(maker_side) == "buy", "sell").otherwise("buy")


def parse_tuples(
    entries: ColumnLike, length: int, parse_entry: Callable[..., Column]
) -> Column:
    """Parse a JSON array of fixed-length arrays. Entries of any other length become null."""
    return transform(
        entries,
        lambda entry: when(
            F.size(entry) == length,
            parse_entry(*[get(entry, i) for i in range(length)]),
        ),
    )


def _prefilter_by_type(messages: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep messages that may have one of ``types``, using a substring search instead of parsing.

    A type appears in its payload either verbatim or with a Unicode escape. Both cases are matched,
    so there are no false negatives.
    """
    substrings = [*(f'"{name}"' for name in types), "\\u"]
    return messages.where(
        reduce(operator.or_, map(col("payload").contains, substrings))
    )


def _decode_channel(
    messages: DataFrame,
    types: Sequence[str],
    fields_schema: str,
    is_complete: Column,
    **columns: Column,
) -> DataFrame:
    """Decode messages of the given types, also keeping empty or non-JSON ones of unknown type."""
    decoded_df = decode(
        messages,
        f"{_COMMON_FIELDS_SCHEMA}, {fields_schema}",
        all_not_null("symbol") & is_complete,
        type=col("body.type"),
        symbol=col("body.product_id"),
        ts=event_time("body.time", "receipt_ts"),
        **columns,
    )
    return decoded_df.where(
        col("type").isin(*types) | col("reason").isin("empty", "not_json")
    )


def decode_matches(messages: DataFrame, exchange: str) -> DataFrame:
    """Decode match messages into trades, with ``side`` set to the taker side."""
    return _decode_channel(
        messages,
        MESSAGE_ROUTES["trade"],
        "trade_id bigint, side string, price string, size string",
        all_not_null("trade_id", "side", "price", "size"),
        exchange=lit(exchange),
        side=when(all_not_null("body.side"), taker_side("body.side")),
        size=parse_number("body.size"),
        price=parse_number("body.price"),
        trade_id=col("body.trade_id"),
    )


def valid_ticker_messages(messages: DataFrame) -> DataFrame:
    """Return the valid ticker messages, with the exchange-reported best ``bid`` and ``ask``."""
    decoded_df = _decode_channel(
        _prefilter_by_type(messages, MESSAGE_ROUTES["ticker"]),
        MESSAGE_ROUTES["ticker"],
        "best_bid string, best_ask string",
        all_not_null(*SIDES),
        **{side: parse_number(f"body.best_{side}") for side in SIDES},
    )
    return filter_valid_messages(decoded_df)


def decode_listed_tickers(
    messages: DataFrame, products: DataFrame, exchange: str
) -> DataFrame:
    """Return the valid tickers for listed products, tagged with the given exchange."""
    return filter_subscribed(valid_ticker_messages(messages), products).select(
        "seq", lit(exchange).alias("exchange"), "symbol", *SIDES, "ts", "receipt_ts"
    )


def valid_depth_messages(messages: DataFrame) -> DataFrame:
    """Return the valid rows of ``decode_depth``, for callers that do not track invalid messages."""
    return filter_valid_messages(
        decode_depth(_prefilter_by_type(messages, _DEPTH_TYPES))
    )


def decode_depth(messages: DataFrame) -> DataFrame:
    """Decode L2 order book snapshots and updates, each into an array of ``changes``.

    A snapshot is represented as changes to an empty book and uses its receipt time as ``ts``.
    """

    def build_change(is_bid: Column, price: Column, size: Column) -> Column:
        return named_struct(
            is_bid=is_bid, price=parse_number(price), size=parse_number(size)
        )

    is_snapshot = col("body.type") == "snapshot"
    snapshot_changes = concat(
        parse_tuples(
            "body.bids", 2, lambda price, size: build_change(lit(True), price, size)
        ),
        parse_tuples(
            "body.asks", 2, lambda price, size: build_change(lit(False), price, size)
        ),
    )
    update_changes = parse_tuples(
        "body.changes", 3, lambda side, *level: build_change(side == "buy", *level)
    )
    decoded_df = _decode_channel(
        messages,
        _DEPTH_TYPES,
        "bids array<array<string>>, asks array<array<string>>, changes array<array<string>>",
        entries_have_fields("changes", "is_bid", "price", "size"),
        changes=when(is_snapshot, snapshot_changes).otherwise(update_changes),
    )
    snapshot_ts = when(col("type") == "snapshot", col("receipt_ts"))
    return decoded_df.withColumn("ts", coalesce(snapshot_ts, "ts"))


def split_sides(snapshots: DataFrame) -> DataFrame:
    """Explode each nested snapshot into bid and ask rows with parallel ``price``/``qty`` arrays."""
    side_structs = [
        named_struct(side=lit(side), price=f"{side}s.price", qty=f"{side}s.qty")
        for side in SIDES
    ]
    return snapshots.select("seq", "ts", "symbol", inline(array(*side_structs)))
