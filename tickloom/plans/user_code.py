"""Example user-defined functions (UDFs) and the queries that apply them."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import running, user_code
from tickloom.operators.keyed import KeyedTable, transform_per_key
from tickloom.sources.tables import read_table

BID_PROFILE = (
    "num_levels int, best_price double, top_prices array<double>, total_notional double"
)
ASSET_LEGS = "seq bigint, exchange string, leg string, asset string, amount double"


def signed_notional(side: pd.Series, price: pd.Series, size: pd.Series) -> pd.Series:
    """Return the notional value: positive for 'buy', negative for 'sell' and NaN otherwise."""
    # Adding 0.0 normalizes the -0.0 produced by a zero-notional sell.
    return side.map({"buy": 1.0, "sell": -1.0}) * price * size + 0.0


def bid_profile(bids: pa.Array) -> pa.Array:
    """Compute the level count, best price, top five prices and total notional of each bid side."""
    book_idx = np.repeat(np.arange(len(bids)), bids.value_lengths().fill_null(0))
    price, size = (
        field.to_numpy(zero_copy_only=False) for field in bids.flatten().flatten()
    )
    is_valid = (price > 0) & (size > 0)
    book_idx = book_idx[is_valid]
    price = price[is_valid]
    size = size[is_valid]

    level_counts = np.bincount(book_idx, minlength=len(bids))
    notional = np.bincount(book_idx, price * size, minlength=len(bids))
    start_offsets = np.cumsum(level_counts) - level_counts
    prices_desc = pa.array(price[np.lexsort((-price, book_idx))])
    top_offsets = np.append(0, np.cumsum(np.minimum(level_counts, 5)))
    is_top = np.arange(len(book_idx)) - start_offsets[book_idx] < 5
    profile = {
        "num_levels": pa.array(level_counts, pa.int32()),
        "best_price": prices_desc.take(pa.array(start_offsets, mask=level_counts == 0)),
        "top_prices": pa.ListArray.from_arrays(top_offsets, prices_desc.filter(is_top)),
        "total_notional": pa.array(notional, pa.float64()),
    }
    return pa.StructArray.from_arrays(list(profile.values()), list(profile))


def asset_legs(trades: pd.DataFrame) -> pd.DataFrame:
    """Split each trade into base and quote asset legs, signed from the taker's perspective."""
    signed_size = trades["size"] * trades["side"].map({"buy": 1.0, "sell": -1.0})
    assets = trades["symbol"].str.extract(r"\A([^-]+)-([^-]+)\Z")
    trade_keys = trades[["seq", "exchange"]]
    base_legs = trade_keys.assign(leg="base", asset=assets[0], amount=signed_size + 0.0)
    quote_legs = trade_keys.assign(
        leg="quote", asset=assets[1], amount=0.0 - signed_size * trades["price"]
    )
    return pd.concat([base_legs, quote_legs]).dropna()


def trade_progress(trades: KeyedTable, books: KeyedTable) -> KeyedTable:
    """Compute the running trade count, volume and book snapshot count at each trade of a symbol."""
    events = trades.select("ts", "seq", "size", is_trade=lit(1)).union(
        books.select("ts", "seq", is_trade=lit(0))
    )
    running_totals = events.running(
        ["ts", "is_trade", "seq"],
        trade_no=running.total("is_trade"),
        cum_volume=running.total("size"),
        books_seen=running.total(1 - col("is_trade")),
    )
    return running_totals.where("is_trade = 1").select(
        "trade_no", "seq", "cum_volume", "books_seen"
    )


def user_scalar_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each trade's signed notional with a pandas UDF called from a SQL expression.

    Demonstrates adding a column with custom Python code. The UDF operates on pandas Series and is
    registered with a return type, so expressions and SQL can call it like a built-in function.
    """
    user_code.register_pandas_udf(spark, "signed_notional", signed_notional, "double")
    return read_table(spark, sf_dir, "trades").selectExpr(
        "seq", "symbol", "side", "signed_notional(side, price, size) AS signed_notional"
    )


def user_struct_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each order book's bids with an Arrow UDF that returns a four-field struct.

    Demonstrates mapping an array column to a struct with custom Python code. The UDF operates on
    Arrow arrays to avoid converting deep books into millions of Python objects.
    """
    profile_udf = user_code.register_arrow_udf(
        spark, "bid_profile", bid_profile, BID_PROFILE
    )
    books = read_table(spark, sf_dir, "books").withColumn("profile", profile_udf("bid"))
    return books.select("seq", "symbol", "profile.*")


def user_table_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each trade into its asset legs with a user-defined flat map.

    Demonstrates changing the row count with custom Python code. A buy adds base asset and spends
    quote asset, and a sell does the reverse. Trades with an invalid side or symbol yield no rows.
    """
    trades = read_table(spark, sf_dir, "trades").drop("ts", "trade_id")
    return user_code.flat_map_rows(trades, asset_legs, ASSET_LEGS)


def per_symbol_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running trade and book totals per symbol with a user-defined transform.

    Demonstrates applying single-symbol logic to every symbol. The transform's steps run as Spark
    operations on the full tables, so a symbol's data does not have to fit in a single task.
    """
    tables = [read_table(spark, sf_dir, name) for name in ("trades", "books")]
    return transform_per_key(trade_progress, ["symbol"], *tables)
