"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators import quality
from tickloom.sources import wire
from tickloom.sources.tables import read_table


def reconcile_history_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile stored history with the topic to find missing, duplicate and mismatched trades.

    This audits ingestion per offset. ``status`` is 'history_only', 'broken', 'live_only', 'equal'
    or 'differs', and ``stored_copies`` > 1 indicates a redelivery. Only the overlapping offset
    range is decoded.
    """
    history_df = read_table(spark, sf_dir, "trades")
    return quality.reconcile_trades(
        history_df, read_table(spark, sf_dir, "trade_topic")
    )


def feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report late trades, out-of-order trades and the longest gap per exchange and hour.

    Use this to decide how long to wait for late data and to detect feed outages. A trade is late
    if it reached the broker more than a minute after its event time, and out of order if its market
    had already sent a later trade. A gap is attributed to the hour in which it ends.
    """
    return quality.feed_health(
        filter_valid_messages(
            wire.decode_trades(read_table(spark, sf_dir, "trade_topic"))
        )
    )


def approx_spread_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the quoted spread per market.

    Averages hide periods of low liquidity. All stored two-sided books are included, even crossed
    ones. Quantiles are observed spreads in basis points, with a relative rank error of about
    0.1%.
    """
    return quality.spread_quantiles(read_table(spark, sf_dir, "books"))


def approx_distinct_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct trade counts and tick counts per symbol, daily and overall.

    The difference between the two shows whether compaction is worthwhile. Trades are identified by
    exchange and trade ID, and those without an ID are excluded. Estimates have a standard error of
    about 1%. The rollup row across all days has a null date.
    """
    return quality.estimate_distinct_trades(read_table(spark, sf_dir, "trades"))
