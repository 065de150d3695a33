"""Shared DuckDB SQL fragments. Each fragment is a relation or an expression."""

AS_OF = "TIMESTAMPTZ '2024-02-29 12:00:00+00'"
LOOKBACK_START = "TIMESTAMPTZ '2024-02-29 11:00:00+00'"
WATCH_LIST = "('BTC-USD', 'ETH-USD', 'AVAX-USD', 'SOL-USD')"
TRADE_COLUMNS = "seq, symbol, ts, exchange, side, size, price, trade_id"
QUOTE_COLUMNS = "bid_size, ask_size, bid, ask, mid, spread, spread_bps"
CURVE_AMOUNTS = (
    "[10000, 100000, 150000, 250000, 500000, 750000, 1000000, 2000000, 3000000]"
)


def floor_time(ts: str, seconds: int) -> str:
    """Floor a timestamp to the start of its epoch-aligned bin."""
    return f"make_timestamptz(epoch_us({ts}) // {seconds * 10**6} * {seconds * 10**6})"


def number(value: str) -> str:
    """Cast a JSON value to DOUBLE, or NULL if it is not numeric."""
    is_numeric = f"json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_numeric} THEN ({value})::DOUBLE END"


def json_bigint(value: str) -> str:
    """Cast a JSON value to BIGINT, or NULL if it is not an integer in range."""
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({value} AS BIGINT) END"


def text(field: str) -> str:
    """Extract a field of ``body`` as a string, or NULL if it is an object or array."""
    return (
        f"if(json_type(body->'{field}') IN ('OBJECT', 'ARRAY'), NULL, body->>'{field}')"
    )


def with_json_body(table: str) -> str:
    """Add a ``body`` column with the parsed payload, or NULL if it is not a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
        FROM {table})"""


def last_rows(
    table: str, by: str, order_by: str = "ts DESC, seq DESC", count: int = 1
) -> str:
    """Select the top ``count`` rows per key, ranked by ``order_by`` (latest first by default)."""
    return f"""(
        SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY {order_by}) <= {count})"""


def _parse_price_map(side: str, sort_direction: str) -> str:
    size_json = f"""body->'{side}'->('$."' || key || '"')"""
    return f"""CASE WHEN json_type(body->'{side}') = 'OBJECT' THEN list_sort(
        [{{'price': TRY_CAST(key AS DOUBLE), 'size': {number(size_json)}}}
         FOR key IN json_keys(body->'{side}')], '{sort_direction}') END"""


def entries_have_fields(entries: str, *fields: str) -> str:
    """Check that a list is non-null and that the given fields are non-null in every entry."""
    has_null_field = " OR ".join(f"entry.{field} IS NULL" for field in fields)
    return (
        f"coalesce(len([entry FOR entry IN {entries} IF {has_null_field}]) = 0, false)"
    )


_HEADER_COLUMNS = f"""seq, broker_ts, payload, body, {text("symbol")} AS symbol,
    {text("exchange")} AS exchange, {json_bigint("body->'ts'")} AS ts_ns,
    make_timestamptz((ts_ns + 500) // 1000) AS ts"""
_HAS_HEADER = "symbol IS NOT NULL AND exchange IS NOT NULL AND ts IS NOT NULL"

TRADE_MESSAGES = f"""(
    SELECT {_HEADER_COLUMNS}, {text("side")} AS side,
           {number("body->'size'")} AS size, {number("body->'price'")} AS price,
           TRY_CAST(regexp_extract(body->>'trade_id', '^[+-]?[0-9]+$') AS BIGINT) AS trade_id,
           {_HAS_HEADER} AND size IS NOT NULL AND price IS NOT NULL AS is_sound
    FROM {with_json_body("trade_topic")})"""
LIVE_TRADES = f"(SELECT * FROM {TRADE_MESSAGES} WHERE is_sound)"

BOOK_MESSAGES = f"""(
    SELECT *, {_HAS_HEADER} AND {entries_have_fields("bid", "price", "size")}
              AND {entries_have_fields("ask", "price", "size")} AS is_sound
    FROM (SELECT {_HEADER_COLUMNS}, {_parse_price_map("bid", "DESC")} AS bid, {_parse_price_map("ask", "ASC")} AS ask
          FROM {with_json_body("book_topic")}))"""
LIVE_BOOKS = f"(SELECT * EXCLUDE (payload, body) FROM {BOOK_MESSAGES} WHERE is_sound)"

EVENT_TIME = """coalesce(
    nullif(TRY_CAST(body->>'time' AS TIMESTAMPTZ), make_timestamptz(0)), receipt_ts)"""

ALL_TRADES = f"""(
    SELECT {TRADE_COLUMNS} FROM trades
    UNION ALL
    SELECT {TRADE_COLUMNS} FROM {LIVE_TRADES} WHERE seq NOT IN (SELECT seq FROM trades))"""


def with_levels(books: str) -> str:
    """Select books with their time keys and valid ``bids`` and ``asks``, best price first."""
    return f"""(
        SELECT seq, ts, exchange, symbol, {floor_time("ts", 1)} AS ts_bin,
               (epoch_us(ts) // 1000000 % 86400)::INTEGER AS ts_cycle,
               list_sort([e FOR e IN bid IF e.price > 0 AND e.size > 0], 'DESC') AS bids,
               list_sort([e FOR e IN ask IF e.price > 0 AND e.size > 0], 'ASC') AS asks
        FROM {books})"""


def quotes(samples: str) -> str:
    """Extract top-of-book quotes from the output of ``with_levels``."""
    return f"""(
        SELECT * EXCLUDE (bids, asks), bids[1].size AS bid_size, asks[1].size AS ask_size,
               bids[1].price AS bid, asks[1].price AS ask, (bid + ask) / 2 AS mid,
               ask - bid AS spread, spread / mid * 10000 AS spread_bps
        FROM {samples})"""


def explode_levels(samples: str, depth: int = -1) -> str:
    """Explode books into one row per level, up to ``depth``, with cumulative size and notional."""
    return f"""(
        SELECT * EXCLUDE (entry), entry.price AS price, entry.size AS size,
               (sign * place)::INTEGER AS level,
               first(entry.price) OVER downwards AS best_price,
               sum(entry.size) OVER downwards AS cum_size,
               sum(entry.price * entry.size) OVER downwards AS cum_notional
        FROM (SELECT * EXCLUDE (levels), unnest(levels) AS entry,
                     generate_subscripts(levels, 1) AS place
              FROM (SELECT * EXCLUDE (bids, asks), unnest(['bid', 'ask']) AS side,
                           unnest([-1, 1]) AS sign,
                           unnest([bids[1:{depth}], asks[1:{depth}]]) AS levels
                    FROM {samples}))
        WINDOW downwards AS (PARTITION BY seq, side ORDER BY place))"""


def fills(samples: str, amounts: str, depth: int = -1) -> str:
    """Compute the fill price and slippage per book, side and fillable amount."""
    return f"""(
        SELECT seq, ts, ts_bin, exchange, symbol, side, amount,
               (sign * amount)::BIGINT AS order_size, best_price,
               sum(price * greatest(0, least(price * size, amount - (cum_notional - price * size))))
                   / amount AS fill_price,
               (fill_price / best_price - 1) * 10000 AS slippage
        FROM (SELECT *, unnest({amounts}) AS amount FROM {explode_levels(samples, depth)})
        GROUP BY seq, ts, ts_bin, exchange, symbol, side, sign, amount, best_price
        HAVING max(cum_notional) >= amount)"""


def curated(samples: str) -> str:
    """Pivot fill prices, slippage and round-trip costs into one wide row per book."""
    sizes = (1, 10, 100, 250)
    pivot_exprs = [
        f"max({measure}) FILTER (side = '{side}' AND amount = {size}000) AS {side}{infix}_{size}k"
        for side in ("bid", "ask")
        for measure, infix in (("fill_price", ""), ("slippage", "_slippage"))
        for size in sizes
    ]
    spread_exprs = [
        f"(ask_{size}k - bid_{size}k) / mid * 10000 AS spread_{size}k_bps"
        for size in sizes
    ]
    return f"""
        WITH samples AS {samples},
        wide AS (
            SELECT seq, {", ".join(pivot_exprs)}
            FROM {fills("samples", "[1000, 10000, 100000, 250000]")} GROUP BY seq)
        SELECT ts_bin, exchange, symbol, bid AS best_bid, ask AS best_ask, mid,
               wide.* EXCLUDE (seq), spread_bps, {", ".join(spread_exprs)}
        FROM {quotes("samples")} LEFT JOIN wide USING (seq)"""


def quoted_trades(trades: str, samples: str) -> str:
    """As-of join each trade to the prevailing quote for its symbol."""
    return f"""
        SELECT trade.*, quote.ts AS quote_ts, {QUOTE_COLUMNS}
        FROM {trades} AS trade ASOF LEFT JOIN {quotes(samples)} AS quote
        ON trade.symbol = quote.symbol AND trade.ts >= quote.ts"""


OHLC_COLUMNS = """first(price ORDER BY ts, seq) AS openp, max(price) AS highp, min(price) AS lowp,
    last(price ORDER BY ts, seq) AS closep"""
VWAP = "sum(price * size) / nullif(sum(size), 0) AS vwap"
VOLUME_COLUMNS = """sum(size) AS volume, sum(if(side = 'buy', size, 0)) AS volume_buys,
    sum(if(side = 'sell', size, 0)) AS volume_sells"""


def stored_candles(trades: str, seconds: int = 60) -> str:
    """Aggregate trades into candles with the schema of the stored candle table."""
    return f"""
        SELECT symbol, {floor_time("ts", seconds)} AS ts_bin, {OHLC_COLUMNS}, {VWAP}, {VOLUME_COLUMNS},
               min(ts) AS ts_first, max(ts) AS ts_last
        FROM {trades} GROUP BY 1, 2"""


MONTH_COLUMN = "strftime(make_timestamp(epoch_us(ts)), '%Y%m')::INTEGER AS ts_month"
