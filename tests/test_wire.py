"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json

from pyspark.sql.functions import lit

from tests.helpers import (
    assert_same_rows,
    ts_at,
    make_df,
    get_physical_plan,
    collect_values,
)
from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators import feeds
from tickloom.sources import wire
from tickloom.sources.tables import read_table

HEADER = {"exchange": "X", "symbol": "A-B", "ts": 1000}
MALFORMED_SUFFIXES = [
    '],"x":[1',
    '],"complete":true} junk',
    "]}",
    ",{}]}",
    '],"items":[{}',
    ",",
    ',{"a":',
]


def topic(spark, payloads):
    return make_df(
        spark,
        schemas.TOPIC_SCHEMA,
        [(seq, 0, ts_at(0), text) for seq, text in enumerate(payloads)],
    )


def make_trade_json(**fields):
    return json.dumps({**HEADER, "price": 1, "size": 0.5, **fields})


def test_decode_trades_sets_rejection_reason(spark):
    valid = make_trade_json()
    cases = {
        f" {valid}\n": None,
        make_trade_json(
            price=0, side=None, receipt_ts="soon", trade_id=[], extra={"ts": "x"}
        ): None,
        None: "empty",
        "": "empty",
        **dict.fromkeys(
            [" ", "null", "7", valid[:-1], valid + "x", valid + valid], "not_json"
        ),
        **dict.fromkeys(
            [f"{valid},{valid}", f"[{valid}]", valid.replace('"', "'")], "not_json"
        ),
        make_trade_json(price=float("nan")): "not_json",
        **dict.fromkeys([valid + suffix for suffix in MALFORMED_SUFFIXES], "not_json"),
        valid.replace("0.5", "[[1,,2]]"): "not_json",
        make_trade_json(symbol="[A]-{B}", side={"x": 1}): None,
        make_trade_json(symbol={"a": 1}): "bad_field",
        make_trade_json(exchange=[1]): "bad_field",
        "{}": "bad_field",
        make_trade_json(price="n/a"): "bad_field",
        make_trade_json(size=None): "bad_field",
        make_trade_json(ts=1.5): "bad_field",
        make_trade_json(ts=2**63): "bad_field",
        valid.replace("0.5", "1e999"): "bad_field",
        json.dumps({"wrapped": json.loads(valid)}): "bad_field",
    }
    decoded = wire.decode_trades(topic(spark, cases))
    assert dict(zip(cases, collect_values(decoded, "reason"))) == cases
    assert collect_values(decoded, "payload") == [
        text if cases[text] else None for text in cases
    ]


def test_parses_quoted_and_unquoted_trade_ids_as_integers(spark):
    ids = {"43736593": 43736593, -7: -7, 2**63 - 1: 2**63 - 1}
    ids |= dict.fromkeys([2**63, "T3A-Q", "1.5", 1.5, " 7", "", None])
    decoded = filter_valid_messages(
        wire.decode_trades(topic(spark, [make_trade_json(trade_id=i) for i in ids]))
    )
    assert collect_values(decoded, "trade_id") == list(ids.values())


def test_decode_books_sorts_numerically_and_rejects_books_with_invalid_entries(spark):
    side = {"99.5": 1, "100.5": 0, "1e1": 2}
    invalid_entries = [
        {"1": "x"},
        {"1": None},
        {"NaN": 1},
        {"1d": 1},
        {"": 1},
        {"1.2.3": 1},
        {"1e999": 1},
    ]
    bids = [side, {}, *[side | entry for entry in invalid_entries], [], "none", None]
    payloads = [json.dumps({**HEADER, "bid": bid, "ask": side}) for bid in bids]
    books = filter_valid_messages(wire.decode_books(topic(spark, payloads)))
    assert collect_values(books, "bid.price") == [[100.5, 99.5, 10], []]
    assert collect_values(books, "ask.size") == [[2, 1, 0]] * 2


def test_trade_encode_decode_round_trip(spark, odd_tables):
    trades = read_table(spark, odd_tables, "trades").withColumn(
        "receipt_ts", lit(ts_at(1))
    )
    decoded = filter_valid_messages(wire.decode_trades(wire.encode_trades(trades)))
    assert_same_rows(decoded.select(trades.columns), trades)


def test_filters_do_not_duplicate_json_parsing(spark, tiny_tables):
    trades = filter_valid_messages(
        wire.decode_trades(read_table(spark, tiny_tables, "trade_topic"))
    )
    assert (
        get_physical_plan(trades.where("side = 'buy' AND price > size")).count(
            "from_json"
        )
        == 1
    )


def test_reports_unknown_message_types(spark, caplog):
    payloads = [
        '{"type": "Ticker"}',
        '{"type": "Ticker"}',
        '{"inner": {"type": "match"}}',
    ]
    routed = feeds.route(topic(spark, payloads))
    assert collect_values(routed, "route") == ["unknown", "unknown", "ignored"]
    feeds.report(routed.where("route = 'unknown'"), "msg_type", "unknown types")
    assert "{'Ticker': 2}" in caplog.text


def test_reports_all_malformed_product_ids(spark, caplog, tmp_path):
    ids = [f"bad{n}" for n in range(50)]
    products = make_df(spark, schemas.PRODUCTS_SCHEMA, enumerate([*ids, "A-B", "bad7"]))
    feeds.report(
        feeds.malformed_products(products), "id", "malformed", f"{tmp_path}/report"
    )
    assert set(collect_values(spark.read.parquet(f"{tmp_path}/report"), "id")) == set(
        ids
    )
    assert "51 rows with 50 values" in caplog.text


def test_objects_and_arrays_are_not_coerced_to_strings(spark):
    sides = [{"x": 1}, ["buy"], '{"x":1}']
    trades = wire.decode_trades(
        topic(spark, [make_trade_json(side=side) for side in sides])
    )
    assert collect_values(filter_valid_messages(trades), "side") == [
        None,
        None,
        '{"x":1}',
    ]

    ticker = '{"type": "ticker", "product_id": {"id": "A-B"}}'
    routed = feeds.route(
        topic(
            spark,
            [
                ticker,
                '{"type": []}',
                *(ticker + suffix for suffix in MALFORMED_SUFFIXES),
            ],
        )
    )
    assert collect_values(routed, "route") == [
        "ticker",
        "ignored",
        *["unparsable"] * len(MALFORMED_SUFFIXES),
    ]
    assert set(collect_values(routed, "product_id")) == {None}

    updates = [
        (
            seq,
            ts_at(0),
            json.dumps(
                {"type": "l2update", "product_id": "A-B", "changes": [[side, "1", "1"]]}
            ),
        )
        for seq, side in enumerate(sides)
    ]
    decoded = feeds.decode_depth(make_df(spark, schemas.FEED_MESSAGES_SCHEMA, updates))
    assert collect_values(decoded, "reason") == ["bad_field", "bad_field", None]


def test_message_type_matching_handles_json_escapes(spark):
    other_fields = '"product_id": "A-B", "best_bid": "1", "best_ask": "2"'
    types = ['"ticker"', r'"\u0074icker"', '"error", "message": "ticker"']
    rows = [
        (seq, ts_at(0), f'{{"type": {text}, {other_fields}}}')
        for seq, text in enumerate(types)
    ]
    tickers = feeds.valid_ticker_messages(
        make_df(spark, schemas.FEED_MESSAGES_SCHEMA, rows)
    )
    assert collect_values(tickers, "seq") == [0, 1]
