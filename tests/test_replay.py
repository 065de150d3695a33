"""Example-based tests for price-level (L2) and order-level (L3) book replay."""

import json
from decimal import Decimal

from tests.helpers import ts_at, make_df, collect_values
from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators import feeds, level_book, order_book


def make_log_df(spark, schema, payloads):
    rows = [
        {
            "seq": seq,
            "receipt_ts": ts_at(seq),
            "snapshot_of": None if "type" in payload else "A-B",
            "payload": json.dumps({"product_id": "A-B", **payload}),
        }
        for seq, payload in enumerate(payloads)
    ]
    return make_df(spark, schema, rows)


def decode_valid_depth_messages(spark, *payloads):
    return filter_valid_messages(
        feeds.decode_depth(make_log_df(spark, schemas.FEED_MESSAGES_SCHEMA, payloads))
    )


def order_messages(spark, *payloads):
    return filter_valid_messages(
        order_book.decode_orders(
            make_log_df(spark, schemas.ORDER_MESSAGES_SCHEMA, payloads)
        )
    )


def test_level_changes_apply_in_order_and_snapshot_resets_book(spark, any_slicing):
    changes = [["100.00", "3"], ["99", "0"], ["98", "0"], ["100", "-1"]]
    messages_df = decode_valid_depth_messages(
        spark,
        {"type": "l2update", "changes": [["buy", "1", "1"]]},
        {"type": "snapshot", "bids": [["99", "2"], ["100", "1"]], "asks": []},
        *[{"type": "l2update", "changes": [["buy", *change]]} for change in changes],
        {
            "type": "snapshot",
            "bids": [["97", "1"], ["96", "1"], ["96", "0"]],
            "asks": [],
        },
    )
    bids_json = collect_values(
        level_book.replay_books(messages_df).orderBy("seq"), "bid_json"
    )
    assert bids_json == [
        None,
        '{"100.0":1.0,"99.0":2.0}',
        '{"100.0":3.0,"99.0":2.0}',
    ] + [
        *['{"100.0":3.0}'] * 3,
        '{"97.0":1.0}',
    ]
    assert sorted(collect_values(level_book.effective_changes(messages_df), "seq")) == [
        2,
        3,
    ]
    assert collect_values(
        level_book.final_books(messages_df), "side", "level", "price"
    ) == [("bid", 1, 97)]


def test_sequence_gap_discards_messages_until_next_snapshot(spark):
    def make_snapshot(sequence):
        return {"sequence": sequence, "bids": [], "asks": []}

    def make_messages(*sequences):
        return [{"type": "activate", "sequence": sequence} for sequence in sequences]

    payloads = [
        *make_messages(9),
        make_snapshot(10),
        *make_messages(10, 11, 11, 13, 12),
        make_snapshot(3),
        *make_messages(4),
    ]
    checked_df = order_book.check_sequence(order_messages(spark, *payloads)).orderBy(
        "seq"
    )
    expected = "discarded snapshot stale accepted stale gap discarded snapshot accepted"
    assert collect_values(checked_df, "status") == expected.split()
    assert collect_values(order_book.gaps(checked_df), "expected", "received") == [
        (12, 13)
    ]


def test_order_size_uses_exact_decimals_and_filled_order_ignores_changes(spark):
    events = [
        ("open", "5"),
        ("match", "2"),
        ("change", "0.3"),
        ("match", "0.1"),
        ("match", "0.2"),
    ]
    events += [("change", "9"), ("done", "0"), ("open", "1")]
    order_ids = dict.fromkeys(("order_id", "maker_order_id", "taker_order_id"), "A")
    payloads = [
        {
            "type": event_type,
            "sequence": n,
            "trade_id": n,
            "side": "sell",
            "price": "7",
            **order_ids,
        }
        | dict.fromkeys(("size", "remaining_size", "new_size"), size)
        for n, (event_type, size) in enumerate(events, start=1)
    ]
    messages_df = order_messages(
        spark, {"sequence": 0, "bids": [], "asks": []}, *payloads
    )
    edits_df = order_book.edits(
        order_book.order_updates(order_book.check_sequence(messages_df))
    )
    assert collect_values(edits_df.orderBy("seq"), "size") == [5, 3, 0.3, 0.2, 0, 1]


def test_hot_order_does_not_reduce_precision_of_other_orders(spark, any_slicing):
    sizes = {"hot": "1000000", "quiet": "0.12345678", "dust": "0.00000040"}
    snapshot = {"sequence": 0, "asks": []}
    snapshot["bids"] = [
        [str(n), size, order_id]
        for n, (order_id, size) in enumerate(sizes.items(), start=1)
    ]
    match_defaults = {
        "type": "match",
        "side": "buy",
        "price": "1",
        "taker_order_id": "taker",
    }
    matches = [
        {
            **match_defaults,
            "sequence": n,
            "trade_id": n,
            "maker_order_id": maker_id,
            "size": size,
        }
        for n, (maker_id, size) in enumerate(
            [("dust", "0.00000010"), *[("hot", "1")] * 300], start=1
        )
    ]
    messages_df = order_messages(spark, snapshot, *matches)

    resting_orders_df = order_book.final_books(messages_df)
    expected = list(map(Decimal, ["999700", "0.12345678", "0.0000003"]))
    assert dict(resting_orders_df.dtypes)["size"] == "decimal(26,8)"
    assert collect_values(resting_orders_df.orderBy("price"), "size") == expected
    assert collect_values(
        order_book.aggregate_price_levels(resting_orders_df).orderBy("price"), "size"
    ) == list(map(float, expected))
    edits_df = order_book.edits(
        order_book.order_updates(order_book.check_sequence(messages_df))
    )
    assert collect_values(edits_df.where("order_id = 'dust'"), "size") == [0.0000003]
