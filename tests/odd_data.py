"""Small test tables dense in edge cases: ties, duplicates, late rows, zeros, nulls and gaps.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
from random import Random

from tests.helpers import ts_at, book, message, trade

SYMBOLS = ["BTC-USD"] * 4 + ["ETH-USD", "ETH-USD", "btc-usd", "KRØNA-EUR"]
EXCHANGES = ["NORTHPIER", "NORTHPIER", "TIDEGATE"]
SIDES = ["buy", "buy", "sell", "sell", "sell", "BUY", None]
SECONDS_PER_DAY = 86_400
EDGE_CASE_SYMBOLS = [
    "",
    " ",
    "007",
    "a/b=c",
    'q"\\,{x}',
    "\U0001f600-USD",
    "\uffee-USD",
    "BTC-USD",
]


def _maybe_corrupt_payload(random: Random, row: dict) -> dict:
    if random.random() > 0.06:
        return row
    payload = row["payload"]
    corrupt_payloads = [
        None,
        "",
        "{}",
        "null",
        "line closed",
        payload[:-3],
        payload + "x",
        f"[{payload}]",
    ]
    return {**row, "payload": random.choice(corrupt_payloads)}


def _jitter_time(random: Random, base_seconds: float) -> float:
    return int(base_seconds) + random.choice([0, 0, 0.25, 0.5, 0.5, -3, -70, -4000])


def _generate_trades(
    random: Random, offsets: range, start: float, step: float
) -> list[dict]:
    return [
        trade(
            seq,
            _jitter_time(random, start + index * step),
            price=random.choice([0.0, *[round(random.uniform(90, 110), 2)] * 12]),
            size=random.choice([0.0, 0.1, 0.25, 3.0, 1000.0, 10_000.0]),
            symbol=random.choice(SYMBOLS),
            exchange=random.choice(EXCHANGES),
            side=random.choice(SIDES),
            trade_id=random.choice([None, seq, seq, random.randrange(9)]),
        )
        for index, seq in enumerate(offsets)
    ]


def _generate_books(
    random: Random, offsets: range, start: float, step: float
) -> list[dict]:
    def random_levels(min_tick: int) -> list[tuple[float, float]] | None:
        ticks = random.sample(
            range(min_tick, min_tick + 300), random.choice([0, 1, 3, 8, 8, 230])
        )
        levels = [
            (tick / 50, random.choice([0.0, 0.1, 0.7, 5.0, 900.0])) for tick in ticks
        ]
        return random.choice([None, *[levels] * 15])

    return [
        book(
            seq,
            _jitter_time(random, start + index * step)
            + random.choice([0, 0, 0, SECONDS_PER_DAY]) * (start >= 0),
            random_levels(4710),
            random_levels(4990),
            symbol=random.choice(SYMBOLS),
            exchange=random.choice(EXCHANGES),
        )
        for index, seq in enumerate(offsets)
    ]


def _random_time_field(random: Random, base_seconds: float) -> dict:
    event_time = (
        ts_at(_jitter_time(random, base_seconds)).isoformat().replace("+00:00", "Z")
    )
    return random.choice(
        [{}, {"time": "1970-01-01T00:00:00Z"}, {"time": "n/a"}, {"time": event_time}]
    )


def _price(random: Random) -> str:
    return f"{random.randrange(96, 105)}{random.choice(['', '.0', '.00', '.5'])}"


def generate_feed_log(random: Random, num_rows: int) -> list[dict]:
    def random_levels(count: int) -> list[list[str]]:
        return [
            [_price(random), random.choice(["0", "-1", "1", "2.5"])]
            for _ in range(count)
        ]

    def random_body(seq: int) -> dict:
        changes = [
            [random.choice(["buy", "sell", "ask"]), *level]
            for level in random_levels(random.randrange(5))
        ]
        match_fields = {
            "trade_id": seq,
            "side": random.choice(SIDES),
            "size": random.choice(["0", "2"]),
        }
        candidates = [
            {
                "type": "snapshot",
                "bids": random_levels(random.randrange(9)),
                "asks": random_levels(6),
            },
            {"type": "l2update", "changes": changes},
            {"type": "l2update", "changes": [*changes, ["buy", "n/a", "1"]]},
            {"type": "ticker", "best_bid": _price(random), "best_ask": _price(random)},
            {
                "type": random.choice(["match", "last_match"]),
                "price": _price(random),
                **match_fields,
            },
            {"type": random.choice(["heartbeat", "Ticker", "activate", "open", None])},
        ]
        product = {"product_id": random.choice(SYMBOLS)}
        return (
            random.choices(candidates, [4, 60, 2, 15, 15, 4])[0]
            | product
            | _random_time_field(random, seq)
        )

    rows = [
        {
            "seq": 3 * seq,
            "receipt_ts": ts_at(seq / 4),
            "payload": json.dumps(random_body(seq)),
        }
        for seq in range(num_rows)
    ]
    return [_maybe_corrupt_payload(random, row) for row in rows]


def generate_order_log(random: Random, num_rows: int) -> list[dict]:
    def random_order_id() -> str:
        return random.choice("aaaaabcd")

    def random_size() -> str:
        return random.choice(["0", "0.1", "0.1", "0.2", "0.3", "2"])

    rows = []
    sequence_by_symbol = dict.fromkeys(SYMBOLS, 10)
    for seq in range(num_rows):
        symbol = random.choice(SYMBOLS)
        row = {"seq": 3 * seq, "receipt_ts": ts_at(seq), "snapshot_of": None}
        if random.random() < 0.07:
            sequence_by_symbol[symbol] += random.choice([-5, 0, 3])
            row["snapshot_of"] = symbol
            body = {
                side: [
                    [_price(random), random_size(), random_order_id()]
                    for _ in range(random.randrange(4))
                ]
                for side in ("bids", "asks")
            }
        else:
            sequence_by_symbol[symbol] += random.choices([1, 0, -1, 2], [90, 5, 3, 2])[
                0
            ]
            body = {
                "type": random.choice(
                    ["received", "open", "match", "match", "change", "done"]
                ),
                "product_id": symbol,
                "side": random.choice(["buy", "sell"]),
                "order_type": random.choice(["limit", "market"]),
                "reason": random.choice(["filled", "canceled", None]),
                **{
                    name: random_order_id()
                    for name in ("order_id", "maker_order_id", "taker_order_id")
                },
                **{
                    name: random_size()
                    for name in ("size", "remaining_size", "new_size")
                },
                **_random_time_field(random, seq),
            }
            has_price = body["type"] in ("open", "match") or random.random() < 0.7
            body |= {"trade_id": seq, "price": _price(random) if has_price else None}
        row["payload"] = json.dumps({**body, "sequence": sequence_by_symbol[symbol]})
        rows.append(
            _maybe_corrupt_payload(random, row) if random.random() < 0.3 else row
        )
    return rows


def _generate_nested_books(random: Random) -> list[dict]:
    def random_levels() -> list[dict]:
        quantities = random.choices([0, 1.5], k=random.randrange(4))
        return [{"price": random.randrange(5), "qty": qty} for qty in quantities]

    def random_payload() -> str:
        return json.dumps(
            {
                "symbol": random.choice(SYMBOLS),
                "bids": random_levels(),
                "asks": random_levels(),
            }
        )

    rows = [
        {"seq": seq, "ts": ts_at(random.randrange(4)), "payload": random_payload()}
        for seq in range(30)
    ]
    return [_maybe_corrupt_payload(random, row) for row in rows]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Return the rows of every input table in random order, keyed by table name."""
    random = Random(seed)
    trades = _generate_trades(random, range(0, 1200, 2), start=-4200, step=7)
    books = _generate_books(random, range(200), start=-200, step=1)
    live_trades = trades[-20::2] + _generate_trades(
        random, range(1197, 1600), start=0, step=0.2
    )
    trade_messages = [
        message(row, n // 9 - random.choice([0, 0, 2]))
        for n, row in enumerate(live_trades)
    ]
    product_ids = [
        "BTC-USD",
        "ETH-USD",
        "BTC-USD",
        "KRØNA-EUR",
        None,
        "-USD",
        "A-B-C",
        " X-Y",
    ]
    increments = ["0.01", "n/a", None, "0.00100000", "1", "1", "1", ""]
    tables = {
        "trades": trades + random.choices(trades, k=40),
        "books": books + random.choices(books, k=20),
        "trade_topic": [_maybe_corrupt_payload(random, row) for row in trade_messages],
        "book_topic": [
            _maybe_corrupt_payload(random, message(row))
            for row in _generate_books(random, range(150), 0, 0.3)
        ],
        "feed_messages": generate_feed_log(random, 500),
        "order_messages": generate_order_log(random, 500),
        "nested_books": _generate_nested_books(random),
        "products": list(zip(range(len(product_ids)), product_ids, increments)),
    }
    return {name: random.sample(rows, len(rows)) for name, rows in tables.items()}


def generate_extreme_rows(seed: int) -> dict[str, list]:
    """Return the edge-case rows plus rows with boundary values allowed by the schemas.

    The extra rows have offsets near both limits of their type, timestamps years apart, negative
    numbers and unusual symbols. The tables are also skewed: many rows are duplicates of a single
    row or share one timestamp.
    """
    random = Random(seed)
    tables = generate_edge_case_rows(seed)

    def extreme_offsets(start: int) -> list[int]:
        return [sign * (2**62 + start + n) for n in range(40) for sign in (1, -1)]

    def random_time() -> int:
        return random.choice(
            [
                0,
                -20,
                -3600,
                -3599,
                SECONDS_PER_DAY // 2,
                400 * SECONDS_PER_DAY,
                -900 * SECONDS_PER_DAY,
            ]
        )

    def random_market() -> dict:
        return {
            "symbol": random.choice(EDGE_CASE_SYMBOLS),
            "exchange": random.choice(["", "Ñ"]),
        }

    def make_extreme_trade(seq: int) -> dict:
        price = random.choice([-5.0, 1e-8, 3.0, 1e9])
        size = random.choice([-2.0, 0.0, 0.5, 2.0])
        side = random.choice(["", *SIDES])
        trade_id = random.choice([None, -1, 2**63 - 1])
        return trade(
            seq,
            random_time(),
            price,
            size,
            side=side,
            trade_id=trade_id,
            **random_market(),
        )

    def make_extreme_book(seq: int, *extra_values: None) -> dict:
        def random_levels() -> list[tuple]:
            prices = random.sample(
                [-3.0, 0.0, 1e-8, 50.0, 100.0, 1e6, *extra_values], random.randrange(6)
            )
            return [
                (price, random.choice([-1.0, 0.0, 2.0, 5000.0, *extra_values]))
                for price in prices
            ]

        return book(
            seq, random_time(), random_levels(), random_levels(), **random_market()
        )

    tables["trades"] += map(make_extreme_trade, extreme_offsets(0))
    tables["trades"] += [trade(5000, -50, side="sell")] * 400
    tables["trades"] += [
        trade(6000 + n, -7, 100.0 + n % 5, side="sell") for n in range(400)
    ]
    tables["books"] += [make_extreme_book(seq, None) for seq in extreme_offsets(0)] + [
        book(5000, -50)
    ] * 150
    tables["trade_topic"] += [
        message(make_extreme_trade(seq), seq % 99) for seq in extreme_offsets(20)
    ]
    tables["trade_topic"] += [
        message(trade(7000 + n, 3, trade_id=1)) for n in range(300)
    ]
    tables["book_topic"] += [
        message(make_extreme_book(seq), 0) for seq in extreme_offsets(0)
    ]
    for name in ("feed_messages", "order_messages"):
        repeated_row = next(
            row for row in tables[name] if '"BTC-USD"' in (row["payload"] or "")
        )
        tables[name] = [{**row, "seq": row["seq"] - 700} for row in tables[name]]
        tables[name] += [{**repeated_row, "seq": 2**63 - 1 - n} for n in range(250)]
    return tables
