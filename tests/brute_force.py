"""Sequential reference implementations used to validate the distributed order book replays."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from tests.helpers import run_duckdb, get_reference_sql
from tickloom.plans import feeds, ingestion, research
from tickloom.sources.tables import get_table_path

_PARSE_ERRORS = (TypeError, ValueError, KeyError, ArithmeticError, AttributeError)


def load(data_dir: str, table_name: str) -> list[dict]:
    table = pq.read_table(get_table_path(data_dir, table_name))
    return table.sort_by(table.column_names[0]).to_pylist()


def _require_type(expected_type: type, value):
    if type(value) is not expected_type:
        raise TypeError(value)
    return value


def _require_str(value) -> str:
    return _require_type(str, value)


def _require_int(value) -> int:
    return _require_type(int, value)


def _parse_or_none(parser, value):
    try:
        return parser(value)
    except _PARSE_ERRORS:
        return None


def _parse_event_time(payload: dict, row: dict) -> datetime:
    event_ts = _parse_or_none(datetime.fromisoformat, payload.get("time"))
    return event_ts if event_ts and event_ts.timestamp() else row["receipt_ts"]


def replay_published_books(
    log: list[dict], listed_symbols: set[str], depth: int = 2000
) -> Iterator[dict]:
    books = {}
    for row in log:
        try:
            payload = json.loads(row["payload"])
            symbol, is_snapshot = (
                _require_str(payload["product_id"]),
                payload["type"] == "snapshot",
            )
            if is_snapshot:
                raw_changes = [["buy", *e] for e in payload["bids"]] + [
                    ["sell", *e] for e in payload["asks"]
                ]
            elif payload["type"] == "l2update":
                raw_changes = payload["changes"]
            else:
                continue
            changes = [
                (_require_str(side), Decimal(price), Decimal(size))
                for side, price, size in raw_changes
            ]
        except _PARSE_ERRORS:
            continue
        if is_snapshot and symbol in listed_symbols:
            books[symbol] = {"bid": {}, "ask": {}}
        if symbol not in books:
            continue
        for side, price, size in changes:
            if size >= 0 or is_snapshot:
                books[symbol]["bid" if side == "buy" else "ask"][price] = size
        sides = {
            side: [
                {"price": float(price), "size": float(size)}
                for price, size in sorted(size_by_price.items(), reverse=side == "bid")
                if size > 0
            ][:depth]
            for side, size_by_price in books[symbol].items()
        }
        ts = row["receipt_ts"] if is_snapshot else _parse_event_time(payload, row)
        header = {"seq": row["seq"], "exchange": "NORTHPIER", "symbol": symbol}
        yield {**header, "ts": ts, "receipt_ts": row["receipt_ts"], **sides}


def book_samples(books: Iterator[dict]) -> list[dict]:
    samples = {}
    for book in sorted(books, key=lambda book: (book["ts"], book["seq"])):
        ts_bin = book["ts"].replace(microsecond=0)
        sample = {
            name: book[name] for name in ("exchange", "symbol", "ts", "bid", "ask")
        }
        samples[book["symbol"], ts_bin] = {**sample, "ts_bin": ts_bin}
    return list(samples.values())


_ORDER_FIELDS = {
    "received": {"order_id": _require_str, "order_type": _require_str},
    "open": {
        "order_id": _require_str,
        "side": _require_str,
        "price": Decimal,
        "remaining_size": Decimal,
    },
    "match": {
        "trade_id": _require_int,
        "maker_order_id": _require_str,
        "taker_order_id": _require_str,
        "side": _require_str,
        "price": Decimal,
        "size": Decimal,
    },
    "change": {"order_id": _require_str, "new_size": Decimal},
    "done": {"order_id": _require_str},
}


def _parse_valid_orders(log: list[dict]) -> Iterator[dict]:
    for row in log:
        try:
            payload = json.loads(row["payload"])
            parsed = {
                **row,
                "sequence": _require_int(payload["sequence"]),
                "ts": _parse_event_time(payload, row),
            }
            if row["snapshot_of"] is None:
                parsed |= {
                    "symbol": _require_str(payload["product_id"]),
                    "type": payload.get("type"),
                }
                parsed |= {"price": _parse_or_none(Decimal, payload.get("price"))}
                parsed |= {"reason": payload.get("reason")}
                for name, parser in _ORDER_FIELDS.get(parsed["type"], {}).items():
                    parsed[name] = parser(payload[name])
            else:
                parsed |= {"symbol": row["snapshot_of"], "type": None}
                parsed["orders"] = {
                    _require_str(order_id): {
                        "side": side,
                        "price": float(price),
                        "size": Decimal(size),
                    }
                    for side in ("bid", "ask")
                    for price, size, order_id in payload[f"{side}s"]
                }
        except _PARSE_ERRORS:
            continue
        yield parsed


class OrderReplay:
    """Replay a level 3 (per-order) message log and record the expected output of each job."""

    def __init__(self, log: list[dict]) -> None:
        self.statuses = []
        self.edits = []
        self.trades = []
        self.outages = []
        self._last = {}
        self._orders = {}
        self._types = {}
        self._open_outages = {}
        for message in _parse_valid_orders(log):
            if self._check(message) == "accepted":
                self._note_type(message)
                self._edit(message)

    def resting(self) -> list[dict]:
        return [
            {**order, "size": float(order["size"])}
            | {"symbol": symbol, "order_id": order_id, "in_sync": symbol in self._last}
            for symbol, orders in self._orders.items()
            for order_id, order in orders.items()
        ]

    def levels(self) -> list[dict]:
        levels = []
        for symbol, orders in self._orders.items():
            for side in ("bid", "ask"):
                sizes_by_price = {}
                for order in orders.values():
                    if order["side"] == side and order["size"] > 0:
                        sizes_by_price.setdefault(order["price"], []).append(
                            order["size"]
                        )
                header = {
                    "symbol": symbol,
                    "side": side,
                    "in_sync": symbol in self._last,
                }
                for level, price in enumerate(
                    sorted(sizes_by_price, reverse=side == "bid"), start=1
                ):
                    totals = {
                        "size": float(sum(sizes_by_price[price])),
                        "num_orders": len(sizes_by_price[price]),
                    }
                    levels.append({**header, "level": level, "price": price, **totals})
        return levels

    def _note_outage(self, message: dict, status: str, expected: int | None) -> None:
        symbol = message["symbol"]
        receipt_ts = message["receipt_ts"]
        if status == "gap":
            outage = {
                "seq": message["seq"],
                "symbol": symbol,
                "gap_ts": receipt_ts,
                "num_discarded": 0,
            }
            outage |= {"expected": expected, "received": message["sequence"]}
            outage |= {"resumed_ts": None, "outage_us": None}
            self.outages.append(outage)
            self._open_outages[symbol] = outage
        elif status == "discarded" and symbol in self._open_outages:
            self._open_outages[symbol]["num_discarded"] += 1
        elif status == "snapshot" and (outage := self._open_outages.pop(symbol, None)):
            outage["resumed_ts"] = receipt_ts
            outage["outage_us"] = (receipt_ts - outage["gap_ts"]) // datetime.resolution

    def _check(self, message: dict) -> str:
        symbol = message["symbol"]
        sequence = message["sequence"]
        expected = None
        if "orders" in message:
            status = "snapshot"
            self._orders[symbol], self._types[symbol] = message["orders"], {}
        elif symbol not in self._last:
            status = "discarded"
        else:
            expected = self._last[symbol] + 1
            mismatch_status = "stale" if sequence < expected else "gap"
            status = "accepted" if sequence == expected else mismatch_status
        if status in ("snapshot", "accepted"):
            self._last[symbol] = sequence
        elif status == "gap":
            del self._last[symbol]
        header = {name: message[name] for name in ("seq", "symbol", "sequence")}
        self.statuses.append({**header, "expected": expected, "status": status})
        self._note_outage(message, status, expected)
        return status

    def _note_type(self, message: dict) -> None:
        order_types = self._types[message["symbol"]]
        if message["type"] in ("received", "done"):
            order_types[message["order_id"]] = message.get("order_type")
        elif message["type"] == "match":
            trade = {
                name: message[name] for name in ("seq", "symbol", "ts", "trade_id")
            }
            trade |= {name: float(message[name]) for name in ("price", "size")}
            trade["side"] = "sell" if message["side"] == "buy" else "buy"
            self.trades.append(
                {**trade, "order_type": order_types.get(message["taker_order_id"])}
            )

    def _edit(self, message: dict) -> None:
        orders = self._orders[message["symbol"]]
        message_type = message["type"]
        order_id = message.get("maker_order_id", message.get("order_id"))
        if message_type == "open":
            side = "ask" if message["side"] == "sell" else "bid"
            orders[order_id] = {"side": side, "price": float(message["price"])}
            size, removed = message["remaining_size"], False
        elif (
            order_id not in orders
            or message["price"] is None
            or message_type == "received"
        ):
            return
        elif message_type == "match":
            size = max(orders[order_id]["size"] - message["size"], 0)
            removed = size == 0
        else:
            size = message.get("new_size", 0)
            removed = message_type == "done"
        orders[order_id]["size"] = size
        header = {name: message[name] for name in ("seq", "symbol", "sequence", "ts")}
        self.edits.append(
            {**header, "order_id": order_id, **orders[order_id], "size": float(size)}
        )
        if removed:
            del orders[order_id]


def replay_order_lifecycles(log: list[dict]) -> list[dict]:
    deduplicated, events_by_order = {}, {}
    for message in _parse_valid_orders(log):
        if "orders" not in message:
            deduplicated.setdefault((message["symbol"], message["sequence"]), message)
    for message in deduplicated.values():
        roles = {
            "order_id": message["type"],
            "maker_order_id": "maker",
            "taker_order_id": "taker",
        }
        for field in roles.keys() & message.keys():
            events = events_by_order.setdefault((message["symbol"], message[field]), {})
            events.setdefault(roles[field], []).append(message)
    lifecycles = []
    for (symbol, order_id), events in events_by_order.items():
        if "received" in events:
            received = events["received"][0]
            done = events.get("done", [None])[0]
            lifetime_us = (
                done
                and (done["receipt_ts"] - received["receipt_ts"]) // datetime.resolution
            )
            lifecycle = {
                "symbol": symbol,
                "order_id": order_id,
                "rested": "open" in events,
            }
            lifecycle |= {
                "order_type": received["order_type"],
                "received_ts": received["receipt_ts"],
            }
            for role in ("maker", "taker"):
                lifecycle[f"{role}_size"] = float(
                    sum(match["size"] for match in events.get(role, []))
                )
            lifecycles.append(
                {
                    **lifecycle,
                    "done_reason": done and done["reason"],
                    "lifetime_us": lifetime_us,
                }
            )
    return lifecycles


def run_momentum_backtest(trades: list[dict], books: list[dict]) -> Iterator[dict]:
    def sort_by_time(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: (row["ts"], row["seq"]))

    closes = defaultdict(dict)
    for row in sort_by_time(trades):
        if row["price"] > 0:
            start = row["ts"].replace(
                minute=row["ts"].minute // 5 * 5, second=0, microsecond=0
            )
            closes[row["symbol"]][start] = row["price"]
    for symbol, symbol_closes in closes.items():
        symbol_books = sort_by_time(
            [book for book in books if book["symbol"] == symbol]
        )
        position = 0.0
        cash = 100_000.0
        prices = list(symbol_closes.values())
        for n, (start, close) in enumerate(symbol_closes.items()):
            lagged_close = prices[n - 12] if n >= 12 else close
            target = ((close > lagged_close) - (close < lagged_close)) * 10_000 / close
            sign, side = (1, "ask") if target > position else (-1, "bid")
            snapshots = [
                book[side]
                for book in symbol_books
                if (book["ts"] - start).total_seconds() < 300
            ]
            levels = [
                (e["price"] or 0, e["size"] or 0)
                for e in (snapshots and snapshots[-1]) or []
            ]
            for price, size in sorted(levels, reverse=side == "bid"):
                if price > 0 and size > 0:
                    unfilled_size = abs(target - position)
                    cash -= sign * min(size, unfilled_size) * price
                    position = (
                        target if unfilled_size <= size else position + sign * size
                    )
            state = {
                "position": position,
                "cash": cash,
                "equity": cash + position * close,
            }
            yield {
                "symbol": symbol,
                "candle_st": start,
                "closep": close,
                "target": target,
                **state,
            }


def _load_and_replay_books(data_dir: str) -> Iterator[dict]:
    listed_symbols = {product["id"] for product in load(data_dir, "products")}
    return replay_published_books(load(data_dir, "feed_messages"), listed_symbols)


def _orders(data_dir: str) -> OrderReplay:
    return OrderReplay(load(data_dir, "order_messages"))


REPLAYS = {
    research.backtest_rule: lambda data_dir: list(
        run_momentum_backtest(load(data_dir, "trades"), load(data_dir, "books"))
    ),
    ingestion.publish_book_feed: lambda data_dir: list(
        _load_and_replay_books(data_dir)
    ),
    ingestion.feed_to_book_samples: lambda data_dir: book_samples(
        _load_and_replay_books(data_dir)
    ),
    ingestion.publish_order_feed: lambda data_dir: _orders(data_dir).edits,
    feeds.check_sequence: lambda data_dir: _orders(data_dir).statuses,
    feeds.sequence_gaps: lambda data_dir: _orders(data_dir).outages,
    feeds.rebuild_l3: lambda data_dir: _orders(data_dir).resting(),
    feeds.order_book_levels: lambda data_dir: _orders(data_dir).levels(),
    feeds.enrich_order_type: lambda data_dir: _orders(data_dir).trades,
    feeds.order_lifecycles: lambda data_dir: replay_order_lifecycles(
        load(data_dir, "order_messages")
    ),
}


def compute_expected_rows(query: Callable, data_dir: str) -> list[dict]:
    """Return a built-in query's expected rows from its replay, falling back to its reference SQL."""
    if query in REPLAYS:
        return REPLAYS[query](data_dir)
    return run_duckdb(data_dir, get_reference_sql(query)).to_pylist()
