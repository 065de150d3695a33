"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources.tables import TABLE_SCHEMAS, get_table_path

START = datetime(2024, 2, 29, 12, tzinfo=UTC)
# The tests run thousands of tiny queries, for which the JVM's optimising JIT only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn400m"
)

_STDOUT_LOCK = Lock()


def ts_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_nanos(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1) * 1000


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def trade(
    seq: int, seconds: float, price: float = 100.0, size: float = 1.0, **fields
) -> dict:
    defaults = {
        "symbol": "BTC-USD",
        "exchange": "NORTHPIER",
        "side": "buy",
        "trade_id": seq,
    }
    return {
        "seq": seq,
        "ts": ts_at(seconds),
        "price": price,
        "size": size,
        **defaults,
        **fields,
    }


def book(seq: int, seconds: float, bid=((99, 1),), ask=((101, 1),), **fields) -> dict:
    sides = {
        side: (
            None
            if levels is None
            else [{"price": price, "size": size} for price, size in levels]
        )
        for side, levels in (("bid", bid), ("ask", ask))
    }
    defaults = {"symbol": "BTC-USD", "exchange": "NORTHPIER"}
    return {"seq": seq, "ts": ts_at(seconds), **sides, **defaults, **fields}


def make_trades_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.TRADES_SCHEMA, rows)


def make_books_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.BOOKS_SCHEMA, rows)


def message(row: dict, broker_seconds: float | None = None) -> dict:
    """Serialize a trade or book row as a topic message with a JSON payload."""
    fields = {**row, "ts": to_nanos(row["ts"])}
    for side in fields.keys() & {"bid", "ask"}:
        fields[side] = {str(level["price"]): level["size"] for level in row[side] or []}
    broker_ts = row["ts"] if broker_seconds is None else ts_at(broker_seconds)
    envelope = {"seq": fields.pop("seq"), "topic_partition": 0, "broker_ts": broker_ts}
    return {**envelope, "payload": json.dumps(fields)}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in row order, as tuples or, for a single column, as scalars."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert equal rows in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_row_order
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert _is_close(found, wanted), f"\nfound  {found}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _row_order(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v for v in values if _is_exact(v)
    ]
    return repr(exact_values), [
        float(f"{v:.7g}") for v in values if isinstance(v, float)
    ]


def _is_exact(value) -> bool:
    return not isinstance(value, float | list | None)


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[k], wanted[k]) for k in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-8)
    return False


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def get_reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return the SQL constant named after a built-in query, or None if there is none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), get_table_path(folder, name)
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test that uses the calling fixture.

    Return the futures keyed by name. Checks run concurrently because small queries spend most
    of their time in single-threaded query planning.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [
        test.callspec.params["name"] for test in tests if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}
