"""Timestamp and duration helpers. All use UTC, regardless of the session time zone."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    month,
    nullif,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tickloom.functions.columns import ColumnLike, as_column

Duration = str | timedelta
Instant = str | datetime

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECONDS_PER_DAY = 86_400

_FIXED_UNITS = ("microsecond", "millisecond", "second", "minute", "hour", "day", "week")
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_FIRST_MONDAY = timedelta(days=4)
_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?"


def _parse_count_and_unit(text: str) -> tuple[int, str]:
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not match or match[2] not in (*_FIXED_UNITS, *_MONTHS_PER_UNIT):
        raise ValueError(f"{text!r} is not a span of time such as '5 minutes'")
    return int(match[1]), match[2]


def to_timedelta(value: Duration) -> timedelta:
    """Parse a fixed-length duration such as ``'5 minutes'``; return a timedelta unchanged."""
    if isinstance(value, timedelta):
        return value
    count, unit = _parse_count_and_unit(value)
    if unit in _MONTHS_PER_UNIT:
        raise ValueError(f"{value!r} has no fixed length")
    return timedelta(**{f"{unit}s": count})


def micros(value: Duration) -> int:
    """Convert a duration to microseconds."""
    return to_timedelta(value) // MICROSECOND


def instant(value: Instant | None = None) -> datetime:
    """Convert a datetime or ISO-8601 string to UTC. Naive values are UTC; ``None`` means now."""
    if value is None:
        return datetime.now(UTC)
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_time(ts: ColumnLike, width: Duration) -> Column:
    """Truncate ``ts`` to the start of its time bin.

    Bins are aligned to the epoch, except that weeks start on Monday and that months, quarters and
    years follow the calendar.
    """
    count, unit = (
        _parse_count_and_unit(width) if isinstance(width, str) else (micros(width), "")
    )
    if count <= 0:
        raise ValueError("a bin must have a positive width")
    if unit in _MONTHS_PER_UNIT:
        return _floor_months(ts, count * _MONTHS_PER_UNIT[unit])
    epoch_micros = unix_micros(ts)
    micros_since_origin = (
        epoch_micros - micros(_FIRST_MONDAY) if unit == "week" else epoch_micros
    )
    return timestamp_micros(epoch_micros - pmod(micros_since_origin, micros(width)))


def _floor_months(ts: ColumnLike, months: int) -> Column:
    day = utc_date(ts)
    month_offset = pmod(year(day) * 12 + month(day) - 1, months)
    first_day = add_months(trunc(day, "month"), -month_offset)
    return timestamp_seconds(unix_date(first_day).cast("bigint") * SECONDS_PER_DAY)


def bin_number(ts: ColumnLike, width: Duration) -> Column:
    """Return the index of the fixed-width bin containing ``ts``, counted from the epoch."""
    epoch_micros = unix_micros(ts)
    width_micros = micros(width)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), lit(width_micros)
    )


def utc_date(ts: ColumnLike) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(bin_number(ts, "1 day").cast("int"))


def month_key(ts: ColumnLike) -> Column:
    """Return ``year * 100 + month``, the partition key of the history tables."""
    day = utc_date(ts)
    return year(day) * 100 + month(day)


def second_of_day(ts: ColumnLike) -> Column:
    """Return the seconds since midnight, from 0 to 86,399."""
    return pmod(unix_seconds(ts), SECONDS_PER_DAY).cast("int")


def expiry_time(ts: ColumnLike, ttl: Duration) -> Column:
    """Return a row's expiry time: ``ts`` plus ``ttl``, truncated to whole seconds."""
    return floor_time(timestamp_micros(unix_micros(ts) + micros(ttl)), "1 second")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def to_epoch_nanos(ts: ColumnLike) -> Column:
    """Convert a timestamp to epoch nanoseconds (the wire format); null on 64-bit overflow."""
    return try_multiply(unix_micros(ts), lit(1000))


def from_epoch_nanos(nanos: ColumnLike) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding half up to microseconds.

    Producers derive the nanoseconds from floating-point seconds, so the last three digits are
    noise, and truncating them would often give a timestamp one microsecond early.
    """
    nanos = as_column(nanos)
    remainder = nanos % 1000
    carry = when(remainder >= 500, 1).when(remainder < -500, -1).otherwise(0)
    return timestamp_micros(call_function("div", nanos, lit(1000)) + carry)


def from_iso_time(text: ColumnLike) -> Column:
    """Parse an ISO-8601 string as a timestamp; return null for any other format."""
    text = as_column(text)
    text_with_zone = when(
        text.rlike(_ISO_TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(_ISO_TIME_PATTERN + r"\z"), concat(text, lit("Z")))
    return text_with_zone.try_cast("timestamp")


def event_time(text: ColumnLike, receipt_ts: ColumnLike) -> Column:
    """Parse the event time, falling back to ``receipt_ts`` if missing, invalid or epoch zero."""
    return coalesce(nullif(from_iso_time(text), timestamp_micros(lit(0))), receipt_ts)
