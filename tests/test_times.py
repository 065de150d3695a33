from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import ts_at, make_df, collect_values
from tickloom.functions import times


def apply(spark, data_type, values, column_fn):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return collect_values(df.select(column_fn("x").alias("y")), "y")


@pytest.mark.parametrize(
    ("width", "start"),
    [
        ("250 milliseconds", "2024-02-29 23:58:07.750"),
        ("5 minute", "2024-02-29 23:55"),
        (timedelta(minutes=7), "2024-02-29 23:55"),
        ("1 DAY", "2024-02-29"),
        ("1 week", "2024-02-26"),
        ("1 month", "2024-02-01"),
        ("1 quarter", "2024-01-01"),
        ("10 years", "2020-01-01"),
    ],
)
def test_bins_are_aligned_in_utc(spark, width, start):
    ts = times.instant("2024-02-29 23:58:07.9")
    start = times.instant(start)
    floored = apply(
        spark, "timestamp", [ts, start], lambda x: times.floor_time(x, width)
    )
    assert floored == [start, start]


def test_pre_epoch_timestamps_are_rounded_down(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)]
    assert apply(spark, "timestamp", timestamps, times.second_of_day) == [86_399]
    assert apply(spark, "timestamp", timestamps, times.month_key) == [196912]


@pytest.mark.parametrize(
    "width", ["0 seconds", "5", "five minutes", "1 minute; DROP TABLE x"]
)
def test_rejects_invalid_bin_widths(spark, width):
    with pytest.raises(ValueError):
        times.floor_time("ts", width)


def test_epoch_nanos_are_rounded_half_up_to_micros(spark):
    nanos = [1499, 1500, -500, -501, 1_526_862_365_584_999_936]
    actual = apply(spark, "bigint", nanos, times.from_epoch_nanos)
    assert [times.micros(ts - times.EPOCH) for ts in actual[:4]] == [1, 2, 0, -1]
    assert actual[4] == times.instant("2018-05-21 00:26:05.585")


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29T12:00:00.5Z",
        "2024-02-29T13:00:00.5+01:00",
        "2024-02-29T12:00:00.5",
    ]
    invalid = ["now", "2024", "2024-02-30T00:00:00Z", "", None]
    assert (
        apply(spark, "string", valid + invalid, times.from_iso_time)
        == [ts_at(0.5)] * 3 + [None] * 5
    )
