"""Tests that compare column expressions with expected values from plain Python."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from panewright.functions import clock
from panewright.functions.cells import parse_range, slice_used_cells
from panewright.functions.text import parse_as, safe_int
from panewright.plans.fire.layout import DATE_FORMAT, TIMESTAMP_FORMAT
from panewright.sources.files import is_safe_path
from panewright.sources.tables import from_records

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(
    params=[
        ("UTC", "true"),
        ("America/New_York", "true"),
        ("Australia/Lord_Howe", "false"),
    ],
    ids=str,
)
def evaluate(request, spark, configure):
    """Return a helper that applies an expression to each value, parametrized by session time zone and ANSI mode."""
    configure(
        dict(
            zip(("spark.sql.session.timeZone", "spark.sql.ansi.enabled"), request.param)
        )
    )

    def apply_expression(expression, data_type, values):
        df = from_records(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return apply_expression


def test_is_weekend_uses_new_york_time_across_dst_transitions(evaluate):
    starts = (datetime(2024, 3, 8), datetime(2024, 11, 1))
    timestamps = [
        start + timedelta(minutes=30 * step) for start in starts for step in range(193)
    ]
    local_timestamps = [
        ts.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/New_York"))
        for ts in timestamps
    ]
    expected = [int(ts.weekday() >= 5) for ts in local_timestamps]
    assert evaluate(clock.is_weekend, "timestamp_ntz", [*timestamps, None]) == [
        *expected,
        None,
    ]


def test_epoch_seconds_and_month_keys_ignore_session_timezone(evaluate):
    timestamps = [
        datetime(2024, 2, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2041, 1, 31, 23, 59, 59, 999_999),
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    seconds = [(ts - EPOCH) // timedelta(seconds=1) for ts in timestamps]
    assert evaluate(clock.epoch_seconds, "timestamp_ntz", timestamps) == seconds
    floored_seconds = [second - second % 900 for second in seconds]
    assert (
        evaluate(
            lambda ts: clock.floor_seconds(ts, "15 minutes"),
            "timestamp_ntz",
            timestamps,
        )
        == floored_seconds
    )
    assert evaluate(clock.from_epoch_seconds, "bigint", seconds) == [
        ts.replace(microsecond=0) for ts in timestamps
    ]
    assert evaluate(clock.month_key, "timestamp_ntz", timestamps) == [
        "2024-02",
        "2024-03",
        "2041-01",
        "1969-12",
    ]


def test_parse_datetime_is_strict_and_returns_null_for_invalid_input(evaluate):
    valid = {
        "05/02/2018 02:58:15 PM": datetime(2018, 5, 2, 14, 58, 15),
        "5/2/2018 2:58:15 pm": datetime(2018, 5, 2, 14, 58, 15),
        "3/10/2024 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "2/29/2024 12:00:00 AM": datetime(2024, 2, 29),
        "12/31/9999 12:00:00 Pm": datetime(9999, 12, 31, 12),
        "10/10/1582 1:00:00 AM": datetime(1582, 10, 10, 1),
    }
    invalid = [
        "2/29/2023 1:00:00 AM",
        "13/1/2023 1:00:00 AM",
        "1/1/23 1:00:00 AM",
        "1/1/2023 0:00:00 AM",
        "junk",
    ]
    invalid += [
        "1/1/2023 1:00:60 AM",
        "1/1/2023 1:00:00 AM\n",
        " 1/1/2023 1:00:00 AM",
        "1/1/2023",
        "",
        None,
    ]
    invalid += ["2/29/1500 1:00:00 AM", "2/29/1900 1:00:00 AM", "1/1/0000 1:00:00 AM"]
    parsed = evaluate(
        lambda text: clock.parse_datetime(text, TIMESTAMP_FORMAT),
        "string",
        [*valid, *invalid],
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            DATE_FORMAT,
            {
                "1/05/2023": datetime(2023, 1, 5),
                "1/5/2023 1:00:00 AM": None,
                "4/31/2023": None,
            },
        ),
        (
            "yyyy-MM-dd HH:mm",
            {"2023-01-05 23:59": datetime(2023, 1, 5, 23, 59), "2023-1-05 23:59": None},
        ),
        ("dd.MM.yyyy", {"05.01.2023": datetime(2023, 1, 5), "05x01x2023": None}),
    ],
)
def test_parse_datetime_supports_other_patterns(evaluate, pattern, expected):
    assert evaluate(
        lambda text: clock.parse_datetime(text, pattern), "string", expected
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                "007": 7,
                "+1": 1,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 1": None,
                "1.0": None,
                "٣": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, "9223372036854775808": None}),
        (
            "double",
            {
                "1": 1.0,
                "-1.5E-1": -0.15,
                "NaN": None,
                "1.5d": None,
                ".5": None,
                "0x10": None,
            },
        ),
        ("boolean", {"TRUE": True, "False": False, "1": None, "yes": None}),
        (
            "date",
            {
                "2022-01-31": date(2022, 1, 31),
                "2022-02-30": None,
                "2022-1-3": None,
                "2022-01-31 x": None,
            },
        ),
    ],
)
def test_parse_as_is_strict(evaluate, data_type, expected):
    assert evaluate(lambda text: parse_as(text, data_type), "string", expected) == list(
        expected.values()
    )


def test_safe_int_trims_only_spaces(evaluate):
    assert evaluate(safe_int, "string", ["07", " 7 ", "\t7", "7.5", "B02", None]) == [
        7,
        7,
        None,
        None,
        None,
        None,
    ]


def test_parse_range(evaluate):
    ranges = [
        "B2:D40",
        "aa1:ZZZ1",
        "A1:A",
        "D1:B",
        "A2:B1",
        "A:B",
        "A1:B\n",
        "everything",
        "",
        None,
    ]
    expected_bounds = [(2, 2, 4, 40), (27, 1, 18278, 1), (1, 1, 1, 2**63 - 1)]
    assert evaluate(parse_range, "string", ranges) == [*expected_bounds, *[None] * 7]


def test_slice_used_cells(evaluate):
    rows = [["a", None, "c", "", "e"], ["a", "", None], []]
    assert evaluate(
        lambda cells: slice_used_cells(cells, 2, 4), "array<string>", rows
    ) == [["", "c"], [], []]


def test_is_safe_path_rejects_traversal_malformed_and_overlong_paths(evaluate):
    safe = ["a/b.jpg", "_DONE", ".a/..b/100%: é", "é" * 127]
    unsafe = [
        None,
        "",
        "/a",
        "a/",
        "a//b",
        "../a",
        "a/./b",
        "a\tb",
        "é" * 128,
        "a/" * 512 + "b",
    ]
    assert evaluate(is_safe_path, "string", safe + unsafe) == [True] * len(safe) + [
        False
    ] * len(unsafe)


def test_timestamp_and_duration_conversion():
    assert clock.to_utc("2016-01-01T00:00-05:00") == datetime(2016, 1, 1, 5)
    assert (
        clock.to_utc(date(2016, 1, 1))
        == clock.to_utc("2016-01-01")
        == datetime(2016, 1, 1)
    )
    assert clock.to_seconds("1 hour") == clock.to_seconds(timedelta(minutes=60)) == 3600
    for invalid_duration in ("0 hours", "soon", timedelta(milliseconds=1500)):
        with pytest.raises(ValueError):
            clock.to_seconds(invalid_duration)


def test_parse_datetime_error_names_unsupported_pattern_field():
    with pytest.raises(ValueError, match="MMM"):
        clock.parse_datetime("text", "d MMM yyyy")
