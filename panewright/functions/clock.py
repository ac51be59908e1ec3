"""Date and time helpers.

The library stores timestamps as ``timestamp_ntz`` in UTC. Spark's built-in functions (``unix_timestamp``,
``to_timestamp``, ``timestampdiff``) convert such values using the session time zone, which shifts them and loses the
hour in the daylight saving time gap. These expressions avoid that conversion.
"""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_format,
    expr,
    lit,
    pmod,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from panewright.functions.columns import ColumnOrName, as_column
from panewright.functions.text import matches

TimestampLike = datetime | date | str
Duration = timedelta | str

NEW_YORK = "America/New_York"

_SECONDS_BEFORE_1970 = (datetime(1970, 1, 1) - datetime.min) // timedelta(seconds=1)

# Regex for each supported datetime pattern field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "hh": "(?:0[1-9]|1[0-2])",
    "h": "(?:0?[1-9]|1[0-2])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "a": "[AaPp][Mm]",
}


def to_utc(timestamp: TimestampLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    value = datetime.fromisoformat(
        timestamp if isinstance(timestamp, str) else timestamp.isoformat()
    )
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def to_seconds(duration: Duration) -> int:
    """Convert a positive ``timedelta`` or a string such as ``'15 minutes'`` to whole seconds."""
    if isinstance(duration, str):
        match = re.fullmatch(r"([0-9]+) (second|minute|hour|day|week)s?", duration)
        if not match:
            raise ValueError(f"not a duration: {duration!r}")
        duration = timedelta(**{f"{match[2]}s": int(match[1])})
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if seconds <= 0 or remainder:
        raise ValueError(
            f"a duration must be a positive number of whole seconds, not {duration}"
        )
    return seconds


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret ``timestamp`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(timestamp).isoformat()}'")


def elapsed_seconds(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``: negative if ``end`` is earlier, null if either is null."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_elapsed_seconds(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert to epoch seconds. Measuring from year 1 keeps the interval positive, so fractions always round down."""
    return (
        elapsed_seconds(time, timestamp_ntz_literal(datetime.min))
        - _SECONDS_BEFORE_1970
    )


def floor_seconds(time: ColumnOrName, interval: Duration) -> Column:
    """Round ``time`` down to a multiple of ``interval`` and return it as epoch seconds."""
    seconds = epoch_seconds(time)
    return seconds - pmod(seconds, lit(to_seconds(interval)))


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal("1970-01-01") + as_column(seconds).cast(
        "interval second"
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal("1970-01-01") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)


def month_key(time: ColumnOrName) -> Column:
    """Format ``time`` as a year-month string, like ``2016-01``."""
    return date_format(as_column(time).cast("date"), "yyyy-MM")


def local_date(time: ColumnOrName, zone: str = NEW_YORK) -> Column:
    """Return the local date in ``zone`` for the UTC timestamp ``time``."""
    return convert_timezone(lit("UTC"), lit(zone), time).cast("date")


def is_weekend_day(day: ColumnOrName) -> Column:
    """Return 1 for a Saturday or Sunday, else 0."""
    return (weekday(day) >= 5).cast("int")


def is_weekend(time: ColumnOrName, zone: str = NEW_YORK) -> Column:
    """Return 1 if the UTC timestamp ``time`` falls on a Saturday or Sunday in ``zone``, else 0."""
    return is_weekend_day(local_date(time, zone))


def parse_datetime(text: ColumnOrName, pattern: str) -> Column:
    """Parse ``text`` to ``timestamp_ntz`` with a Spark datetime pattern; malformed or invalid dates become null.

    The format is validated before parsing, because even ``try_to_timestamp`` raises on input that only Spark's
    legacy parser accepts. Appending ``Z`` makes the result independent of the session time zone.
    """
    utc_text = when(
        matches(text, _datetime_pattern_to_regex(pattern)), concat(text, lit(" Z"))
    )
    return from_epoch_seconds(
        unix_seconds(try_to_timestamp(utc_text, lit(f"{pattern} X")))
    )


def _datetime_pattern_to_regex(pattern: str) -> str:
    tokens = ["".join(run) for _, run in itertools.groupby(pattern)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"pattern {pattern!r} uses {unsupported}; supported fields are {list(_FIELD_PATTERNS)}"
        )
    return "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
