"""Clock and timeframe expressions.

Candle times are New York wall clock without a zone (``timestamp_ntz``).
Vendor and quote times are UTC instants.  Conversion happens once, at
ingest, and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCHANGE_TZ = "America/New_York"

# Canonical timeframe names and the aliases accepted for them.
TIMEFRAMES = ("daily", "hourly", "30min", "5min")
TIMEFRAME_ALIASES = {"hour": "hourly", "thirty_min": "30min", "five_min": "5min"}

# Session windows, inclusive at both ends.
REGULAR_SESSION = ("09:30:00", "16:00:00")
PREMARKET_SESSION = ("04:00:00", "09:29:00")


def wall_clock(value) -> Column:
    """A date, datetime or ISO text as ``timestamp_ntz``, the same in every session time zone."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("timestamp_ntz")


def canonical_timeframe(name: str) -> str:
    """Map a timeframe name or alias to its canonical name; unknown names raise."""
    key = TIMEFRAME_ALIASES.get(name, name)
    if key not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {name!r}; expected one of {TIMEFRAMES} "
                         f"or aliases {sorted(TIMEFRAME_ALIASES)}")
    return key


def canonical_timeframe_col(col: Column) -> Column:
    """Column version of :func:`canonical_timeframe`; unknown values pass through."""
    expr = col
    for alias, name in TIMEFRAME_ALIASES.items():
        expr = F.when(col == alias, F.lit(name)).otherwise(expr)
    return expr


def clock_seconds(value: str | dt.time) -> int:
    """Seconds after midnight of an ``HH:MM[:SS]`` string or a ``time``."""
    if isinstance(value, dt.time):
        return value.hour * 3600 + value.minute * 60 + value.second
    parts = [int(p) for p in str(value).split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def in_session(ts: Column, start_time, end_time) -> Column:
    """True when the time of day of ``ts`` lies in ``[start_time, end_time]``."""
    return seconds_of_day(ts).between(clock_seconds(start_time), clock_seconds(end_time))


def exchange_time(df: DataFrame, column: str, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock time in ``tz`` of an instant column, as ``timestamp_ntz``.

    A zoned timestamp is taken as the instant it denotes; a zone-less one
    is read as UTC.  Daylight saving follows the zone's rules.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(column))
    return F.convert_timezone(F.current_timezone(), F.lit(tz), F.col(column).cast("timestamp_ntz"))
