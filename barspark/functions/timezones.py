"""Exchange codes, local wall-clock time and trading-session labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR, EXTENDED, CLOSED = "regular", "extended", "closed"


def exchange_of(symbol: Column) -> Column:
    """The exchange code of a qualified symbol: the text before the first ':'."""
    return F.substring_index(symbol, ":", 1)


def local_time(ts_utc: Column, tz: Column) -> Column:
    """UTC wall-clock ``ts_utc`` shown in zone ``tz`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.coalesce(tz, F.lit("UTC")), ts_utc)


def seconds_of_day(local_ts: Column) -> Column:
    return F.hour(local_ts) * 3600 + F.minute(local_ts) * 60 + F.second(local_ts)


def session_label(local_ts: Column, known: Column, open_min: Column, close_min: Column,
                  ext_open_min: Column, ext_close_min: Column) -> Column:
    """'regular', 'extended' or 'closed' for a local time at one exchange.

    Ranges are half-open in minutes after local midnight; seconds count, so
    09:14:59 is before a 555-minute open. NULL extended bounds mean no extended
    hours. An exchange missing from the exchange table is always regular.
    """
    t = seconds_of_day(local_ts)
    in_regular = (t >= open_min * 60) & (t < close_min * 60)
    in_extended = (
        ext_open_min.isNotNull() & ext_close_min.isNotNull()
        & (t >= ext_open_min * 60) & (t < ext_close_min * 60)
    )
    return (
        F.when(~known, F.lit(REGULAR))
        .when(in_regular, F.lit(REGULAR))
        .when(in_extended, F.lit(EXTENDED))
        .otherwise(F.lit(CLOSED))
    )


def kept_sessions(extended: bool) -> list[str]:
    """Session labels a history request keeps: extended hours include regular ones."""
    return [REGULAR, EXTENDED] if extended else [REGULAR]
