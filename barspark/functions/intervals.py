"""The thirteen bar intervals and the bar-start grid.

Bars are half-open and labelled by their start, in exchange-local wall-clock
time. Intraday grids are anchored at the exchange's regular open: with local
minute of day ``m``, anchor ``a`` and width ``w`` a bar starts ``m - ((m - a)
mod w)`` minutes after local midnight (which may fall on the previous day).
Every intraday width divides 1,440, so the grid is the same every day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval names and their codes, from one minute to one month.
INTERVALS = {
    "min_1": "1",
    "min_3": "3",
    "min_5": "5",
    "min_15": "15",
    "min_30": "30",
    "min_45": "45",
    "hour_1": "1H",
    "hour_2": "2H",
    "hour_3": "3H",
    "hour_4": "4H",
    "daily": "1D",
    "weekly": "1W",
    "monthly": "1M",
}

CODES = list(INTERVALS.values())

# Width in minutes of each intraday code.
INTRADAY_MINUTES = {
    "1": 1, "3": 3, "5": 5, "15": 15, "30": 30, "45": 45,
    "1H": 60, "2H": 120, "3H": 180, "4H": 240,
}

CALENDAR_CODES = ("1D", "1W", "1M")


def check_code(code: str) -> str:
    """Return ``code`` if it is one of the thirteen interval codes, else raise."""
    if code in INTERVALS:
        code = INTERVALS[code]
    if code not in INTERVALS.values():
        raise ValueError(f"unknown interval {code!r}; expected one of {CODES}")
    return code


def minute_of_day(local_ts: Column) -> Column:
    return F.hour(local_ts) * 60 + F.minute(local_ts)


def _intraday_start(local_ts: Column, width: Column | int, anchor: Column) -> Column:
    m = minute_of_day(local_ts)
    offset = m - F.pmod(m - anchor, F.lit(width) if isinstance(width, int) else width)
    midnight = F.to_date(local_ts).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", offset, midnight)


def _calendar_start(local_ts: Column, code: str) -> Column:
    day = F.to_date(local_ts)
    if code == "1D":
        return day.cast("timestamp_ntz")
    if code == "1W":
        return F.trunc(day, "week").cast("timestamp_ntz")
    return F.trunc(day, "month").cast("timestamp_ntz")


def bar_start(local_ts: Column, interval: str | Column, anchor_min: Column | int = 0) -> Column:
    """Start of the bar holding ``local_ts``.

    ``interval`` is a code or name (resolved at plan time to one expression)
    or a string column of codes (one ``CASE`` per row, used when each request
    asks for its own interval). ``anchor_min`` is the exchange's regular open
    in minutes after local midnight.
    """
    anchor = F.lit(anchor_min) if isinstance(anchor_min, int) else F.coalesce(anchor_min, F.lit(0))
    if isinstance(interval, str):
        code = check_code(interval)
        if code in INTRADAY_MINUTES:
            return _intraday_start(local_ts, INTRADAY_MINUTES[code], anchor)
        return _calendar_start(local_ts, code)
    width = F.lit(None).cast("int")
    for code, minutes in INTRADAY_MINUTES.items():
        width = F.when(interval == code, F.lit(minutes)).otherwise(width)
    return (
        F.when(interval == "1D", _calendar_start(local_ts, "1D"))
        .when(interval == "1W", _calendar_start(local_ts, "1W"))
        .when(interval == "1M", _calendar_start(local_ts, "1M"))
        .otherwise(_intraday_start(local_ts, width, anchor))
    )


def most_minutes(interval: Column) -> Column:
    """How many minutes a bar of the interval code can hold at most."""
    widths = {**INTRADAY_MINUTES, "1D": 1440, "1W": 7 * 1440, "1M": 31 * 1440}
    return F.create_map(*[F.lit(x) for pair in widths.items() for x in pair])[interval].cast("long")


def nests(source: str, target: str, anchor_mins=(0,)) -> bool:
    """Whether every bar of ``source`` lies inside one bar of ``target``.

    Intraday widths nest when the target width is a multiple of the source
    width (both grids share the exchange anchor). Intraday bars nest in a day
    only when no source bar straddles local midnight, i.e. every anchor is a
    multiple of the source width. Days nest in weeks and months; weeks do not
    nest in months.
    """
    source, target = check_code(source), check_code(target)
    if source == target:
        return True
    if source in INTRADAY_MINUTES:
        w = INTRADAY_MINUTES[source]
        if target in INTRADAY_MINUTES:
            return INTRADAY_MINUTES[target] % w == 0 and INTRADAY_MINUTES[target] > w
        return all(a % w == 0 for a in anchor_mins)
    if source == "1D":
        return target in ("1W", "1M")
    return False


def interval_code(raw: Column) -> Column:
    """Map an interval name or code to its code; anything else gives NULL.

    Matching is exact: no trimming and no case folding.
    """
    names = F.create_map(*[x for name, code in INTERVALS.items() for x in (F.lit(name), F.lit(code))])
    return F.when(raw.isin(*CODES), raw).otherwise(F.try_element_at(names, raw))
