"""Quote snapshots: last price, change, session, extended-hours price and listing fields.

Ticks are reduced once to one row per (symbol, local day) carrying the
day's regular close, volume and last ticks; every later step runs on those
day rows, whose count grows with symbols times days, not with trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.timezones import EXTENDED, REGULAR, local_time, session_label
from barspark.plans.history import session_ticks

LISTING_FIELDS = ["description", "local_description", "language", "exchange", "fractional", "is_tradable",
                  "minmov", "minmove2", "original_name", "pricescale", "pro_name", "short_name", "type",
                  "update_mode", "currency_code"]
QUOTE_COLS = ["symbol", "lp", "lp_time", "ch", "chp", "volume", "rtc", "rchp", "current_session"]


def _day_rows(adjusted: DataFrame) -> DataFrame:
    order = F.struct("ts", "seq")
    reg = F.col("session") == REGULAR
    ext = F.col("session") == EXTENDED
    return adjusted.groupBy("symbol", "trade_date").agg(
        F.max_by(F.when(reg, F.struct("ts", "seq", "price")), F.when(reg, order)).alias("reg_last"),
        F.sum(F.when(reg, F.coalesce(F.col("size"), F.lit(0.0)))).alias("reg_volume"),
        F.max_by(F.when(ext, F.struct("ts", "seq", "price")), F.when(ext, order)).alias("ext_last"),
        F.max_by(F.struct("ts", "seq", "session"), order).alias("any_last"),
    )


def quote_rows(adjusted: DataFrame) -> DataFrame:
    """Per symbol: lp, lp_time, ch, chp, volume, rtc, rchp and the last tick's session.

    ``adjusted`` holds valid, split-adjusted ticks with ``session`` and
    ``trade_date``.
    """
    days = _day_rows(adjusted)
    reg_days = days.where(F.col("reg_last").isNotNull())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    reg_days = reg_days.withColumn("prev_close", F.lag("reg_last.price").over(w))
    w_desc = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    last_reg = (reg_days.withColumn("_rn", F.row_number().over(w_desc)).where("_rn = 1")
                .select("symbol", F.col("reg_last.price").alias("lp"), F.col("reg_last.ts").alias("lp_time"),
                        "prev_close", F.col("reg_volume").alias("volume")))
    sym = days.groupBy("symbol").agg(
        F.max_by("ext_last", F.col("ext_last.ts")).alias("ext_last"),
        F.max_by("any_last", F.struct("any_last.ts", "any_last.seq")).alias("any_last"))
    j = last_reg.join(sym, "symbol", "left")
    ch = F.col("lp") - F.col("prev_close")
    rtc = F.when(F.col("ext_last.ts") > F.col("lp_time"), F.col("ext_last.price"))
    return j.select(
        "symbol", "lp", "lp_time",
        ch.alias("ch"),
        F.when(F.col("prev_close") != 0, 100 * ch / F.col("prev_close")).alias("chp"),
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        rtc.alias("rtc"),
        F.when(F.col("lp") != 0, 100 * (rtc - F.col("lp")) / F.col("lp")).alias("rchp"),
        F.col("any_last.session").alias("current_session"),
    )


def quote_snapshot(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame, listings: DataFrame,
                   as_of=None, dedupe: bool = True, fields: list[str] | None = None) -> DataFrame:
    """Latest quote per symbol with the 23 subscribed quote fields.

    With ``as_of`` (a UTC timestamp string or datetime) only ticks at or before
    it count, and ``current_session`` is the session at that instant.
    ``fields`` keeps only the named quote fields (``symbol`` always stays).
    """
    if fields is not None:
        full = quote_snapshot(ticks, exchanges, splits, listings, as_of, dedupe)
        return full.select("symbol", *[f for f in fields if f != "symbol"])
    t = ticks
    if as_of is not None:
        t = t.where(F.col("ts") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    adjusted = session_ticks(t, exchanges, splits, extended=None, dedupe=dedupe)
    q = quote_rows(adjusted)
    if as_of is not None:
        q = _session_at(q, exchanges, as_of)
        return q.select(*QUOTE_COLS)
    lst = (listings.select(F.col("symbol").alias("_l_symbol"), *LISTING_FIELDS))
    j = q.join(lst, q["symbol"] == lst["_l_symbol"], "left")
    return j.select(*QUOTE_COLS, *LISTING_FIELDS)


def _session_at(q: DataFrame, exchanges: DataFrame, as_of) -> DataFrame:
    from barspark.operators.sessions import with_exchange

    at = F.lit(str(as_of)).cast("timestamp_ntz")
    j = with_exchange(q.drop("current_session").withColumn("_at", at), exchanges, ts_col="_at")
    label = session_label(F.col("local_ts"), F.col("known"), F.col("open_min"), F.col("close_min"),
                          F.col("ext_open_min"), F.col("ext_close_min"))
    return j.withColumn("current_session", label)


def daily_change_series(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per symbol and day: regular-session close, previous close, change and percent change."""
    from barspark.plans.history import adjusted_bars

    bars = adjusted_bars(ticks, exchanges, splits, "1D", extended=False, dedupe=dedupe)
    w = Window.partitionBy("symbol").orderBy("datetime")
    b = bars.select("symbol", "datetime", "close", F.lag("close").over(w).alias("prev_close"))
    ch = F.col("close") - F.col("prev_close")
    return b.select("symbol", "datetime", "close", "prev_close", ch.alias("ch"),
                    F.when(F.col("prev_close") != 0, 100 * ch / F.col("prev_close")).alias("chp"))


__all__ = ["quote_snapshot", "quote_rows", "daily_change_series", "local_time"]
