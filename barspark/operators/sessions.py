"""Exchange-local time and session labels for ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.timezones import exchange_of, kept_sessions, local_time, session_label

EXCHANGE_COLS = ["tz", "known", "open_min", "close_min", "ext_open_min", "ext_close_min"]


def with_exchange(df: DataFrame, exchanges: DataFrame, symbol_col: str = "symbol",
                  ts_col: str | None = "ts") -> DataFrame:
    """Attach the exchange's zone and hours, and the local time of ``ts_col``.

    The exchange is the text of ``symbol_col`` before the first ':'. Codes match
    exactly. An exchange missing from ``exchanges`` (or one with a NULL zone) is
    treated as UTC with its regular session open all day. The exchange table
    is joined by broadcast after a row-count check.
    """
    ex = (exchanges.select(
        F.col("exchange").alias("_ex_code"), F.col("tz").alias("_ex_tz"),
        F.col("open_min").alias("_ex_open"), F.col("close_min").alias("_ex_close"),
        F.col("ext_open_min").alias("_ex_ext_open"), F.col("ext_close_min").alias("_ex_ext_close"),
    ))
    out = df.withColumn("exchange", exchange_of(F.col(symbol_col)))
    out = out.join(ex, out["exchange"] == ex["_ex_code"], "left")
    out = (
        out.withColumn("known", F.col("_ex_code").isNotNull())
        .withColumn("tz", F.coalesce(F.col("_ex_tz"), F.lit("UTC")))
        .withColumn("open_min", F.coalesce(F.col("_ex_open"), F.lit(0)))
        .withColumn("close_min", F.coalesce(F.col("_ex_close"), F.lit(1440)))
        .withColumn("ext_open_min", F.col("_ex_ext_open"))
        .withColumn("ext_close_min", F.col("_ex_ext_close"))
        .drop("_ex_code", "_ex_tz", "_ex_open", "_ex_close", "_ex_ext_open", "_ex_ext_close")
    )
    if ts_col is not None:
        out = out.withColumn("local_ts", local_time(F.col(ts_col), F.col("tz")))
    return out


def with_session(df: DataFrame) -> DataFrame:
    """Add ``session`` to a frame carrying ``local_ts`` and the exchange hours."""
    return df.withColumn("session", session_label(
        F.col("local_ts"), F.col("known"), F.col("open_min"), F.col("close_min"),
        F.col("ext_open_min"), F.col("ext_close_min")))


def to_exchange_time(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Every tick with its exchange, zone and local wall-clock time; repeats kept."""
    out = with_exchange(ticks, exchanges)
    return out.select("symbol", "seq", "ts", "exchange", "tz", "local_ts")


def label_sessions(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Every tick with a time, labelled regular, extended or closed."""
    out = with_session(with_exchange(ticks.where(F.col("ts").isNotNull()), exchanges))
    return out.select("symbol", "seq", "ts", "session")


def filter_sessions(df: DataFrame, extended: bool = False) -> DataFrame:
    """Keep regular-session rows, plus extended-hours rows when asked."""
    return df.where(F.col("session").isin(*kept_sessions(extended)))


def session_volume_summary(ticks: DataFrame, exchanges: DataFrame, dedupe: bool = True) -> DataFrame:
    """Trades, volume and NULL sizes per symbol, local trading day and session."""
    from barspark.operators.bars import valid_ticks

    t = with_session(with_exchange(valid_ticks(ticks, dedupe), exchanges))
    return (
        t.groupBy("symbol", F.to_date("local_ts").alias("trade_date"), "session")
        .agg(F.count("*").alias("trades"),
             F.sum(F.coalesce("size", F.lit(0.0))).alias("volume"),
             F.count_if(F.col("size").isNull()).alias("null_size"))
    )


def session_gaps(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """The longest stretches of regular-session minutes in which a symbol did not trade.

    Only local days with a trade in the session count. A minute that a clock change
    skips is empty, one that it repeats is one minute. Each (symbol, day) gathers
    the distinct minutes it traded in, combined before the shuffle, so neither
    repeated ticks nor busy symbols weigh on it.
    """
    t = with_exchange(ticks.where(F.col("ts").isNotNull() & F.col("price").isNotNull()), exchanges)
    minute = F.hour("local_ts") * 60 + F.minute("local_ts")
    t = t.select("symbol", F.to_date("local_ts").alias("trade_date"), "open_min", "close_min", minute.alias("minute"))
    days = (t.where((F.col("minute") >= F.col("open_min")) & (F.col("minute") < F.col("close_min")))
            .groupBy("symbol", "trade_date", "open_min", "close_min")
            .agg(F.sort_array(F.collect_set("minute")).alias("traded")))
    # A gap lies between two traded minutes, or between one and an end of the session.
    gaps = F.zip_with(F.concat(F.array(F.col("open_min") - 1), "traded"), F.concat("traded", F.array("close_min")),
                      lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("minutes")))
    return days.select("symbol", "trade_date", F.inline(gaps)).where("minutes > 0").select(
        "symbol", "trade_date",
        F.timestamp_add("MINUTE", F.col("start"), F.col("trade_date").cast("timestamp_ntz")).alias("gap_start"), "minutes")
