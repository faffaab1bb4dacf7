"""Tick data quality: ingest rules, duplicates, lateness, spans and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.operators.bars import valid_ticks
from barspark.operators.sessions import with_exchange

TICK_COLS = ["symbol", "ts", "seq", "price", "size", "received_at"]


def tick_problem():
    """The first reason a raw tick cannot be used, or NULL for a good tick."""
    return (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("price") <= 0, "bad_price")
        .when(F.col("size") < 0, "bad_size")
    )


def split_good_bad(ticks: DataFrame):
    """(good, bad): good ticks once per seq with their UTC trade date; bad
    ticks once per seq with their reason."""
    t = ticks.withColumn("reason", tick_problem())
    good = (t.where(F.col("reason").isNull()).drop("reason")
            .withColumn("trade_date", F.to_date("ts")).distinct())
    bad = t.where(F.col("reason").isNotNull()).distinct()
    return good.select(*TICK_COLS, "trade_date"), bad.select(*TICK_COLS, "reason")


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Every seq delivered more than once, with its copy count and arrival range."""
    return (ticks.groupBy("seq").agg(
        F.first("symbol").alias("symbol"), F.first("ts").alias("ts"), F.count("*").alias("copies"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
        .where(F.col("copies") > 1))


def delay_seconds():
    return F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / F.lit(1_000_000.0)


def late_ticks(ticks: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Ticks that arrived more than ``lateness_seconds`` after their trade time, once per seq."""
    t = ticks.where(F.col("ts").isNotNull()).withColumn("delay_seconds", delay_seconds())
    t = t.where(F.col("delay_seconds") > lateness_seconds)
    return t.select("symbol", "seq", "ts", "received_at", "delay_seconds").distinct()


def symbol_history_span(ticks: DataFrame, exchanges: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per symbol: first and last trade time, trades and local trading days."""
    t = with_exchange(valid_ticks(ticks, dedupe), exchanges)
    return t.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("trades"),
        F.count_distinct(F.to_date("local_ts")).alias("trading_days"))


def hot_symbols(ticks: DataFrame, k: int = 10, dedupe: bool = True) -> DataFrame:
    """The ``k`` symbols with the most valid trades and their counts.

    Per-symbol counts are combined map-side, so only one row per symbol and
    task is shuffled; on raw ticks the redelivered copies are removed first
    (a shuffle on seq). The counts are exact, which meets any error bound.
    """
    counts = valid_ticks(ticks, dedupe).groupBy("symbol").agg(F.count("*").alias("est_ticks"))
    return counts.orderBy(F.col("est_ticks").desc(), F.col("symbol")).limit(k)


def active_symbols(ticks: DataFrame) -> DataFrame:
    """Distinct symbols with a valid tick per UTC date.

    Map-side aggregation to (date, symbol) pairs keeps the shuffle at one row
    per pair and task, so the count is exact at the cost of an estimate.
    """
    t = valid_ticks(ticks, dedupe=False)
    return t.groupBy(F.to_date("ts").alias("trade_date")).agg(F.count_distinct("symbol").alias("est_symbols"))


def tick_price_quantiles(ticks: DataFrame, accuracy: int = 10000, dedupe: bool = True) -> DataFrame:
    """Approximate price quartiles per symbol and UTC day, with the exact tick count.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank
    error about n / accuracy) and merges sketches after the shuffle.
    """
    t = valid_ticks(ticks, dedupe)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    g = t.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(F.count("*").alias("n"), q.alias("_q"))
    return g.select("symbol", "trade_date", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))
