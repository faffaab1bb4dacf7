"""Share-split cleaning, cumulative factors and price/size adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.sessions import with_exchange


def clean_splits(splits: DataFrame) -> DataFrame:
    """Usable split ratios per (symbol, ex_date).

    NULL and non-positive ratios are dropped, repeated announcements count
    once, and distinct ratios on one date multiply.
    """
    return (
        splits.where(F.col("ratio").isNotNull() & (F.col("ratio") > 0))
        .select("symbol", "ex_date", "ratio").distinct()
        .groupBy("symbol", "ex_date").agg(F.product("ratio").alias("ratio"))
    )


def split_factors(splits: DataFrame) -> DataFrame:
    """Date ranges over which one cumulative split factor applies.

    For ex_dates d1 < ... < dk a symbol gets ranges [NULL, d1), [d1, d2), ...,
    [dk, NULL) (``valid_to`` exclusive, NULL open). A range's factor is the
    product of the ratios of every ex_date after it, so the last one is 1.0.
    The windows run over the split table, which is tiny next to the ticks.
    """
    clean = clean_splits(splits)
    w = Window.partitionBy("symbol").orderBy("ex_date")
    after = F.product("ratio").over(w.rowsBetween(1, Window.unboundedFollowing))
    ranges = clean.select(
        "symbol",
        F.col("ex_date").alias("valid_from"),
        F.lead("ex_date").over(w).alias("valid_to"),
        F.coalesce(after, F.lit(1.0)).alias("factor"),
    )
    w_all = Window.partitionBy("symbol").orderBy("ex_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    first = clean.select(
        "symbol",
        F.lit(None).cast("date").alias("valid_from"),
        F.min("ex_date").over(w_all).alias("valid_to"),
        F.product("ratio").over(w_all).alias("factor"),
        F.row_number().over(w).alias("_rn"),
    ).where(F.col("_rn") == 1).drop("_rn")
    return first.unionByName(ranges)


def attach_factor(ticks_local: DataFrame, splits: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Add the split ``factor`` for each tick's local trade date (1.0 without splits).

    An equi-join on symbol with a range condition on the date; the factor
    table is broadcast when its size is checked small, otherwise the join
    shuffles and adaptive execution splits a hot symbol.
    """
    f = (split_factors(splits).select(
        F.col("symbol").alias("_sf_symbol"), F.col("valid_from").alias("_sf_from"),
        F.col("valid_to").alias("_sf_to"), F.col("factor").alias("_sf_factor")))
    d = F.col(date_col)
    cond = (
        (F.col("symbol") == F.col("_sf_symbol"))
        & (F.col("_sf_from").isNull() | (d >= F.col("_sf_from")))
        & (F.col("_sf_to").isNull() | (d < F.col("_sf_to")))
    )
    out = ticks_local.join(f, cond, "left")
    return out.withColumn("factor", F.coalesce(F.col("_sf_factor"), F.lit(1.0))).drop(
        "_sf_symbol", "_sf_from", "_sf_to", "_sf_factor")


def apply_factor(df: DataFrame) -> DataFrame:
    """Restate price and size in post-split units: price / factor, size * factor."""
    return (df.withColumn("price", F.col("price") / F.col("factor"))
            .withColumn("size", F.col("size") * F.col("factor")))


def adjust_splits(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid ticks restated in post-split units, with the factor applied."""
    from barspark.operators.bars import valid_ticks

    local = with_exchange(valid_ticks(ticks, dedupe), exchanges)
    local = local.withColumn("trade_date", F.to_date("local_ts"))
    adj = apply_factor(attach_factor(local, splits))
    return adj.select("symbol", "seq", "ts", "price", "size", "factor")


def validate_splits(splits: DataFrame, listings: DataFrame) -> DataFrame:
    """Each distinct announcement with its copy count and first problem.

    Problems in order: null_ratio, bad_ratio (<= 0), conflict (another
    distinct non-NULL ratio on the same symbol and date), unlisted (symbol not
    in listings), repeated (more than one copy); else ok.
    """
    grouped = splits.groupBy("symbol", "ex_date", "ratio").agg(F.count("*").alias("copies"))
    w = Window.partitionBy("symbol", "ex_date")
    ratios_on_date = F.size(F.collect_set("ratio").over(w))
    listed = (listings.select(F.col("symbol").alias("_l_symbol")).distinct())
    g = grouped.withColumn("_n_ratios", ratios_on_date)
    g = g.join(listed, g["symbol"] == listed["_l_symbol"], "left")
    problem = (
        F.when(F.col("ratio").isNull(), "null_ratio")
        .when(F.col("ratio") <= 0, "bad_ratio")
        .when(F.col("_n_ratios") > 1, "conflict")
        .when(F.col("_l_symbol").isNull(), "unlisted")
        .when(F.col("copies") > 1, "repeated")
        .otherwise("ok")
    )
    return g.select("symbol", "ex_date", "ratio", "copies", problem.alias("problem"))
