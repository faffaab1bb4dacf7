"""Futures: roll calendars, continuous series and contract-tick checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.operators.sessions import with_exchange


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract; repeated rows are copies."""
    return contracts.where(F.col("contract_id").isNotNull()).dropDuplicates(["contract_id"])


def roll_schedule(contracts: DataFrame, depths=(1, 2)) -> DataFrame:
    """Which contract backs the depth-``n`` continuous series on which dates.

    Per root, contracts are ordered by (expiry, contract_id). On date d the
    depth-n series uses the n-th contract with expiry >= d, so contract i
    backs the dates in (expiry[i-n], expiry[i-n+1]]: ``first_date`` is the day
    after the first bound (NULL when unbounded) and ``last_date`` the second.
    Empty ranges give no row. The windows run over the contract table only.
    """
    c = clean_contracts(contracts)
    w = Window.partitionBy("root").orderBy("expiry", "contract_id")
    parts = []
    for n in depths:
        if n < 1:
            continue
        lower = F.lag("expiry", n).over(w)
        upper = F.col("expiry") if n == 1 else F.lag("expiry", n - 1).over(w)
        part = c.select(
            "root", F.lit(n).alias("depth"),
            F.concat(F.col("root"), F.lit(f"{n}!")).alias("symbol"),
            "contract_id", lower.alias("_lower"), upper.alias("last_date"))
        part = part.where(F.col("last_date").isNotNull()
                          & (F.col("_lower").isNull() | (F.col("_lower") < F.col("last_date"))))
        parts.append(part.select("root", "depth", "symbol", "contract_id",
                                 F.date_add("_lower", 1).alias("first_date"), "last_date"))
    if not parts:
        return c.select("root", F.lit(1).alias("depth"), F.col("root").alias("symbol"), "contract_id",
                        F.col("expiry").alias("first_date"), F.col("expiry").alias("last_date")).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roll_schedule_of(contracts: DataFrame, series: DataFrame) -> DataFrame:
    """The roll calendar, as ``roll_schedule`` gives it, of the wanted ``series`` (root, depth).

    Contracts are ranked once; each depth then only looks up the expiries before
    its own. Depths below 1 name series that no contract backs.
    """
    w = Window.partitionBy("root").orderBy("expiry", "contract_id")
    ranked = clean_contracts(contracts).select("root", "contract_id", "expiry", F.row_number().over(w).alias("place"))
    ends = ranked.select("root", "place", F.col("expiry").alias("last_date"))
    starts = ranked.select("root", "place", F.col("expiry").alias("before"))
    backed = ranked.drop("expiry").join(series.where("depth >= 1"), "root")
    backed = backed.withColumn("contract_place", F.col("place"))
    backed = backed.withColumn("place", F.col("contract_place") - F.col("depth") + 1).join(ends, ["root", "place"])
    backed = backed.withColumn("place", F.col("place") - 1).join(starts, ["root", "place"], "left")
    return backed.where("before is null or before < last_date").select(
        "root", "depth", F.concat("root", F.col("depth").cast("string"), F.lit("!")).alias("symbol"), "contract_id",
        F.date_add("before", 1).alias("first_date"), "last_date")


def continuous_futures(contract_ticks: DataFrame, contracts: DataFrame, exchanges: DataFrame,
                       depths=(1,), dedupe: bool = True, series: DataFrame | None = None) -> DataFrame:
    """Futures ticks stitched into continuous series ``ROOT<n>!``, of all roots at ``depths`` or of the ``series`` given.

    A tick's local trade date is taken at its root's exchange. It is kept when
    its contract backs that date at one of ``depths``; unknown contracts,
    contracts of another root and ticks without time or price drop out.
    Prices are not adjusted at rolls. The roll calendar is small and is
    broadcast after a size check; the join is an equi-join on (root,
    contract_id) with a date-range condition.
    """
    from barspark.operators.bars import valid_ticks

    schedule = (roll_schedule(contracts, [d for d in depths if d >= 1]) if series is None
                else roll_schedule_of(contracts, series))
    sched = (schedule.select(
        F.col("root").alias("_r_root"), F.col("contract_id").alias("_r_cid"), F.col("depth"),
        F.col("symbol"), F.col("first_date").alias("_r_from"), F.col("last_date").alias("_r_to")))
    t = with_exchange(valid_ticks(contract_ticks, dedupe), exchanges, symbol_col="root")
    t = t.withColumn("trade_date", F.to_date("local_ts"))
    cond = (
        (F.col("root") == F.col("_r_root")) & (F.col("contract_id") == F.col("_r_cid"))
        & (F.col("_r_from").isNull() | (F.col("trade_date") >= F.col("_r_from")))
        & (F.col("trade_date") <= F.col("_r_to"))
    )
    return t.join(sched, cond, "inner").drop("_r_root", "_r_cid", "_r_from", "_r_to")


def expired_contract_ticks(contract_ticks: DataFrame, contracts: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Futures ticks filed against an unknown contract, the wrong root, or after expiry.

    One row per distinct seq with a problem; the first that applies wins.
    """
    c = (clean_contracts(contracts).select(
        F.col("contract_id").alias("_c_id"), F.col("root").alias("_c_root"), F.col("expiry")))
    t = with_exchange(contract_ticks.distinct(), exchanges, symbol_col="root")
    t = t.join(c, t["contract_id"] == c["_c_id"], "left")
    problem = (
        F.when(F.col("_c_id").isNull(), "unknown_contract")
        .when(F.col("_c_root") != F.col("root"), "root_mismatch")
        .when(F.col("ts").isNotNull() & (F.to_date("local_ts") > F.col("expiry")), "after_expiry")
    )
    return (t.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("seq", "root", "contract_id", "ts", "expiry", "problem"))
