"""How closely the returns of all symbols move together."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _exact(x: np.ndarray, y: np.ndarray) -> float:
    if (x == x[0]).all() or (y == y[0]).all():
        return np.nan
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _correlations(x: np.ndarray, y: np.ndarray, centre_x: np.ndarray, centre_y: np.ndarray,
                  min_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, shared days and correlation of all pairs with enough shared days; NaN marks a missing value."""
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    # Sums stay precise if values lie around zero.
    mid_x, mid_y = (np.nan_to_num(v - c[:, None]) for v, c in ((x, centre_x), (y, centre_y)))
    days = has_x @ has_y.T
    i, j = np.nonzero(days >= min_days)
    n = days[i, j]
    sum_x, sum_y = (mid_x @ has_y.T)[i, j], (has_x @ mid_y.T)[i, j]
    square_x, square_y = (mid_x**2 @ has_y.T)[i, j], (has_x @ (mid_y**2).T)[i, j]
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    with np.errstate(all="ignore"):
        found = ((mid_x @ mid_y.T)[i, j] - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Where little is left of the squares, rounding would show: those pairs are computed from their own days.
    for k in np.flatnonzero(~((spread_x > 1e-3 * square_x) & (spread_y > 1e-3 * square_y) & np.isfinite(found))):
        both = (has_x[i[k]] * has_y[j[k]]) > 0
        found[k] = _exact(x[i[k], both], y[j[k], both])
    return i, j, n.astype(np.int64), found


# So many symbols are compared with as many at a time, as the steps between need several tables of their returns.
AT_ONCE = 256


def compare_block(rows: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """All pairs of symbols from two blocks, or from one."""
    days = np.unique(np.concatenate(rows["days"].to_list()))
    x = np.full((len(rows), len(days)), np.nan)
    for of_symbol, dates, returns in zip(x, rows["days"], rows["returns"]):
        of_symbol[np.searchsorted(days, dates)] = returns
    centre = rows["returns"].map(np.median).to_numpy(float)
    names, low = rows["symbol"].to_numpy(object), (rows["block"] == rows["low"]).to_numpy()
    same = rows["low"].iloc[0] == rows["high"].iloc[0]
    one, two = np.flatnonzero(low), np.flatnonzero(low if same else ~low)
    parts = [pd.DataFrame({"symbol_a": [], "symbol_b": [], "days": [], "correlation": []})]
    for some, others in product(*(np.split(k, range(AT_ONCE, len(k), AT_ONCE)) for k in (one, two))):
        if not len(some) or not len(others):
            continue
        i, j, n, found = _correlations(x[some], x[others], centre[some], centre[others], min_days)
        a, b = names[some[i]], names[others[j]]
        first = (a < b).astype(bool)
        out = pd.DataFrame({"symbol_a": np.where(first, a, b), "symbol_b": np.where(first, b, a), "days": n,
                            "correlation": pd.array(np.clip(found, -1, 1), dtype="Float64")})
        out["correlation"] = out["correlation"].mask(np.isnan(found))
        parts.append(out[first] if same else out)
    return pd.concat(parts[1:] or parts, ignore_index=True)


def return_correlations(changes: DataFrame, min_days: int = 20, block_symbols: int = 512) -> DataFrame:
    """Pearson's correlation of the daily returns of every two symbols over the days they share.

    ``changes`` holds symbol, datetime and chp, the return; null, NaN and infinite
    returns are left out. Pairs with fewer than ``min_days`` shared days give no row.
    The correlation is null if either symbol has the same return on all of them.

    Symbols are compared in blocks: each task multiplies the returns of two blocks,
    so no row per pair and day is ever made. A task's memory depends on the size of a
    block and the number of days, not on the number of symbols.
    """
    usable = F.col("chp").isNotNull() & ~F.isnan("chp") & (F.abs("chp") < float("inf"))
    series = changes.where(usable).groupBy("symbol").agg(
        F.collect_list(F.unix_date(F.to_date("datetime"))).alias("days"), F.collect_list("chp").alias("returns"))
    series = series.where(F.size("days") >= min_days).checkpoint()
    blocks = max(1, series.count() // block_symbols)
    sent = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    return sent.groupBy("low", "high").applyInPandas(
        lambda rows: compare_block(rows, min_days), "symbol_a string, symbol_b string, days long, correlation double")
