"""Listed symbols that a caller probably meant by a symbol nobody knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2
# Up to this length, tickers are matched by what is left after deletions; longer ones by the pieces that edits leave whole.
_SHORT = 24


def _span(first: Column, last: Column) -> Column:
    return F.sequence(first, F.greatest(first, last))


def _one_less(text: Column) -> Column:
    """Every text that one deletion leaves of ``text``."""
    return F.transform(_span(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _remainders(text: Column) -> Column:
    # Two texts within two edits of each other have one of these in common.
    once = _one_less(text)
    return F.flatten(F.array(F.array(text), once, F.flatten(F.transform(once, _one_less))))


def _pieces(text: Column, length: Column, shifts: range) -> Column:
    # Two edits leave at least one third of a text whole, moved by two places at most.
    def piece(third: int, shift: int) -> Column:
        start, end = F.floor(length * third / 3), F.floor(length * (third + 1) / 3)
        return F.concat_ws("/", length, F.lit(third), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))

    return F.array(*[piece(third, shift) for third in range(3) for shift in shifts])


def _keys(text: Column, listed: bool) -> Column:
    size = F.length(text)
    spread = range(-MOST_EDITS, MOST_EDITS + 1) if listed else range(1)
    long = F.flatten(F.array(*[_pieces(text, size + more, spread) for more in spread]))
    reach = MOST_EDITS if listed else 0
    none = F.array().cast("array<string>")
    keys = F.concat(F.when(size <= _SHORT + reach, _remainders(text)).otherwise(none),
                    F.when(size > _SHORT - reach, long).otherwise(none))
    return F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))


def _named(symbols: DataFrame, name: str, listed: bool) -> DataFrame:
    """Distinct symbols with exchange and ticker, one row per key."""
    symbol = F.col("symbol")
    at = F.locate(":", symbol)
    rows = symbols.where(symbol.isNotNull()).select("symbol").distinct().select(
        symbol.alias(name), F.when(at > 0, F.lower(F.substring(symbol, F.lit(1), at - 1))).alias(f"{name}_exchange"),
        F.trim(F.lower(F.substring(symbol, at + 1, F.length(symbol)))).alias(f"{name}_ticker"))
    return rows.withColumn("key", F.explode(_keys(F.col(f"{name}_ticker"), listed)))


def suggest_symbols(unknown: DataFrame, listings: DataFrame, most: int = 3) -> DataFrame:
    """For each unknown symbol, up to ``most`` listed ones whose ticker is at most two edits away.

    Fewest edits come first, then listings on the exchange that was asked for, then
    symbols in byte order. Tickers are compared in lower case. Symbols without such
    a listing give no rows. Only symbols that share a key are compared, and symbols
    within two edits always share one.
    """
    pairs = _named(unknown, "symbol", False).join(_named(listings, "suggestion", True), "key").drop("key").distinct()
    edits = F.levenshtein("symbol_ticker", "suggestion_ticker", MOST_EDITS)
    elsewhere = ~F.coalesce(F.col("symbol_exchange") == F.col("suggestion_exchange"), F.lit(False))
    best = Window.partitionBy("symbol").orderBy("edits", "elsewhere", "suggestion")
    near = pairs.withColumn("edits", edits).withColumn("elsewhere", elsewhere).where("edits >= 0")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "symbol", "rank", "suggestion", "edits")
