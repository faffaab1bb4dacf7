"""History requests as a table: defaults, validation and symbol resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.functions.intervals import interval_code
from barspark.functions.symbols import contract_number, future_depth, future_root, qualified_symbol

DEFAULT_EXCHANGE = "NSE"
DEFAULT_INTERVAL = "1D"
DEFAULT_N_BARS = 10


def qualify_symbols(requests: DataFrame) -> DataFrame:
    """Each request's qualified symbol, or NULL with error 'bad_contract'."""
    exchange = F.coalesce(F.col("exchange"), F.lit(DEFAULT_EXCHANGE))
    fut = F.col("fut_contract").cast("string")
    q = qualified_symbol(F.col("symbol"), exchange, fut)
    return requests.select(
        "request_id", q.alias("qualified"),
        F.when(q.isNull(), F.lit("bad_contract")).alias("error"))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with defaults filled, interval codes, qualified symbols and one error.

    Errors in order: bad_interval, bad_n_bars, bad_contract; fields that are
    invalid come out NULL. A contract is ignored when the symbol holds ':'.
    """
    exchange = F.coalesce(F.col("exchange"), F.lit(DEFAULT_EXCHANGE))
    raw_interval = F.col("interval")
    code = F.when(raw_interval.isNull(), F.lit(DEFAULT_INTERVAL)).otherwise(interval_code(raw_interval))
    n_bars = F.coalesce(F.col("n_bars"), F.lit(DEFAULT_N_BARS))
    fut = F.col("fut_contract").cast("string")
    ignored = F.col("symbol").contains(":")
    number = contract_number(fut)
    bad_contract = ~ignored & fut.isNotNull() & number.isNull()
    error = (
        F.when(code.isNull(), F.lit("bad_interval"))
        .when(n_bars <= 0, F.lit("bad_n_bars"))
        .when(bad_contract, F.lit("bad_contract"))
    )
    return requests.select(
        "request_id",
        qualified_symbol(F.col("symbol"), exchange, fut).alias("symbol"),
        exchange.alias("exchange"),
        code.alias("interval"),
        F.when(n_bars > 0, n_bars).cast("int").alias("n_bars"),
        F.when(~ignored, number).cast("int").alias("fut_contract"),
        F.coalesce(F.col("extended_session"), F.lit(False)).alias("extended_session"),
        error.alias("error"),
    )


def resolve_symbols(requests: DataFrame, listings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Valid requests with listing attributes and whether their symbol is known.

    A name ending in ``<n>!`` is a continuous future, known when its root is a
    contract root; other names are known when listed. Matching is exact.
    """
    valid = normalize_requests(requests).where(F.col("error").isNull())
    valid = valid.withColumn("root", future_root(F.col("symbol")))
    roots = (contracts.select(F.col("root").alias("_root")).distinct())
    lst = (listings.select(
        F.col("symbol").alias("_l_symbol"), "description", "type", "currency_code", "pricescale"))
    j = valid.join(roots, valid["root"] == roots["_root"], "left")
    j = j.join(lst, j["symbol"] == lst["_l_symbol"], "left")
    known = F.when(F.col("root").isNotNull(), F.col("_root").isNotNull()).otherwise(F.col("_l_symbol").isNotNull())
    return j.select("request_id", "symbol", "root", known.alias("known"),
                    "description", "type", "currency_code", "pricescale")


def unknown_symbols(requests: DataFrame, listings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Qualified symbols that valid requests ask for but nothing knows, with request counts."""
    r = resolve_symbols(requests, listings, contracts).where(~F.col("known"))
    return r.groupBy("symbol").agg(F.count("*").alias("requests"))


def request_errors(requests: DataFrame, listings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Requests that cannot be answered, each with its first problem."""
    norm = normalize_requests(requests).select("request_id", F.col("error").alias("_err"))
    res = resolve_symbols(requests, listings, contracts).select("request_id", F.col("known").alias("_known"))
    j = requests.join(norm, "request_id").join(res, "request_id", "left")
    err = F.coalesce(F.col("_err"), F.when(~F.col("_known"), F.lit("unknown_symbol")))
    return (j.withColumn("error", err).where(F.col("error").isNotNull())
            .select("request_id", "symbol", "interval", "n_bars", "error"))


def with_series_key(normalized: DataFrame) -> DataFrame:
    """Valid requests with their series: spot symbol, or futures root and depth."""
    v = normalized.where(F.col("error").isNull())
    return (v.withColumn("root", future_root(F.col("symbol")))
             .withColumn("depth", future_depth(F.col("symbol"))))
