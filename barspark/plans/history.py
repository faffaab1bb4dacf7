"""History requests: the last N bars of a symbol, one request or many.

A request names a symbol, exchange, interval, bar count, optional futures
depth and session choice, with these defaults: exchange
``NSE``, daily bars, 10 bars, no contract, regular session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.intervals import bar_start, check_code, most_minutes
from barspark.functions.symbols import future_depth, future_root, qualified_symbol
from barspark.functions.timezones import kept_sessions
from barspark.operators.bars import BAR_COLS, last_n_bars, resample_local, valid_ticks
from barspark.operators.futures import continuous_futures
from barspark.operators.sessions import with_exchange, with_session
from barspark.operators.splits import apply_factor, attach_factor
from barspark.sources.tables import Market

HIST_COLS = ["datetime", "symbol", "open", "high", "low", "close", "volume"]


def session_ticks(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame | None = None,
                  extended: bool | None = False, dedupe: bool = True) -> DataFrame:
    """Valid ticks in local time, session-filtered and split-adjusted.

    ``extended=None`` keeps every session; ``False`` keeps regular hours and
    ``True`` regular plus extended hours. Without ``splits`` prices stay as
    printed.
    """
    t = with_session(with_exchange(valid_ticks(ticks, dedupe), exchanges))
    if extended is not None:
        t = t.where(F.col("session").isin(*kept_sessions(extended)))
    t = t.withColumn("trade_date", F.to_date("local_ts"))
    if splits is not None:
        t = apply_factor(attach_factor(t, splits))
    return t


def adjusted_bars(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame | None, interval: str,
                  extended: bool | None = False, dedupe: bool = True) -> DataFrame:
    """Bars from session-filtered, split-adjusted ticks."""
    return resample_local(session_ticks(ticks, exchanges, splits, extended, dedupe), interval)


def daily_history(ticks: DataFrame, exchanges: DataFrame, splits: DataFrame, n_bars: int = 1460,
                  symbols: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """The newest ``n_bars`` daily, regular-session, split-adjusted bars per symbol."""
    if symbols is not None:
        ticks = ticks.where(F.col("symbol").isin(*symbols))
    bars = adjusted_bars(ticks, exchanges, splits, "1D", extended=False, dedupe=dedupe)
    return last_n_bars(bars, n_bars).select(*BAR_COLS)


def _newest_sorted(bars: DataFrame, n_bars: int) -> DataFrame:
    # One series: a distributed top-k (TakeOrderedAndProject), then oldest first.
    return bars.orderBy(F.col("datetime").desc()).limit(n_bars).orderBy("datetime")


def get_hist(market: Market, symbol: str, exchange: str = "NSE", interval: str = "1D", n_bars: int = 10,
             fut_contract: int | None = None, extended_session: bool = False) -> DataFrame:
    """The last ``n_bars`` bars of one symbol, oldest first.

    Spot symbols are split-adjusted; a contract number (or a symbol ending in
    ``<n>!``) selects the continuous futures series of that depth.
    """
    if not isinstance(n_bars, int) or isinstance(n_bars, bool) or n_bars < 1:
        raise ValueError(f"n_bars must be a positive integer, got {n_bars!r}")
    code = check_code(interval)
    depth = None if fut_contract is None else str(fut_contract)
    qualified = market.spark.range(1).select(
        qualified_symbol(F.lit(symbol), F.lit(exchange), F.lit(depth).cast("string"))).first()[0]
    if qualified is None:
        raise ValueError(f"fut_contract must be a whole number, got {fut_contract!r}")
    fut = parse_future(qualified)
    if fut is not None:
        root, depth = fut
        return get_hist_future(market, root, depth, code, n_bars, extended_session)
    t = market.ticks.where(F.col("symbol") == qualified)
    bars = adjusted_bars(t, market.exchanges, market.splits, code, extended=extended_session)
    return _newest_sorted(bars, n_bars).select(*HIST_COLS)


def parse_future(qualified: str):
    """(root, depth) for a name ending in ``<digits>!`` (optional '-'), else None."""
    import re

    m = re.fullmatch(r"(.*?)(-?[0-9]+)!", qualified, flags=re.S)
    if not m:
        return None
    return m.group(1), int(m.group(2))


def future_bars(contract_ticks: DataFrame, contracts: DataFrame, exchanges: DataFrame, interval: str,
                depths=(1,), extended: bool | None = False, roots: list[str] | None = None,
                dedupe: bool = True) -> DataFrame:
    """Bars of continuous futures series at one interval, by series symbol."""
    if roots is not None:
        contract_ticks = contract_ticks.where(F.col("root").isin(*roots))
    t = continuous_futures(contract_ticks, contracts, exchanges, depths=depths, dedupe=dedupe)
    t = with_session(t)
    if extended is not None:
        t = t.where(F.col("session").isin(*kept_sessions(extended)))
    return resample_local(t, interval)


def get_hist_future(market: Market, root: str, depth: int, interval: str = "1D", n_bars: int = 10,
                    extended_session: bool = False) -> DataFrame:
    """The last ``n_bars`` bars of the depth-``depth`` series of ``root``, oldest first."""
    code = check_code(interval)
    if depth < 1:
        return market.spark.createDataFrame([], "datetime timestamp_ntz, symbol string, open double, "
                                                "high double, low double, close double, volume double")
    bars = future_bars(market.contract_ticks, market.contracts, market.exchanges, code, depths=(depth,),
                       extended=extended_session, roots=[root])
    return _newest_sorted(bars, n_bars).select(*HIST_COLS)


# How many series one task builds, about.
SERIES_IN_TASK = 32


def roll_minutes(minutes: DataFrame, specs: DataFrame) -> DataFrame:
    """Bars for many series at once, each a (symbol, interval, extended_session) of ``specs``, from minute bars.

    ``minutes`` carry their session, their exchange's ``open_min`` and the UTC times
    of their first and last tick. They fan out to the specs of their symbol whose
    session choice admits them, and are rolled up with scalar ordering keys, so the
    fan-out feeds a hash aggregate. The minutes of a symbol are brought together first:
    at most 1,440 a day, however busy it is. So neither their copies for each series
    nor the bars of a series are shuffled again. The more series, the more tasks build
    them, so a task needs no more memory for many than for few.

    If ``specs`` have ``n_bars``, only the newest bars of a series are sure to be there
    and whole, as many as the most that is asked of it. Minutes too old to be in one of
    them are left out, so a long past takes no memory. If ``minutes`` have a ``version``,
    the newest one of each minute counts.
    """
    limited = "n_bars" in specs.columns
    sp = specs.groupBy(F.col("symbol").alias("_sp_symbol"), F.col("interval").alias("_sp_interval"),
                       F.col("extended_session").alias("_sp_ext"))
    sp = sp.agg((F.max("n_bars") * most_minutes(F.col("_sp_interval")) if limited else F.lit(None)).alias("_sp_reach"))
    tasks = max(int(minutes.sparkSession.conf.get("spark.sql.shuffle.partitions")), sp.count() // SERIES_IN_TASK)
    near = minutes.repartition(tasks, "symbol")
    versions = [F.desc("version")] if "version" in minutes.columns else []
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("datetime"), *versions)
    if versions:
        near = near.withColumn("_newer", F.lag("datetime").over(newest_first))
        near = near.where(F.col("_newer").isNull() | (F.col("_newer") != F.col("datetime"))).drop("_newer")
    near = near.where(F.col("session").isin(*kept_sessions(True)))
    admitted = (F.col("session") == "regular") | F.col("_sp_ext")
    if limited:
        so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        near = near.withColumns({"_nth": F.count("*").over(so_far),
                                 "_nth_regular": F.count_if(F.col("session") == "regular").over(so_far)})
        admitted &= F.when(F.col("_sp_ext"), F.col("_nth")).otherwise(F.col("_nth_regular")) <= F.col("_sp_reach")
    j = near.join(sp, (F.col("symbol") == F.col("_sp_symbol")) & admitted)
    j = j.withColumn("_start", bar_start(F.col("datetime"), F.col("_sp_interval"), F.col("open_min")))
    return (j.groupBy("symbol", F.col("_sp_interval").alias("interval"),
                      F.col("_sp_ext").alias("extended_session"), F.col("_start").alias("datetime"))
            .agg(F.min_by("open", "first_ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "last_ts").alias("close"),
                 F.sum("volume").alias("volume")))


def series_minutes(t: DataFrame) -> DataFrame:
    """Minute bars per symbol and session (a session never splits a minute) from localized, labelled ticks.

    Raw ticks are shuffled once for them, however many series ask for a symbol.
    """
    return resample_local(t, "1", keys=("symbol", "session", "open_min"), keep_order_keys=True)


# The interval comes first, so that bars sorted by series can be written to a folder per interval as they are.
SERIES = ["interval", "symbol", "extended_session"]


def newest_for_requests(bars: DataFrame, valid: DataFrame) -> DataFrame:
    """For each request of ``valid``, the newest ``n_bars`` bars of its series, with its ``request_id``."""
    limits = valid.groupBy(*SERIES).agg(F.max("n_bars").alias("_max_n"))
    top = valid.agg(F.max("n_bars")).first()[0] or 0
    w = Window.partitionBy(*SERIES).orderBy(F.col("datetime").desc())
    ranked = bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.lit(int(top)))
    ranked = ranked.join(limits, SERIES).where(F.col("_rn") <= F.col("_max_n"))
    answers = ranked.join(valid.select("request_id", *SERIES, "n_bars"), SERIES).where(F.col("_rn") <= F.col("n_bars"))
    return answers.select("request_id", "symbol", "interval", "datetime", "open", "high", "low", "close", "volume")


def requested_bars(market: Market, series: DataFrame) -> DataFrame:
    """The bars of the wanted ``series`` (SERIES), each built once: all, or the newest ones if ``series`` have ``n_bars``.

    Spot series are split-adjusted; names ending in ``<n>!`` are continuous futures
    of depth n.
    """
    limit = [c for c in series.columns if c == "n_bars"]
    series = series.select(*SERIES, *limit, future_root(F.col("symbol")).alias("root"), future_depth(F.col("symbol")).alias("depth"))
    ticks = market.ticks.join(series.where("root is null").select("symbol").distinct(), "symbol", "left_semi")
    spot = session_ticks(ticks, market.exchanges, market.splits, extended=None)
    depths = series.where("root is not null").select("root", "depth").distinct()
    contract_ticks = market.contract_ticks.join(depths.select("root").distinct(), "root", "left_semi")
    futures = with_session(continuous_futures(contract_ticks, market.contracts, market.exchanges, series=depths))
    return roll_minutes(series_minutes(spot).unionByName(series_minutes(futures)), series)


def answer_requests(market: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, normalized) for a table of history requests.

    Requests are normalized and grouped into distinct series, each series is built
    once, its newest bars kept up to the largest limit asked of it, and every
    request takes its own limit.
    """
    from barspark.operators.requests import normalize_requests

    norm = normalize_requests(requests)
    valid = norm.where(F.col("error").isNull())
    return newest_for_requests(requested_bars(market, valid), valid), norm


def get_hist_many(market: Market, requests: DataFrame) -> DataFrame:
    """Every history request answered in one job: one row per bar of each answer."""
    answers, _ = answer_requests(market, requests)
    return answers.select("request_id", "symbol", "datetime", "open", "high", "low", "close", "volume")


def short_histories(market: Market, requests: DataFrame) -> DataFrame:
    """Valid requests whose answer has fewer bars than asked, with the count returned."""
    answers, norm = answer_requests(market, requests)
    counts = answers.groupBy("request_id").agg(F.count("*").alias("bars_returned"))
    valid = norm.where(F.col("error").isNull())
    j = valid.join(counts, "request_id", "left").withColumn(
        "bars_returned", F.coalesce(F.col("bars_returned"), F.lit(0)).cast("long"))
    return j.where(F.col("bars_returned") < F.col("n_bars")).select(
        "request_id", "symbol", "interval", "n_bars", "bars_returned")
