"""Runnable jobs over a folder of market tables.

Each function takes a session and the folder holding the tables
(``ticks.parquet``, ``exchanges.parquet`` and so on), runs one job over the
whole tables and returns its result as a DataFrame. Jobs that keep a store
write it under a fresh folder in the cluster's shared checkpoint folder and
return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barspark.operators import bars as B
from barspark.operators import sessions as S
from barspark.plans import history as H
from barspark.plans.stores import read_back, write_table
from barspark.session import apply_job_settings, new_location
from barspark.sources.tables import Market


def _market(spark: SparkSession, data_dir: str) -> Market:
    apply_job_settings(spark)
    return Market(spark, data_dir)


# ---------------------------------------------------------------- bars

def bucket_ticks(spark: SparkSession, data_dir: str, interval: str = "1H") -> DataFrame:
    """Every tick tagged with its local time and the start of its bar."""
    m = _market(spark, data_dir)
    return B.bucket_ticks(m.ticks, m.exchanges, interval)


def intraday_bars(spark: SparkSession, data_dir: str, interval: str = "15") -> DataFrame:
    """Bars for every symbol at one intraday interval, anchored at each exchange's open."""
    m = _market(spark, data_dir)
    return B.resample_ticks(m.ticks, m.exchanges, B.intraday_only(interval))


def minute_bars(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One-minute bars for every symbol, stored partitioned by local date.

    The store keeps the UTC times of each bar's first and last tick so that
    coarser bars rolled up from it order open and close exactly.
    """
    m = _market(spark, data_dir)
    out = out or new_location(spark, "minute_bars")
    bars = B.resample_ticks(m.ticks, m.exchanges, "1", keep_order_keys=True)
    schema = write_table(bars.withColumn("bar_date", F.to_date("datetime")), out, ["bar_date"])
    return read_back(spark, out, schema).select(*B.BAR_COLS)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per symbol by exchange-local calendar day, all sessions, unadjusted."""
    m = _market(spark, data_dir)
    return B.resample_ticks(m.ticks, m.exchanges, "1D")


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars per symbol, weeks starting Monday 00:00 local."""
    m = _market(spark, data_dir)
    return B.resample_ticks(m.ticks, m.exchanges, "1W")


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars per symbol by local calendar month."""
    m = _market(spark, data_dir)
    return B.resample_ticks(m.ticks, m.exchanges, "1M")


def rollup_bars(spark: SparkSession, data_dir: str, target: str = "1H") -> DataFrame:
    """A coarser intraday interval served from one-minute bars instead of ticks."""
    m = _market(spark, data_dir)
    minute = B.resample_ticks(m.ticks, m.exchanges, "1", keep_order_keys=True)
    return B.rollup_bars(minute, m.exchanges, "1", B.intraday_only(target)).select(*B.BAR_COLS)


def rollup_daily_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly bars rolled up from daily bars."""
    m = _market(spark, data_dir)
    daily = B.resample_ticks(m.ticks, m.exchanges, "1D").cache()
    weekly = B.rollup_bars(daily, m.exchanges, "1D", "1W").withColumn("interval", F.lit("1W"))
    monthly = B.rollup_bars(daily, m.exchanges, "1D", "1M").withColumn("interval", F.lit("1M"))
    return weekly.unionByName(monthly).select("symbol", "interval", *B.BAR_COLS[1:])


def last_n_bars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` newest daily bars of every symbol."""
    m = _market(spark, data_dir)
    return B.last_n_bars(B.resample_ticks(m.ticks, m.exchanges, "1D"), n)


def all_interval_bars(spark: SparkSession, data_dir: str, out: str | None = None,
                      codes=None) -> DataFrame:
    """Bars at all thirteen intervals in one job, stored partitioned by interval.

    A rerun that rebuilds only some codes overwrites only those partitions.
    """
    m = _market(spark, data_dir)
    out = out or new_location(spark, "all_interval_bars")
    kwargs = {} if codes is None else {"codes": codes}
    bars = B.all_interval_bars(m.ticks, m.exchanges, **kwargs)
    schema = write_table(bars, out, ["interval"], move=False)
    return read_back(spark, out, schema).select("interval", *B.BAR_COLS)


# ------------------------------------------------------------- history

def daily_history(spark: SparkSession, data_dir: str, out: str | None = None,
                  n_bars: int = 1460) -> DataFrame:
    """The newest 1,460 daily regular-session split-adjusted bars of every symbol,
    stored partitioned by symbol."""
    m = _market(spark, data_dir)
    out = out or new_location(spark, "daily_history")
    result = H.daily_history(m.ticks, m.exchanges, m.splits, n_bars)
    schema = write_table(result.withColumn("part_symbol", F.col("symbol")), out, ["part_symbol"], spread=[])
    return read_back(spark, out, schema).select(*B.BAR_COLS)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of the 1,460-bar history against their 0-based bar number."""
    m = _market(spark, data_dir)
    return B.close_series(H.daily_history(m.ticks, m.exchanges, m.splits, 1460))


def get_hist(spark: SparkSession, data_dir: str, symbol: str = "ZORAUSD", exchange: str = "QBIT",
             interval: str = "1H", n_bars: int = 1000, extended_session: bool = False) -> DataFrame:
    """One history request: the last N split-adjusted bars of one symbol."""
    m = _market(spark, data_dir)
    return H.get_hist(m, symbol, exchange, interval, n_bars, extended_session=extended_session)


def get_hist_extended(spark: SparkSession, data_dir: str, exchange: str = "VELA", interval: str = "1H",
                      n_bars: int = 500) -> DataFrame:
    """The last 500 hourly bars, extended hours included, of the busiest stock of one exchange.

    The busiest symbol is the one with the most distinct valid trades (ties to
    the smaller name), found by an aggregate over that exchange's ticks.
    """
    m = _market(spark, data_dir)
    t = B.valid_ticks(m.ticks.where(F.col("symbol").startswith(exchange + ":")))
    top = (t.groupBy("symbol").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("symbol")).limit(1).collect())
    if not top:
        return H._newest_sorted(spark.createDataFrame([], B.BARS_SCHEMA_DDL), n_bars)
    return H.get_hist(m, top[0]["symbol"], exchange, interval, n_bars, extended_session=True)


def get_hist_future(spark: SparkSession, data_dir: str, depth: int = 1, interval: str = "1H",
                    n_bars: int = 1000) -> DataFrame:
    """Continuous-futures history of the alphabetically first root in the contract table."""
    m = _market(spark, data_dir)
    first = m.contracts.agg(F.min("root")).first()[0]
    return H.get_hist_future(m, first, depth, interval, n_bars)


def get_hist_many(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every logged history request answered in one job.

    Answers are stored partitioned by interval; invalid requests go to a
    separate table with their error.
    """
    from barspark.operators.requests import normalize_requests

    m = _market(spark, data_dir)
    out = out or new_location(spark, "get_hist_many")
    answers, _ = H.answer_requests(m, m.requests)
    schema = write_table(answers, f"{out}/answers", ["interval"], move=False)
    invalid = normalize_requests(m.requests).where(F.col("error").isNotNull())
    write_table(invalid.join(m.requests.select("request_id", F.col("symbol").alias("raw_symbol")), "request_id"),
                f"{out}/invalid")
    return read_back(spark, f"{out}/answers", schema).select(
        "request_id", "symbol", "datetime", "open", "high", "low", "close", "volume")


def short_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests that would return fewer bars than they ask for."""
    m = _market(spark, data_dir)
    return H.short_histories(m, m.requests)


def serve_history(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-20 00:00:00",
                  out: str | None = None) -> DataFrame:
    """Every logged history request answered from a bar store: built from the ticks received by
    ``cutoff``, then brought up to date with those that arrived since."""
    from barspark.plans import history_store as store

    m = _market(spark, data_dir)
    out = out or new_location(spark, "history_store")
    ticks = store.all_ticks(m.ticks, m.contract_ticks)
    early = F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
    store.build_history_store(ticks.where(early), m.exchanges, out)
    store.refresh_history_store(ticks, ticks.where(~early), m.exchanges, out)
    return store.serve_history(m, m.requests, out)


# ------------------------------------------------------- sessions, splits

def to_exchange_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick with its exchange-local wall-clock time."""
    m = _market(spark, data_dir)
    return S.to_exchange_time(m.ticks, m.exchanges)


def label_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick labelled regular, extended or closed."""
    m = _market(spark, data_dir)
    return S.label_sessions(m.ticks, m.exchanges)


def extended_session_bars(spark: SparkSession, data_dir: str, interval: str = "1H") -> DataFrame:
    """Hourly bars over regular and extended hours, unadjusted."""
    m = _market(spark, data_dir)
    return H.adjusted_bars(m.ticks, m.exchanges, None, interval, extended=True)


def session_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, volume and NULL sizes per symbol, local day and session."""
    m = _market(spark, data_dir)
    return S.session_volume_summary(m.ticks, m.exchanges)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and local day, the stretches of the regular session without a trade."""
    m = _market(spark, data_dir)
    return S.session_gaps(m.ticks, m.exchanges)


def adjust_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks restated in post-split units."""
    from barspark.operators.splits import adjust_splits as adjust

    m = _market(spark, data_dir)
    return adjust(m.ticks, m.exchanges, m.splits)


def split_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative split factor ranges per symbol."""
    from barspark.operators.splits import split_factors as factors

    m = _market(spark, data_dir)
    return factors(m.splits)


def validate_splits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each distinct split announcement with its problem; problems go to a quarantine table."""
    from barspark.operators.splits import validate_splits as validate

    m = _market(spark, data_dir)
    out = out or new_location(spark, "split_quarantine")
    checked = validate(m.splits, m.listings).cache()
    write_table(checked.where(F.col("problem") != "ok"), out)
    return checked


def adjusted_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of split-adjusted ticks, all sessions."""
    m = _market(spark, data_dir)
    return H.adjusted_bars(m.ticks, m.exchanges, m.splits, "1D", extended=None)


def daily_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-session daily closes with their change from the previous bar."""
    from barspark.operators.quotes import daily_change_series as changes

    m = _market(spark, data_dir)
    return changes(m.ticks, m.exchanges, m.splits)


def return_correlations(spark: SparkSession, data_dir: str, min_days: int = 20) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    from barspark.operators.correlations import return_correlations as correlate

    return correlate(daily_change_series(spark, data_dir), min_days)


def quote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quote per symbol with the 23 quote fields."""
    from barspark.operators.quotes import quote_snapshot as snapshot

    m = _market(spark, data_dir)
    return snapshot(m.ticks, m.exchanges, m.splits, m.listings)


def quote_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-12-15 12:00:00") -> DataFrame:
    """The quote snapshot as it stood at a past UTC instant."""
    from barspark.operators.quotes import quote_snapshot as snapshot

    m = _market(spark, data_dir)
    return snapshot(m.ticks, m.exchanges, m.splits, m.listings, as_of=as_of)


# ------------------------------------------------------------- futures

def continuous_futures(spark: SparkSession, data_dir: str, depth: int = 1) -> DataFrame:
    """Futures ticks of the depth-n continuous series of every root."""
    from barspark.operators.futures import continuous_futures as stitch

    m = _market(spark, data_dir)
    t = stitch(m.contract_ticks, m.contracts, m.exchanges, depths=(depth,))
    if depth < 1:
        t = t.where(F.lit(False))
    return t.select("symbol", "root", "contract_id", "seq", "ts", "price", "size")


def roll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contract backs the front and second series on which dates."""
    from barspark.operators.futures import roll_schedule as schedule

    m = _market(spark, data_dir)
    return schedule(m.contracts, (1, 2))


def continuous_future_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily regular-session bars of the front and second series of every root."""
    m = _market(spark, data_dir)
    return H.future_bars(m.contract_ticks, m.contracts, m.exchanges, "1D", depths=(1, 2), extended=False)


def expired_contract_ticks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Futures ticks on expired, unknown or misfiled contracts, written to a quarantine table."""
    from barspark.operators.futures import expired_contract_ticks as flag

    m = _market(spark, data_dir)
    out = out or new_location(spark, "contract_tick_quarantine")
    write_table(flag(m.contract_ticks, m.contracts, m.exchanges), out)
    return read_back(spark, out)


# ------------------------------------------------------------ requests

def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """History requests with defaults, codes, qualified symbols and errors."""
    from barspark.operators.requests import normalize_requests as normalize

    return normalize(_market(spark, data_dir).requests)


def qualify_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's qualified symbol."""
    from barspark.operators.requests import qualify_symbols as qualify_all

    return qualify_all(_market(spark, data_dir).requests)


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with listing attributes and a known flag."""
    from barspark.operators.requests import resolve_symbols as resolve

    m = _market(spark, data_dir)
    return resolve(m.requests, m.listings, m.contracts)


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested symbols nothing knows, with request counts."""
    from barspark.operators.requests import unknown_symbols as unknown

    m = _market(spark, data_dir)
    return unknown(m.requests, m.listings, m.contracts)


def suggest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols that callers probably meant by the symbols nothing knows."""
    from barspark.operators.suggestions import suggest_symbols as suggest

    return suggest(unknown_symbols(spark, data_dir), _market(spark, data_dir).listings)


def request_errors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Requests that cannot be answered, written to a quarantine table."""
    from barspark.operators.requests import request_errors as errors

    m = _market(spark, data_dir)
    out = out or new_location(spark, "request_quarantine")
    write_table(errors(m.requests, m.listings, m.contracts), out)
    return read_back(spark, out)


# -------------------------------------------------------------- search

def symbol_search(spark: SparkSession, data_dir: str, text: str = "zor", exchange: str = "") -> DataFrame:
    """Ranked listing matches for one search text."""
    from barspark.operators.search import symbol_search as search

    return search(_market(spark, data_dir).listings, text, exchange)


def search_many(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every logged search answered in one job, stored by search_id."""
    from barspark.operators.search import search_many as run_all

    m = _market(spark, data_dir)
    out = out or new_location(spark, "search_results")
    res = run_all(m.searches, m.listings)
    # Unlike a repartition, this deals many answers to more tasks, so that none has to sort them all.
    write_table(res.hint("rebalance", "search_id").sortWithinPartitions("search_id", "rank"), out)
    return read_back(spark, out)


def parse_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded search replies as one row per hit."""
    from barspark.operators.search import parse_search_results as parse

    return parse(_market(spark, data_dir).search_responses)


def search_hits_vs_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded hits per search and whether the listing knows them."""
    from barspark.operators.search import search_hits_vs_listings as check

    m = _market(spark, data_dir)
    return check(m.search_responses, m.listings)


# ------------------------------------------------------------ captures

def trim_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded chunks up to the first completion chunk."""
    from barspark.operators.captures import trim_captures as trim

    return trim(_market(spark, data_dir).captures)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded chunks split into framed messages."""
    from barspark.operators.captures import decode_messages as decode

    return decode(_market(spark, data_dir).captures)


def parse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bar elements of each recorded response."""
    from barspark.operators.captures import parse_bars as parse

    return parse(_market(spark, data_dir).captures)


def fill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded bars repaired by the default rule."""
    from barspark.operators import captures as C

    return C.fill_missing_bars(C.parse_bars(_market(spark, data_dir).captures))


def fill_missing_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded bars repaired by the compatibility rule."""
    from barspark.operators import captures as C

    return C.fill_missing_compat(C.parse_bars(_market(spark, data_dir).captures))


def capture_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per recorded response."""
    from barspark.operators.captures import capture_status as status

    return status(_market(spark, data_dir).captures)


def capture_chunk_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery faults per recorded response."""
    from barspark.operators.captures import capture_chunk_anomalies as anomalies

    return anomalies(_market(spark, data_dir).captures)


def decode_captures(spark: SparkSession, data_dir: str, out: str | None = None, compat: bool = False) -> DataFrame:
    """Decode every recorded response into a bar table and a status table.

    Both tables are keyed by capture; a rerun replaces the rows of the
    captures it decodes and never duplicates them.
    """
    from barspark.plans.captures_store import decode_into

    m = _market(spark, data_dir)
    out = out or new_location(spark, "decoded_captures")
    decode_into(m.captures, out, compat=compat)
    from barspark.operators.captures import BAR_COLS as CAPTURE_BAR_COLS
    return read_back(spark, f"{out}/bars").select(*CAPTURE_BAR_COLS)


def upsert_captured_bars(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge bars of all recorded responses into one store, newest response winning."""
    from barspark.plans.captures_store import STORE_COLS, merge_captured_bars

    m = _market(spark, data_dir)
    out = out or new_location(spark, "captured_bar_store")
    schema = merge_captured_bars(m.captures, out)
    return read_back(spark, out, schema).select(*STORE_COLS)


def reconcile_captured_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars from recorded responses against bars built from own ticks."""
    from barspark.plans.captures_store import captured_bar_winners, reconcile

    m = _market(spark, data_dir)
    return reconcile(m, captured_bar_winners(m.captures))


def captured_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of each quote field per symbol, from the updates in recorded responses."""
    from barspark.operators.captures import captured_quotes as fold

    return fold(_market(spark, data_dir).captures)


def restate_captured_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of recorded bars, restated for the splits that followed each download."""
    from barspark.plans.captures_store import restated_bars

    m = _market(spark, data_dir)
    return restated_bars(m.captures, m.exchanges, m.splits)


def archive_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Answer history requests from past downloads, and store the list of downloads still to make."""
    from barspark.plans.captures_store import archive_history as answer

    m = _market(spark, data_dir)
    out = out or new_location(spark, "archive_history")
    answers, downloads = answer(m.captures, m.exchanges, m.splits, m.requests)
    write_table(downloads, f"{out}/downloads")
    return answers


def captured_bar_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each recorded bar with the time it was current, for tests on the archive as it stood."""
    from barspark.plans.captures_store import STORE_COLS, merge_bar_versions

    m = _market(spark, data_dir)
    out = out or new_location(spark, "captured_bar_versions")
    schema = merge_bar_versions(m.captures, out)
    return read_back(spark, f"{out}/versions", schema).select(*STORE_COLS, "valid_from", "valid_to")


def catch_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the newest bars to download per archived series so that its archive has no holes."""
    from barspark.plans.captures_store import catch_up_requests as plan

    m = _market(spark, data_dir)
    return plan(m, m.captures)


# ------------------------------------------------------- tick quality

def ingest_ticks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load raw ticks into a clean table partitioned by trade date, with a quarantine."""
    from barspark.plans.ingest import ingest

    m = _market(spark, data_dir)
    out = out or new_location(spark, "tick_store")
    ingest(m.ticks, f"{out}/clean", f"{out}/quarantine")
    return read_back(spark, f"{out}/clean").select(
        "symbol", "ts", "seq", "price", "size", "received_at", F.col("trade_date").cast("date"))


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redelivered feed sequence number."""
    from barspark.operators.quality import duplicate_ticks as dups

    return dups(_market(spark, data_dir).ticks)


def late_ticks(spark: SparkSession, data_dir: str, lateness_seconds: float = 600.0) -> DataFrame:
    """Ticks that arrived later than the allowed delay."""
    from barspark.operators.quality import late_ticks as late

    return late(_market(spark, data_dir).ticks, lateness_seconds)


def symbol_history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far back each symbol's ticks go and on how many local days it traded."""
    from barspark.operators.quality import symbol_history_span as span

    m = _market(spark, data_dir)
    return span(m.ticks, m.exchanges)


def hot_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most traded symbols with their trade counts."""
    from barspark.operators.quality import hot_symbols

    return hot_symbols(_market(spark, data_dir).ticks, 10)


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct traded symbols per UTC day."""
    from barspark.operators.quality import active_symbols

    return active_symbols(_market(spark, data_dir).ticks)


def tick_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per symbol and UTC day."""
    from barspark.operators.quality import tick_price_quantiles

    return tick_price_quantiles(_market(spark, data_dir).ticks)


def refresh_bars_for_late_ticks(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-20 00:00:00",
                                out: str | None = None) -> DataFrame:
    """Build daily bars from ticks received by ``cutoff``, then rebuild and merge
    only the bars that later ticks touch; report which rows changed."""
    from barspark.plans.refresh import build_then_refresh

    m = _market(spark, data_dir)
    out = out or new_location(spark, "daily_bar_store")
    return build_then_refresh(m, cutoff, out)


def refresh_all_interval_bars(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-20 00:00:00",
                              out: str | None = None) -> DataFrame:
    """Bars at all thirteen intervals built from ticks received by ``cutoff``, then only those that
    later ticks touch built anew; report which."""
    from barspark.plans.refresh import build_then_refresh_intervals

    m = _market(spark, data_dir)
    return build_then_refresh_intervals(m, cutoff, out or new_location(spark, "interval_bar_store"))


# ----------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_location(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _stream_source(data_dir: str, table: str) -> str:
    """Where a stream finds the files of ``table``, be it one file or a folder of them.

    A pattern, since a stream takes a single file in no other way.
    """
    return f"{data_dir}/{{{table}}}.parquet"


def stream_ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table read as a file stream into the clean table and quarantine."""
    from barspark.streaming.jobs import stream_ingest_ticks as run

    _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_ingest_ticks")
    run(spark, _stream_source(data_dir, "ticks"), f"{out}/clean", f"{out}/quarantine", ckpt)
    return read_back(spark, f"{out}/clean").select(
        "symbol", "ts", "seq", "price", "size", "received_at", F.col("trade_date").cast("date"))


def stream_bars(spark: SparkSession, data_dir: str, interval: str = "5", lateness_seconds: float = 600.0) -> DataFrame:
    """Five-minute UTC bars kept from the tick stream, late ticks dropped."""
    from barspark.streaming.jobs import stream_bars as run

    _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_bars")
    run(spark, _stream_source(data_dir, "ticks"), out, ckpt, interval, lateness_seconds, flush_at_end=True)
    return read_back(spark, out).select(*B.BAR_COLS)


def stream_contract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-minute UTC bars of every root's front series from the futures tick stream."""
    from barspark.streaming.jobs import stream_contract_bars as run

    m = _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_contract_bars")
    run(spark, _stream_source(data_dir, "contract_ticks"), m.contracts, m.exchanges, out, ckpt, flush_at_end=True)
    return read_back(spark, out).select(*B.BAR_COLS)


def stream_late_tick_counts(spark: SparkSession, data_dir: str, lateness_seconds: float = 600.0) -> DataFrame:
    """Per symbol and UTC day, ticks the streaming bar job drops as too late."""
    from barspark.streaming.jobs import late_tick_counts
    from barspark.streaming.jobs import stream_late_tick_counts as run

    _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_late_tick_counts")
    run(spark, _stream_source(data_dir, "ticks"), out, ckpt, lateness_seconds)
    counts = late_tick_counts(spark, out)
    if counts is None:
        return spark.createDataFrame([], "symbol string, trade_date date, late long, max_delay_seconds double")
    return counts.drop("version")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live last-price table per symbol maintained from the tick stream."""
    from barspark.streaming.jobs import latest_quotes
    from barspark.streaming.jobs import stream_latest_quotes as run

    m = _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_latest_quotes")
    run(spark, _stream_source(data_dir, "ticks"), m.exchanges, out, ckpt)
    return latest_quotes(spark, out).select("symbol", "lp", "lp_time", "trade_date", "trades", "volume")


def stream_captures(spark: SparkSession, data_dir: str, idle_seconds: float = 5.0) -> DataFrame:
    """Recorded chunks decoded as they stream in, each capture once."""
    from barspark.operators.captures import BAR_COLS as CAPTURE_BAR_COLS
    from barspark.streaming.captures import stream_captures as run

    _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "stream_captures")
    run(spark, _stream_source(data_dir, "captures"), out, ckpt, idle_seconds, flush_at_end=True)
    return read_back(spark, f"{out}/bars").select(*CAPTURE_BAR_COLS)


def capture_idle_timeouts(spark: SparkSession, data_dir: str, idle_seconds: float = 5.0) -> DataFrame:
    """Captures the streaming decoder closed by its idle timeout, with what they yielded.

    One row per such capture: chunks buffered, bars decoded and status.
    """
    from barspark.streaming.captures import stream_captures as run

    _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "capture_idle_timeouts")
    run(spark, _stream_source(data_dir, "captures"), out, ckpt, idle_seconds, flush_at_end=True)
    closures = read_back(spark, f"{out}/closures").where(F.col("closed_by") == "idle")
    status = read_back(spark, f"{out}/status").select("capture_id", "bars", "status")
    return closures.join(status, "capture_id", "left").select(
        "capture_id", "symbol", "interval", "chunks", F.coalesce("bars", F.lit(0)).alias("bars"), "status")


def live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers to every logged history request, kept current while both tick tables stream in."""
    from barspark.streaming.history import live_answers
    from barspark.streaming.history import live_history as run

    m = _market(spark, data_dir)
    out, ckpt = _stream_dirs(spark, "live_history")
    run(m, m.requests, _stream_source(data_dir, "ticks"), _stream_source(data_dir, "contract_ticks"), out, ckpt)
    return live_answers(spark, out)


# -------------------------------------------------------------- files

def load_capture_dumps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read a folder of ``<capture_id>.txt`` dumps into one row per chunk and
    store them in the captures schema."""
    from barspark.sources.files import as_captures, read_capture_dumps

    out = out or new_location(spark, "loaded_captures")
    chunks = read_capture_dumps(spark, folder)
    write_table(as_captures(chunks), out)
    return read_back(spark, out).select("capture_id", "seq", "chunk")


def load_tick_files(spark: SparkSession, path: str, mapping: dict[str, str],
                    symbols: list[str] | None = None) -> DataFrame:
    """Ticks from foreign CSV files in the standard schema, optionally for chosen symbols."""
    from barspark.sources.files import read_tick_csv

    return read_tick_csv(spark, path, mapping, symbols)
