"""Stores fed from recorded responses: decoded bars, statuses and a merged bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.intervals import bar_start
from barspark.operators import captures as C
from barspark.operators.requests import normalize_requests
from barspark.operators.sessions import with_exchange
from barspark.operators.splits import attach_factor
from barspark.plans.history import requested_bars, roll_minutes, series_minutes, session_ticks
from barspark.plans.stores import read_back, upsert, write_table

STORE_COLS = ["symbol", "interval", "datetime", "open", "high", "low", "close", "volume", "capture_id"]


def _capture_days(captures: DataFrame) -> DataFrame:
    # A capture's storage day: the UTC date of its first chunk. It depends only
    # on the capture, so re-decoding a capture always lands in the same folder.
    return captures.groupBy("capture_id").agg(
        F.to_date(F.min("received_at")).alias("capture_date"),
        F.max("received_at").alias("capture_time"))


def decode_into(captures: DataFrame, out: str, compat: bool = False) -> None:
    """Decode captures into ``out/bars`` and ``out/status``, replacing earlier
    rows of the same captures (partitioned by capture day)."""
    series = C.capture_series(captures).cache()
    parsed = C.parse_series(series)
    bars = C.fill_missing_compat(parsed) if compat else C.fill_missing_bars(parsed)
    status = C.capture_status(captures, parsed=parsed, series=series)
    days = _capture_days(captures).select("capture_id", "capture_date")
    upsert(status.join(days, "capture_id"), f"{out}/status", ["capture_id"], ["capture_date"])
    # Replace by capture: every stored bar of a re-decoded capture goes.
    upsert(bars.join(days, "capture_id"), f"{out}/bars", ["capture_id"], ["capture_date"], replaced=days)
    series.unpersist()


def captured_bar_winners(captures: DataFrame) -> DataFrame:
    """Per (symbol, interval, datetime), the bar of the latest capture.

    A capture's time is its largest received_at; ties go to the larger
    capture_id, then the larger element position.
    """
    bars = C.fill_missing_bars(C.parse_bars(captures))
    times = _capture_days(captures).select("capture_id", "capture_time")
    b = bars.join(times, "capture_id")
    order = F.struct("capture_time", "capture_id", "pos")
    vals = F.struct("open", "high", "low", "close", "volume", "capture_id")
    w = b.groupBy("symbol", "interval", "datetime").agg(F.max_by(vals, order).alias("v"))
    return w.select("symbol", "interval", "datetime", "v.open", "v.high", "v.low", "v.close", "v.volume",
                    "v.capture_id")


def merge_captured_bars(captures: DataFrame, out: str):
    """Merge the bars of ``captures`` into the store at ``out``.

    The store is keyed by (symbol, interval, datetime) and partitioned by
    interval and bar day. The merge keeps, per key, the row with the latest
    (capture time, capture_id, pos), so merging captures one at a time in
    any order, all at once, or twice gives the same store.
    """
    bars = C.fill_missing_bars(C.parse_bars(captures))
    times = _capture_days(captures).select("capture_id", "capture_time")
    b = bars.join(times, "capture_id").withColumn("bar_date", F.to_date("datetime"))
    b = b.select(*STORE_COLS, "capture_time", "pos", "bar_date")
    return upsert(b, out, ["symbol", "interval", "datetime"], ["interval", "bar_date"],
                  prefer=["capture_time", "capture_id", "pos"])


def merge_bar_versions(captures: DataFrame, out: str):
    """Merge the bars of ``captures`` into the table of bar versions at ``out/versions``.

    A version lasts from the first capture with its values to the first later one
    with others. Which captures agreed with a version matters as soon as an older
    capture arrives between them, so ``out/seen`` keeps each bar as each capture had
    it. Versions are derived anew for the days that new bars fall on. So captures
    may come in any order, and more than once.
    """
    bars = C.fill_missing_bars(C.parse_bars(captures))
    times = _capture_days(captures).select("capture_id", "capture_time")
    new = bars.join(times, "capture_id").withColumn("bar_date", F.to_date("datetime")).select(
        *STORE_COLS, "capture_time", "pos", "bar_date").checkpoint()
    folders = ["interval", "bar_date"]
    schema = upsert(new, f"{out}/seen", ["symbol", "interval", "datetime", "capture_time"], folders,
                    prefer=["capture_id", "pos"])
    touched = F.broadcast(new.select(*folders).distinct())
    seen = read_back(captures.sparkSession, f"{out}/seen", schema)
    seen = seen.join(touched, (seen["interval"] == touched["interval"])
                     & seen["bar_date"].eqNullSafe(touched["bar_date"]), "left_semi")
    by_time = Window.partitionBy("symbol", "interval", "datetime").orderBy("capture_time")
    values = F.struct("open", "high", "low", "close", "volume")
    began = seen.withColumn("same", values.eqNullSafe(F.lag(values).over(by_time))).where(~F.col("same"))
    versions = began.withColumn("valid_to", F.lead("capture_time").over(by_time)).select(
        *STORE_COLS, F.col("capture_time").alias("valid_from"), "valid_to", "bar_date")
    return write_table(versions, f"{out}/versions", folders)


def restated_bars(captures: DataFrame, exchanges: DataFrame, splits: DataFrame) -> DataFrame:
    """The archive of ``captured_bar_winners`` in today's units, with the ``factor`` of each bar.

    A download is adjusted for the splits before it. So the splits that count are
    those after the local date of the download, whatever the time of the bar: the
    date on which its capture's last chunk was received.
    """
    times = _capture_days(captures).select("capture_id", "capture_time")
    bars = with_exchange(captured_bar_winners(captures).join(times, "capture_id"), exchanges, ts_col="capture_time")
    bars = attach_factor(bars.withColumn("download_date", F.to_date("local_ts")), splits, date_col="download_date")
    prices = [(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return bars.select("symbol", "interval", "datetime", *prices, (F.col("volume") * F.col("factor")).alias("volume"),
                       "capture_id", "factor")


def newest_stretches(captures: DataFrame) -> DataFrame:
    """Per (symbol, interval), the first bar time (``since``) of the newest stretch without holes.

    A download has no holes between its first and last bar, so downloads whose spans
    meet, directly or through others, form one stretch.
    """
    spans = C.fill_missing_bars(C.parse_bars(captures)).groupBy("symbol", "interval", "capture_id").agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")).where(F.col("first").isNotNull())
    earlier = Window.partitionBy("symbol", "interval").orderBy("first", "last", "capture_id").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = spans.withColumn("reached", F.max("last").over(earlier))
    starts = reached.where(F.col("reached").isNull() | (F.col("first") > F.col("reached")))
    return starts.groupBy("symbol", "interval").agg(F.max("first").alias("since"))


def archive_history(captures: DataFrame, exchanges: DataFrame, splits: DataFrame,
                    requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers to history requests from the archive of downloads alone, and the requests that need a download.

    An answer never reaches across a hole between downloads; ``complete`` says whether
    it has all bars asked for. Downloads hold the regular session, so requests for
    extended hours stay unanswered. The second table holds all valid requests
    without a complete answer, with the number of bars found.
    """
    valid = normalize_requests(requests).where(F.col("error").isNull())
    newest = Window.partitionBy("symbol", "interval").orderBy(F.desc("datetime"))
    bars = restated_bars(captures, exchanges, splits).join(newest_stretches(captures), ["symbol", "interval"])
    bars = bars.where(F.col("datetime") >= F.col("since")).withColumn("nth", F.row_number().over(newest))
    held = bars.groupBy("symbol", "interval").agg(F.count("*").alias("held"))
    regular = F.when(~F.col("extended_session"), F.col("held"))
    asked = valid.join(held, ["symbol", "interval"], "left").withColumn("held", F.coalesce(regular, F.lit(0)))
    complete = F.col("held") >= F.col("n_bars")
    answers = asked.where("held > 0").join(bars, ["symbol", "interval"]).where(F.col("nth") <= F.col("n_bars")).select(
        "request_id", "symbol", "datetime", "open", "high", "low", "close", "volume", complete.alias("complete"))
    return answers, asked.where(~complete).select(
        "request_id", "symbol", "interval", "n_bars", "extended_session", F.col("held").alias("bars_found"))


def catch_up_requests(market, captures: DataFrame, most_bars: int = 5000) -> DataFrame:
    """Per archived (symbol, interval) with holes, the request for newest bars that fills them.

    The archive is compared with the bars that were traded, from its earliest bar
    on. A traded bar is covered if an archived one falls into its period; the last
    bar of a download was still forming and covers nothing. A request returns the
    newest bars, so it must reach back from the newest traded bar to the first hole:
    ``n_bars``. ``one_request`` says whether one download of ``most_bars`` is enough.
    """
    last = C.fill_missing_bars(C.parse_bars(captures)).groupBy("capture_id").agg(F.max("datetime").alias("last"))
    archived = with_exchange(captured_bar_winners(captures).join(last, "capture_id"), market.exchanges, ts_col="datetime")
    period = bar_start(F.col("local_ts"), F.col("interval"), F.col("open_min"))
    archived = archived.select("symbol", "interval", period.alias("datetime"), (F.col("datetime") < F.col("last")).alias("done"))
    covered = archived.groupBy("symbol", "interval", "datetime").agg(F.bool_or("done").alias("done"))
    # Kept, as several steps start from it and captures are slow to decode.
    series = covered.groupBy("symbol", "interval").agg(F.min("datetime").alias("from")).checkpoint()

    wanted = series.select("symbol", "interval", F.lit(False).alias("extended_session"))
    traded = requested_bars(market, wanted).select("symbol", "interval", "datetime")
    traded = traded.join(series, ["symbol", "interval"]).where(F.col("datetime") >= F.col("from"))
    traded = traded.join(covered, ["symbol", "interval", "datetime"], "left")
    needed = ~F.coalesce("done", F.lit(False))
    holes = traded.where(needed).groupBy("symbol", "interval").agg(
        F.min("datetime").alias("first_needed"), F.count("*").alias("missing"))
    reach = traded.join(holes, ["symbol", "interval"]).where(F.col("datetime") >= F.col("first_needed"))
    return (reach.groupBy("symbol", "interval", "first_needed", "missing").agg(F.count("*").alias("n_bars"))
            .withColumn("one_request", F.col("n_bars") <= most_bars))


def reconcile(market, vendor: DataFrame) -> DataFrame:
    """Vendor bars against regular-session, split-adjusted bars from own ticks.

    Vendor times are UTC and are moved to exchange-local time first. Own bars
    are built only for the vendor's (symbol, interval) pairs and kept between
    each pair's first and last vendor bar. A full outer join on (symbol,
    interval, datetime) reports presence, closes, volumes and a match flag
    (all five values within relative 1e-9).
    """
    v = with_exchange(vendor, market.exchanges, ts_col="datetime")
    v = v.select("symbol", "interval", F.col("local_ts").alias("datetime"), "open", "high", "low", "close",
                 "volume")
    # Kept, as several steps start from it and captures are slow to decode.
    pairs = v.groupBy("symbol", "interval").agg(
        F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi")).checkpoint()
    specs = pairs.select("symbol", "interval", F.lit(False).alias("extended_session"))
    syms = (pairs.select("symbol").distinct())
    t = session_ticks(market.ticks.join(syms, "symbol", "left_semi"), market.exchanges, market.splits,
                      extended=None)
    own = roll_minutes(series_minutes(t), specs).drop("extended_session")
    own = own.join((pairs), ["symbol", "interval"])
    own = own.where((F.col("datetime") >= F.col("_lo")) & (F.col("datetime") <= F.col("_hi"))).drop("_lo", "_hi")
    a = v.select("symbol", "interval", "datetime", *[F.col(c).alias("v_" + c) for c in
                                                      ["open", "high", "low", "close", "volume"]])
    b = own.select("symbol", "interval", "datetime", *[F.col(c).alias("t_" + c) for c in
                                                        ["open", "high", "low", "close", "volume"]],
                   F.lit(True).alias("_own"))
    a = a.withColumn("_vendor", F.lit(True))
    j = a.join(b, ["symbol", "interval", "datetime"], "full_outer")

    def close_enough(c):
        x, y = F.col("v_" + c), F.col("t_" + c)
        return F.coalesce((x == y) | (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y))), F.lit(False))

    match = F.col("_vendor").isNotNull() & F.col("_own").isNotNull()
    for c in ["open", "high", "low", "close", "volume"]:
        match = match & close_enough(c)
    return j.select(
        "symbol", "interval", "datetime",
        F.col("_vendor").isNotNull().alias("in_vendor"), F.col("_own").isNotNull().alias("in_ticks"),
        F.col("v_close").alias("vendor_close"), F.col("t_close").alias("tick_close"),
        F.col("v_volume").alias("vendor_volume"), F.col("t_volume").alias("tick_volume"),
        F.coalesce(match, F.lit(False)).alias("match"))
