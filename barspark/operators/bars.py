"""Open/high/low/close/volume bars: resampling, rollups and limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barspark.functions.intervals import CODES, INTRADAY_MINUTES, bar_start, check_code, nests
from barspark.operators.sessions import with_exchange

BAR_COLS = ["symbol", "datetime", "open", "high", "low", "close", "volume"]
BARS_SCHEMA_DDL = ("datetime timestamp_ntz, symbol string, open double, high double, low double, "
                   "close double, volume double")


def valid_ticks(ticks: DataFrame, dedupe: bool = True) -> DataFrame:
    """Ticks with a time and a price, each feed sequence number once.

    Rows sharing a ``seq`` are redelivered copies (identical rows), so an
    exact ``distinct`` over the columns bars need removes them. It plans a
    hash aggregate whose shuffle key includes ``seq`` and so spreads evenly
    even when one symbol holds most rows. The arrival time is dropped first,
    since no bar uses it. Pass ``dedupe=False`` for a table that is already
    clean (the ingest job's output).
    """
    t = ticks.where(F.col("ts").isNotNull() & F.col("price").isNotNull())
    if "received_at" in t.columns:
        t = t.drop("received_at")
    return t.distinct() if dedupe else t


def ohlcv(price: str = "price", size: str = "size", ts: str = "ts", seq: str = "seq"):
    """Aggregates for one bar: open/close by (ts, seq) in UTC, extremes, summed size."""
    order = F.struct(F.col(ts), F.col(seq))
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.sum(F.coalesce(F.col(size), F.lit(0.0))).alias("volume"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    ]


def resample_local(ticks_local: DataFrame, interval: str, keys=("symbol",),
                   keep_order_keys: bool = False) -> DataFrame:
    """Bars from ticks that already carry ``local_ts`` and ``open_min``.

    Grouping by (symbol, bar start) spreads one busy symbol over many tasks,
    and partial aggregation runs before the shuffle.
    """
    out = (
        ticks_local.withColumn("datetime", bar_start(F.col("local_ts"), interval, F.col("open_min")))
        .groupBy(*keys, "datetime").agg(*ohlcv())
    )
    cols = list(keys) + BAR_COLS[1:] + (["first_ts", "last_ts"] if keep_order_keys else [])
    return out.select(*cols)


def resample_ticks(ticks: DataFrame, exchanges: DataFrame, interval: str, dedupe: bool = True,
                   keep_order_keys: bool = False) -> DataFrame:
    """Bars per symbol at one interval, in exchange-local time.

    No session filter and no split adjustment; empty periods give no bar.
    """
    local = with_exchange(valid_ticks(ticks, dedupe), exchanges)
    return resample_local(local, interval, keep_order_keys=keep_order_keys)


def bucket_ticks(ticks: DataFrame, exchanges: DataFrame, interval: str) -> DataFrame:
    """Every tick with a time, tagged with its local time and bar start."""
    local = with_exchange(ticks.where(F.col("ts").isNotNull()), exchanges)
    return local.select(
        "symbol", "seq", "ts", "local_ts",
        bar_start(F.col("local_ts"), interval, F.col("open_min")).alias("bar_start"))


def _rollup_aggs(bars: DataFrame):
    has_keys = "first_ts" in bars.columns
    first = F.col("first_ts") if has_keys else F.col("local_ts")
    last = F.col("last_ts") if has_keys else F.col("local_ts")
    aggs = [
        F.min_by("open", first).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", last).alias("close"),
        F.sum("volume").alias("volume"),
    ]
    if has_keys:
        aggs += [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return aggs


def rollup_bars(bars: DataFrame, exchanges: DataFrame, source: str, target: str) -> DataFrame:
    """Serve a coarser interval from stored finer bars.

    ``bars`` hold ``datetime`` in local time. When they also carry the UTC
    times of their first and last ticks (``first_ts``/``last_ts``), open and
    close follow UTC order, which keeps the result exact across a repeated
    daylight-saving hour. The ordering keys are scalar, so the aggregate is a
    hash aggregate. A source that does not nest in the target is rejected.
    """
    source, target = check_code(source), check_code(target)
    anchors = [r[0] for r in exchanges.select("open_min").collect()] + [0]
    if not nests(source, target, anchors):
        raise ValueError(f"bars of interval {source} do not nest in interval {target}")
    local = with_exchange(bars.withColumnRenamed("datetime", "_src"), exchanges, ts_col=None)
    local = local.withColumn("local_ts", F.col("_src"))
    out = (
        local.withColumn("datetime", bar_start(F.col("local_ts"), target, F.col("open_min")))
        .groupBy("symbol", "datetime").agg(*_rollup_aggs(bars))
    )
    extra = [c for c in ("first_ts", "last_ts") if c in out.columns]
    return out.select(*BAR_COLS, *extra)


def last_n_bars(bars: DataFrame, n: int = 10, keys=("symbol",)) -> DataFrame:
    """The ``n`` newest bars per key; ``n`` counts bars, not calendar periods.

    With a literal ``n`` Spark plans a per-partition group limit before the
    shuffle, so at most ``n`` rows per key and map task cross the network.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    w = Window.partitionBy(*keys).orderBy(F.col("datetime").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def close_series(bars: DataFrame, column: str = "close") -> DataFrame:
    """One price column against its 0-based bar number per symbol, oldest first.

    The window runs over bars (a few thousand per symbol), never over ticks.
    """
    w = Window.partitionBy("symbol").orderBy("datetime")
    return bars.select("symbol", (F.row_number().over(w) - 1).cast("int").alias("bar_no"),
                       F.col(column).alias(column))


ORDERED_BAR_COLS = [*BAR_COLS, "first_ts", "last_ts"]


def coarsest_sources(codes, source: str = "1", anchors=(0,)) -> dict[str, str]:
    """For every code, the coarsest finer one whose bars nest in its own, down to ``source``.

    Holds ``codes`` and whatever lies between, in an order in which each source
    comes before what is built from it. ``anchors`` are the openings of the
    exchanges: hours that start at a quarter past do not nest in days.
    """
    sources: dict[str, str] = {}

    def add(code: str) -> None:
        if code == source or code in sources:
            return
        finer = [c for c in CODES[CODES.index(source) : CODES.index(code)] if nests(c, code, anchors)]
        if not finer:
            raise ValueError(f"bars of interval {source} do not nest in interval {code}")
        add(finer[-1])
        sources[code] = finer[-1]

    for code in codes:
        add(check_code(code))
    return sources


def _block(day):
    # Four weeks from a Monday on.
    return F.floor((F.unix_date(day) + 3) / 28)


def in_blocks(bars: DataFrame) -> DataFrame:
    """``bars`` with a ``block`` of four weeks; all bars of a symbol and block are in one partition.

    The first day of a block is in the one before as well, as a bar of some hours may
    go on into it. So all bars of up to a week can be built within their block, and no
    row moves again. Those that start in another block (see ``own_block``) are not whole.
    """
    day = F.to_date("datetime")
    blocks = F.array_distinct(F.array(_block(day), _block(F.date_sub(day, 1))))
    return bars.withColumn("block", F.explode(blocks)).repartition("symbol", "block")


def own_block(bars: DataFrame) -> DataFrame:
    """The ``bars`` that start in the block they are in, each once and whole."""
    return bars.where(F.col("block") == _block(F.to_date("datetime")))


def roll_up_steps(bars: DataFrame, exchanges: DataFrame, codes, source: str = "1") -> DataFrame:
    """Bars at all of ``codes`` from those at ``source``, with their ``interval``.

    ``bars`` have the columns ORDERED_BAR_COLS. They are shuffled once, into blocks in
    which all intervals but months are built; months follow from days. Each
    partition of the result holds one interval.
    """
    anchors = [r[0] for r in exchanges.select("open_min").distinct().collect()] + [0]
    coarsest_sources(codes, source, anchors)  # refuses intervals that the bars do not nest in
    # Stored once, as every interval reads them.
    local = with_exchange(bars, exchanges, ts_col=None).select(*ORDERED_BAR_COLS, "open_min").checkpoint(eager=True)
    blocks = in_blocks(local)

    def build(finer: DataFrame, code: str, *keys: str) -> DataFrame:
        # Spark never copies what a generator returns. It would else put the start into an expression several times.
        start = F.explode(F.array(bar_start(F.col("datetime"), code, F.col("open_min"))))
        moved = finer.select(*[c for c in finer.columns if c != "datetime"], start.alias("datetime"))
        return moved.groupBy("symbol", *keys, "open_min", "datetime").agg(*_rollup_aggs(local))

    def at(code: str) -> DataFrame:
        if code == source:
            return local
        if code == "1M":
            return build(at("1D"), code)
        return own_block(build(blocks, code, "block"))

    return reduce(DataFrame.unionByName, [
        at(check_code(code)).select(F.lit(check_code(code)).alias("interval"), *ORDERED_BAR_COLS) for code in codes])


def all_interval_bars(ticks: DataFrame, exchanges: DataFrame, dedupe: bool = True,
                      codes=tuple(CODES), keep_order_keys: bool = False) -> DataFrame:
    """Bars at every requested interval code in one job.

    Ticks are shuffled once into one-minute bars, from which the other intervals
    are built step by step. The times of the first and last tick keep open and
    close exact in a repeated daylight-saving hour.
    """
    minute = with_exchange(valid_ticks(ticks, dedupe), exchanges)
    bars = roll_up_steps(resample_local(minute, "1", keep_order_keys=True), exchanges, codes)
    return bars if keep_order_keys else bars.select("interval", *BAR_COLS)


def intraday_only(code: str) -> str:
    code = check_code(code)
    if code not in INTRADAY_MINUTES:
        raise ValueError(f"{code} is not an intraday interval")
    return code
