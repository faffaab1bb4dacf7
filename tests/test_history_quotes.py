import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barspark.operators import bars as B
from barspark.operators.quality import hot_symbols, late_ticks, tick_price_quantiles
from barspark.operators.quotes import quote_snapshot
from barspark.plans import history as H
from barspark.sources.schemas import LISTINGS
from barspark.sources.tables import Market
from tests.conftest import rows_equal

TICK_DDL = "symbol string, ts timestamp_ntz, seq long, price double, size double, received_at timestamp_ntz"
EX_DDL = "exchange string, tz string, open_min int, close_min int, ext_open_min int, ext_close_min int"


def test_get_hist_many_equals_single_requests(spark, odd_dir):
    m = Market(spark, odd_dir)
    many = H.get_hist_many(m, m.requests).toPandas()
    norm = H.answer_requests(m, m.requests)[1].where(F.col("error").isNull()).collect()
    assert norm
    for r in norm:
        fut = H.parse_future(r.symbol)
        if fut is not None and fut[1] < 1:
            continue
        one = H.get_hist(m, r.symbol, r.exchange, r.interval, r.n_bars,
                         extended_session=r.extended_session).toPandas()
        mine = many[many.request_id == r.request_id].drop(columns=["request_id"])
        rows_equal(mine[one.columns], one, ["datetime"])


def test_daily_history_limits_and_sessions(spark, small_dir):
    m = Market(spark, small_dir)
    hist = H.daily_history(m.ticks, m.exchanges, m.splits, 5)
    assert hist.groupBy("symbol").count().where("count > 5").count() == 0
    full = H.adjusted_bars(m.ticks, m.exchanges, m.splits, "1D").toPandas()
    want = full.sort_values("datetime").groupby("symbol").tail(5)
    rows_equal(hist.toPandas(), want, ["symbol", "datetime"])


def test_quote_fields(spark):
    ex = spark.createDataFrame([("V", "UTC", 600, 900, 480, 1200)], EX_DDL)
    d1, d2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    # Made-up ticks: previous regular close 100, last regular 110, then an extended print at 121.
    t = spark.createDataFrame([
        ("V:A", d1.replace(hour=11), 1, 100.0, 2.0, None),
        ("V:A", d2.replace(hour=11), 2, 105.0, 3.0, None),
        ("V:A", d2.replace(hour=12), 3, 110.0, None, None),
        ("V:A", d2.replace(hour=16), 4, 121.0, 1.0, None),
        ("V:B", d2.replace(hour=11), 5, 50.0, 1.0, None)], TICK_DDL)
    s = spark.createDataFrame([], "symbol string, ex_date date, ratio double")
    lst = spark.createDataFrame([], LISTINGS)
    q = {r.symbol: r for r in quote_snapshot(t, ex, s, lst).collect()}
    a = q["V:A"]
    assert (a.lp, a.lp_time, a.ch, a.chp, a.volume) == (110.0, d2.replace(hour=12), 10.0, 10.0, 3.0)
    assert (a.rtc, a.current_session) == (121.0, "extended")
    assert abs(a.rchp - 10.0) < 1e-12
    b = q["V:B"]
    assert b.ch is None and b.chp is None and b.rtc is None


def test_quality_brute_force(spark, odd_dir):
    m = Market(spark, odd_dir)
    raw = pd.read_parquet(f"{odd_dir}/ticks.parquet")
    valid = raw[raw.ts.notna() & raw.price.notna()].drop_duplicates("seq")
    counts = valid.groupby("symbol").size().sort_values(ascending=False)
    got = {r.symbol: r.est_ticks for r in hot_symbols(m.ticks).collect()}
    assert len(got) == min(10, len(counts))
    for sym, n in got.items():
        assert counts[sym] == n
    late = late_ticks(m.ticks).toPandas()
    d = raw[raw.ts.notna()].copy()
    d["delay"] = (d.received_at - d.ts).dt.total_seconds()
    assert set(late.seq) == set(d[d.delay > 600].seq)
    q = tick_price_quantiles(m.ticks).toPandas()
    valid = valid.assign(trade_date=valid.ts.dt.date)
    for r in q.head(50).itertuples():
        prices = sorted(valid[(valid.symbol == r.symbol) & (valid.trade_date == r.trade_date)].price)
        assert len(prices) == r.n
        for qv, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(prices) if x == p]
            assert any(abs(k - qv * r.n) <= 0.01 * r.n + 1 for k in ranks)


def test_minute_store_rollup_is_exact(spark, small_dir):
    m = Market(spark, small_dir)
    minute = B.resample_ticks(m.ticks, m.exchanges, "1", keep_order_keys=True)
    daily = B.rollup_bars(minute, m.exchanges, "1", "1H").select(*B.BAR_COLS)
    rows_equal(daily.toPandas(), B.resample_ticks(m.ticks, m.exchanges, "1H").toPandas(), ["symbol", "datetime"])


def test_bars_are_not_shuffled_again_once_the_minutes_of_a_symbol_are_together(spark):
    at = dt.datetime(2024, 3, 1, 10)
    ticks = spark.createDataFrame([("NY:A", at, 1, 2.0, 3.0, at)], TICK_DDL)
    exchanges = spark.createDataFrame([("NY", "America/New_York", 570, 960, 240, 1200)], EX_DDL)
    series = spark.createDataFrame([("NY:A", "1H", True)], "symbol string, interval string, extended_session boolean")
    bars = H.roll_minutes(H.series_minutes(H.session_ticks(ticks, exchanges, extended=None)), series)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("_start" in line for line in shuffles)
    assert [tuple(r)[:4] for r in bars.collect()] == [("NY:A", "1H", True, dt.datetime(2024, 3, 1, 4, 30))]


def test_only_minutes_that_a_request_reaches_are_rolled_up(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [("X:A", "regular" if i % 3 else "extended", 0, start + dt.timedelta(minutes=i), float(i)) for i in range(3000)]
    minutes = spark.createDataFrame(rows, "symbol string, session string, open_min int, datetime timestamp_ntz, open double")
    minutes = minutes.withColumns({c: F.col("open") for c in ("high", "low", "close", "volume")}).withColumns(
        {c: F.col("datetime") for c in ("first_ts", "last_ts")})
    asked = spark.createDataFrame(
        [("X:A", code, extended, n) for code in ("1", "45", "1H", "1D") for extended in (True, False) for n in (1, 4)],
        "symbol string, interval string, extended_session boolean, n_bars int")
    every = H.roll_minutes(minutes, asked.drop("n_bars")).toPandas()
    newest = H.roll_minutes(minutes, asked).toPandas()
    keys = ["interval", "extended_session"]
    assert len(every[every.interval == "1"]) == 5000 and len(newest[newest.interval == "1"]) == 8
    rows_equal(*[b.sort_values("datetime").groupby(keys).tail(4).reset_index(drop=True) for b in (newest, every)],
               [*keys, "datetime"])
