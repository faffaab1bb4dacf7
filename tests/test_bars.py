import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import barspark.plans
from barspark.functions.intervals import CODES, INTRADAY_MINUTES
from barspark.operators import bars as B
from barspark.sources.schemas import SCHEMAS
from barspark.sources.tables import Market
from tests.conftest import duck, rows_equal

SQL_DIR = os.path.dirname(barspark.plans.__file__)


def sql(name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_bars_equal_sql(spark, request, which):
    d = request.getfixturevalue(which)
    m = Market(spark, d)
    got = B.resample_ticks(m.ticks, m.exchanges, "1D").toPandas()
    rows_equal(got, duck(d).execute(sql("daily_bars")).df(), ["symbol", "datetime"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_intraday_bars_equal_sql(spark, request, which):
    d = request.getfixturevalue(which)
    m = Market(spark, d)
    got = B.resample_ticks(m.ticks, m.exchanges, "15").toPandas()
    rows_equal(got, duck(d).execute(sql("intraday_bars")).df(), ["symbol", "datetime"])


def test_bar_laws(spark, odd_dir):
    m = Market(spark, odd_dir)
    bars = B.resample_ticks(m.ticks, m.exchanges, "1H")
    bad = bars.where((F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
                     | (F.col("high") < F.col("open")) | (F.col("high") < F.col("close")))
    assert bad.count() == 0
    vol = bars.groupBy("symbol").agg(F.sum("volume").alias("v"))
    ticks = B.valid_ticks(m.ticks).groupBy("symbol").agg(F.sum(F.coalesce("size", F.lit(0.0))).alias("v"))
    diff = vol.join(ticks, "symbol").where(F.abs(vol["v"] - ticks["v"]) > 1e-6 * F.abs(ticks["v"]) + 1e-9)
    assert diff.count() == 0


def test_order_ties_break_by_seq(spark):
    # Made-up ticks sharing one timestamp: open and close follow seq.
    ts = dt.datetime(2024, 1, 2, 10, 0, 0)
    t = spark.createDataFrame(
        [("QBIT:X", ts, 2, 7.0, 1.0, ts), ("QBIT:X", ts, 1, 5.0, 1.0, ts), ("QBIT:X", ts, 3, 6.0, 1.0, ts)],
        "symbol string, ts timestamp_ntz, seq long, price double, size double, received_at timestamp_ntz")
    ex = spark.createDataFrame([("QBIT", "UTC", 0, 1440, 0, 1440)],
                               "exchange string, tz string, open_min int, close_min int, ext_open_min int, "
                               "ext_close_min int")
    r = B.resample_ticks(t, ex, "1D").first()
    assert (r.open, r.high, r.low, r.close, r.volume) == (5.0, 7.0, 5.0, 6.0, 3.0)


@pytest.mark.parametrize("target", ["3", "15", "45", "1H", "4H"])
def test_rollup_equals_direct(spark, odd_dir, target):
    m = Market(spark, odd_dir)
    minute = B.resample_ticks(m.ticks, m.exchanges, "1", keep_order_keys=True)
    rolled = B.rollup_bars(minute, m.exchanges, "1", target).select(*B.BAR_COLS).toPandas()
    direct = B.resample_ticks(m.ticks, m.exchanges, target).toPandas()
    rows_equal(rolled, direct, ["symbol", "datetime"])


def test_rollup_rejects_non_nesting(spark, small_dir):
    m = Market(spark, small_dir)
    bars = B.resample_ticks(m.ticks, m.exchanges, "30")
    with pytest.raises(ValueError):
        B.rollup_bars(bars, m.exchanges, "30", "45")
    with pytest.raises(ValueError):
        B.rollup_bars(bars, m.exchanges, "1W", "1M")


def test_all_interval_bars_equal_direct(spark, odd_dir):
    m = Market(spark, odd_dir)
    allb = B.all_interval_bars(m.ticks, m.exchanges).cache()
    for code in CODES:
        got = allb.where(F.col("interval") == code).drop("interval").toPandas()
        want = B.resample_ticks(m.ticks, m.exchanges, code).toPandas()
        rows_equal(got, want, ["symbol", "datetime"])


def test_last_n_counts_bars(spark, small_dir):
    m = Market(spark, small_dir)
    daily = B.resample_ticks(m.ticks, m.exchanges, "1D")
    got = B.last_n_bars(daily, 3).groupBy("symbol").count().toPandas()
    full = daily.groupBy("symbol").count().toPandas()
    merged = got.merge(full, on="symbol")
    assert (merged["count_x"] == merged["count_y"].clip(upper=3)).all()
    with pytest.raises(ValueError):
        B.last_n_bars(daily, 0)


def test_intraday_widths_divide_a_day():
    assert all(1440 % w == 0 for w in INTRADAY_MINUTES.values())


def test_all_intervals_need_one_shuffle_and_stay_whole_between_blocks(spark):
    # The exchange opens at 10:30, so its hours run over midnight, here from a Sunday into the first Monday of a block.
    exchanges = spark.createDataFrame([("X", "UTC", 630, 900, None, None)], SCHEMAS["exchanges"])
    border = dt.datetime(1969, 12, 29) + dt.timedelta(days=28 * 700)
    times = [border + dt.timedelta(minutes=37 * i) for i in range(-120, 120)]
    ticks = spark.createDataFrame([("X:A", t, i, float(i % 17), 1.0, t) for i, t in enumerate(times)], SCHEMAS["ticks"])
    bars = B.all_interval_bars(ticks, exchanges)
    # Only months, built from days, are dealt out anew.
    assert bars._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") <= 1
    for code in CODES:
        rows_equal(bars.where(F.col("interval") == code).drop("interval").toPandas(),
                   B.resample_ticks(ticks, exchanges, code).toPandas(), ["symbol", "datetime"])
