"""Property tests on generated ticks: bar grid, bar laws, split conservation, partition independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barspark.functions.intervals import INTRADAY_MINUTES, bar_start
from barspark.operators import bars as B
from barspark.operators.splits import adjust_splits

TICK_DDL = "symbol string, ts timestamp_ntz, seq long, price double, size double, received_at timestamp_ntz"
EX_DDL = "exchange string, tz string, open_min int, close_min int, ext_open_min int, ext_close_min int"
BASE = dt.datetime(2024, 3, 1)

# Made-up ticks: symbols on a daylight-saving exchange, a fixed-offset one and an unlisted one.
tick = st.tuples(
    st.sampled_from(["NY:A", "IN:B", "ZZ:C"]),
    st.integers(0, 60 * 24 * 40),
    st.floats(0.5, 500, allow_nan=False),
    st.one_of(st.none(), st.floats(0, 50, allow_nan=False)),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, rows):
    ticks = spark.createDataFrame(
        [(s, BASE + dt.timedelta(minutes=m, seconds=i % 60), i, p, z, BASE) for i, (s, m, p, z) in enumerate(rows)]
        + [(rows[0][0], BASE + dt.timedelta(minutes=rows[0][1]), 0, rows[0][2], rows[0][3], BASE)],
        TICK_DDL)
    ex = spark.createDataFrame([("NY", "America/New_York", 570, 960, 240, 1200),
                                ("IN", "Asia/Kolkata", 555, 930, 540, 960)], EX_DDL)
    return ticks, ex


def _python_start(local: dt.datetime, width: int, anchor: int) -> dt.datetime:
    m = local.hour * 60 + local.minute
    return dt.datetime(local.year, local.month, local.day) + dt.timedelta(minutes=m - ((m - anchor) % width))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60 * 24 * 400), st.integers(0, 1439)), min_size=1, max_size=30),
       st.sampled_from(sorted(INTRADAY_MINUTES)))
def test_bar_start_matches_definition(spark, points, code):
    rows = [(BASE + dt.timedelta(minutes=m, seconds=7), a) for m, a in points]
    df = spark.createDataFrame(rows, "t timestamp_ntz, a int")
    got = df.select("t", "a", bar_start(F.col("t"), code, F.col("a")).alias("s")).collect()
    for r in got:
        assert r.s == _python_start(r.t, INTRADAY_MINUTES[code], r.a)
        assert r.s <= r.t < r.s + dt.timedelta(minutes=INTRADAY_MINUTES[code])


@SETTINGS
@given(st.lists(tick, min_size=1, max_size=60), st.sampled_from(["5", "1H", "1D", "1W", "1M"]))
def test_bars_laws_and_partitioning(spark, rows, code):
    ticks, ex = _frames(spark, rows)
    a = B.resample_ticks(ticks, ex, code).toPandas().sort_values(["symbol", "datetime"]).reset_index(drop=True)
    b = B.resample_ticks(ticks.repartition(7), ex, code).toPandas().sort_values(
        ["symbol", "datetime"]).reset_index(drop=True)
    assert a.equals(b)
    assert ((a.low <= a.open) & (a.open <= a.high) & (a.low <= a.close) & (a.close <= a.high)).all()
    total = sum(z or 0.0 for _, _, _, z in rows)
    assert abs(a.volume.sum() - total) <= 1e-6 * max(1.0, total)


@SETTINGS
@given(st.lists(tick, min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(0, 40), st.sampled_from([0.5, 2.0, 4.0, 0.25])), max_size=4))
def test_split_adjustment_conserves_value(spark, rows, splits):
    ticks, ex = _frames(spark, rows)
    s = spark.createDataFrame([("NY:A", (BASE + dt.timedelta(days=d)).date(), r) for d, r in splits]
                              + [("NY:A", BASE.date(), None)], "symbol string, ex_date date, ratio double")
    adj = adjust_splits(ticks, ex, s).toPandas().set_index("seq")
    raw = ticks.toPandas().drop_duplicates("seq").set_index("seq")
    for seq, r in adj.iterrows():
        o = raw.loc[seq]
        if o["size"] == o["size"]:
            assert abs(r.price * r["size"] - o.price * o["size"]) <= 1e-9 * max(1.0, abs(o.price * o["size"]))
        assert r.factor > 0
