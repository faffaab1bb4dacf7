import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from barspark.operators import bars as B
from barspark.operators import captures as C
from barspark.operators.quotes import quote_snapshot
from barspark.plans import jobs
from barspark.plans.captures_store import STORE_COLS, captured_bar_winners, decode_into, merge_captured_bars
from barspark.sources.tables import Market
from tests.conftest import rows_equal


def test_decode_rerun_replaces_not_duplicates(spark, odd_dir):
    m = Market(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="decode-")
    decode_into(m.captures, out)
    decode_into(m.captures, out)
    got = spark.read.parquet(f"{out}/bars").select(*C.BAR_COLS).toPandas()
    rows_equal(got, C.fill_missing_bars(C.parse_bars(m.captures)).toPandas(), ["capture_id", "pos"])
    st = spark.read.parquet(f"{out}/status")
    assert st.count() == m.captures.select("capture_id").distinct().count()


def test_merge_order_does_not_matter(spark, odd_dir):
    m = Market(spark, odd_dir)
    one_by_one = tempfile.mkdtemp(prefix="merge-")
    # Four groups of captures merged newest group first, then one group again.
    group = F.pmod(F.xxhash64("capture_id"), F.lit(4))
    for g in (3, 2, 1, 0):
        schema = merge_captured_bars(m.captures.where(group == g), one_by_one)
    merge_captured_bars(m.captures.where(group == 2), one_by_one)
    got = spark.read.schema(schema).parquet(one_by_one).select(*STORE_COLS).toPandas()
    want = captured_bar_winners(m.captures).toPandas()
    rows_equal(got, want, ["symbol", "interval", "datetime"])


def test_refresh_equals_full_rebuild(spark, odd_dir):
    m = Market(spark, odd_dir)
    got = jobs.refresh_bars_for_late_ticks(spark, odd_dir, out=tempfile.mkdtemp(prefix="refresh-") + "/s")
    pdf = got.toPandas()
    rows_equal(pdf.drop(columns=["changed"]), B.resample_ticks(m.ticks, m.exchanges, "1D").toPandas(),
               ["symbol", "datetime"])
    cutoff = pd.Timestamp("2024-12-20")
    raw = pd.read_parquet(os.path.join(odd_dir, "ticks.parquet"))
    if (raw.received_at > cutoff).any():
        assert pdf.changed.any()


def _brute_quotes(spark, d):
    m = Market(spark, d)
    from barspark.plans.history import session_ticks

    t = session_ticks(m.ticks, m.exchanges, m.splits, extended=None).select(
        "symbol", "ts", "seq", "price", "size", "session", "trade_date").toPandas()
    out = {}
    for sym, g in t.groupby("symbol"):
        g = g.sort_values(["ts", "seq"])
        reg = g[g.session == "regular"]
        if reg.empty:
            continue
        lp_row = reg.iloc[-1]
        day = lp_row.trade_date
        vol = reg[reg.trade_date == day]["size"].fillna(0).sum()
        prev_days = reg[reg.trade_date < day]
        prev = prev_days.iloc[-1].price if len(prev_days) else None
        ext = g[(g.session == "extended") & (g.ts > lp_row.ts)]
        rtc = ext.iloc[-1].price if len(ext) else None
        out[sym] = dict(lp=lp_row.price, lp_time=lp_row.ts, volume=vol,
                        ch=None if prev is None else lp_row.price - prev,
                        rtc=rtc, current_session=g.iloc[-1].session)
    return out


def test_quote_snapshot_brute_force(spark, odd_dir):
    m = Market(spark, odd_dir)
    got = {r.symbol: r for r in quote_snapshot(m.ticks, m.exchanges, m.splits, m.listings).collect()}
    want = _brute_quotes(spark, odd_dir)
    assert set(got) == set(want)
    for sym, w in want.items():
        g = got[sym]
        assert g.lp == w["lp"] and pd.Timestamp(g.lp_time) == pd.Timestamp(w["lp_time"])
        assert abs(g.volume - w["volume"]) <= 1e-9 * max(1.0, abs(w["volume"]))
        assert (g.ch is None) == (w["ch"] is None)
        if w["ch"] is not None:
            assert abs(g.ch - w["ch"]) <= 1e-9 * max(1.0, abs(w["ch"]))
        assert g.rtc == w["rtc"] and g.current_session == w["current_session"]


def test_quote_as_of_session_of_instant(spark, small_dir):
    m = Market(spark, small_dir)
    q = quote_snapshot(m.ticks, m.exchanges, m.splits, m.listings, as_of="2024-12-15 12:00:00")
    assert q.where(F.col("lp_time") > F.lit(dt.datetime(2024, 12, 15, 12))).count() == 0
    assert set(r.current_session for r in q.collect()) <= {"regular", "extended", "closed"}
