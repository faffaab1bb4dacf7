"""Versioned tables, and the bar stores and archives built on them."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barspark.functions.intervals import CODES
from barspark.operators import bars as B
from barspark.operators import captures as C
from barspark.plans import history as H
from barspark.plans.captures_store import captured_bar_winners, catch_up_requests, restated_bars
from barspark.sources.tables import Market


def _files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _rows(df):
    return sorted(map(tuple, df.drop("version").collect()), key=str)


def test_each_interval_comes_from_the_coarsest_that_nests():
    for anchors in ((0,), (555, 570), (0, 541)):
        sources = B.coarsest_sources(CODES, anchors=anchors)
        assert set(sources) == set(CODES) - {"1"}
        assert all(B.nests(finer, code, anchors) for code, finer in sources.items())
    assert B.coarsest_sources(CODES, anchors=(0, 541))["1D"] == "1"
    with pytest.raises(ValueError):
        B.coarsest_sources(["1M"], source="1W")


def test_restated_archive(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        m = Market(spark, folder)
        # Made-up splits between the downloads.
        split = m.captures.select("symbol", F.lit("2024-12-12").cast("date").alias("ex_date")).distinct()
        splits = m.splits.unionByName(split.withColumn("ratio", F.lit(4.0)))
        got = restated_bars(m.captures, m.exchanges, splits).toPandas()
        plain = captured_bar_winners(m.captures).toPandas()
        both = got.merge(plain, on=["symbol", "interval", "datetime", "capture_id"], suffixes=("", "_was"))
        assert len(both) == len(got) == len(plain) and both.groupby("capture_id").factor.nunique().max() == 1
        assert both.factor.nunique() > 1
        exchanges = {r.exchange: r.tz for r in m.exchanges.collect()}
        received = m.captures.groupBy("capture_id").agg(F.max("received_at").alias("at")).toPandas().set_index("capture_id")["at"]
        known = splits.distinct().toPandas()
        for (symbol, capture), rows in both.groupby(["symbol", "capture_id"]):
            zone = exchanges.get(symbol.split(":")[0], "UTC")
            day = received[capture].tz_localize("UTC").tz_convert(zone).date()
            own = known[(known.symbol == symbol) & (known.ratio > 0)]
            factor = own[pd.to_datetime(own.ex_date).dt.date > day].ratio.prod()
            assert (rows.factor == factor).all()
            pd.testing.assert_series_equal(rows.close * factor, rows.close_was, check_names=False)
            pd.testing.assert_series_equal(rows.volume, rows.volume_was * factor, check_names=False)


def test_catch_up_requests_against_a_count_bar_by_bar(spark, odd_dir):
    m = Market(spark, odd_dir)
    # Without some of the captures, the archive has holes in the middle too.
    captures = m.captures.where(F.pmod(F.xxhash64("capture_id"), F.lit(3)) != 0)
    got = {(r.symbol, r.interval): r for r in catch_up_requests(m, captures, most_bars=30).collect()}
    last = {r.capture_id: r.last for r in C.fill_missing_bars(C.parse_bars(captures)).groupBy("capture_id")
            .agg(F.max("datetime").alias("last")).collect()}
    archive = B.with_exchange(captured_bar_winners(captures), m.exchanges, ts_col="datetime")
    archive = archive.withColumn("start", B.bar_start(F.col("local_ts"), F.col("interval"), F.col("open_min"))).toPandas()
    assert len(archive)
    wanted = {}
    for (symbol, interval), rows in archive.groupby(["symbol", "interval"]):
        done = {r.start for r in rows.itertuples() if r.datetime != last[r.capture_id]}
        traded = sorted(r.datetime for r in H.get_hist(m, symbol, interval=interval, n_bars=100_000).collect())
        needed = [t for t in traded if t >= rows.start.min() and t not in done]
        if needed:
            wanted[symbol, interval] = needed[0], len(needed), sum(t >= needed[0] for t in traded)
    assert wanted and set(got) == set(wanted)
    for key, (first, missing, n_bars) in wanted.items():
        assert (got[key].first_needed, got[key].missing, got[key].n_bars) == (first, missing, n_bars)
        assert got[key].one_request == (n_bars <= 30)
