import datetime as dt
import json
import math
import re

import pandas as pd

from barspark.operators import captures as C
from barspark.sources.tables import Market
from tests.conftest import rows_equal

CAP_DDL = "capture_id string, symbol string, interval string, seq long, received_at timestamp_ntz, chunk string"
T0, T1, T2 = 1704067200, 1704153600, 1704240000


def frame(payload: str) -> str:
    return f"~m~{len(payload)}~m~{payload}"


def data_chunk(values) -> str:
    s = ",".join('{"i":%d,"v":[%s]}' % (i, ",".join(v)) for i, v in enumerate(values))
    return frame('{"m":"data","p":["cs_x",{"s":[%s]}]}' % s)


DONE = frame('{"m":"series_completed","p":["cs_x"]}')


def caps(spark, *captures):
    # Made-up recorded responses: (capture_id, [chunk, ...]).
    rows = []
    for cid, chunks in captures:
        for i, ch in enumerate(chunks):
            rows.append((cid, "QBIT:X", "1D", i, dt.datetime(2024, 1, 5, 0, 0, i), ch))
    return spark.createDataFrame(rows, CAP_DDL)


def bars_of(df):
    return [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in
                  (r.open, r.high, r.low, r.close, r.volume)) for r in df.orderBy("capture_id", "pos").collect()]


def test_hand_cases_default_and_compat(spark):
    c = caps(spark,
             ("a", [data_chunk([[str(T0), "10", "12", "9", "11", "100"]]), DONE]),
             ("b", [data_chunk([[str(T0), "10", "12", "9", "11"]]), DONE]),
             ("c", [data_chunk([[str(T0), "10", "12", "9", "11", "100"], [str(T1), "11", "13", "10", "12"],
                                [str(T2), "12", "14", "11", "13", "300"]]), DONE]),
             ("d", [data_chunk([[str(T0), "10", "null", "9", "11", "100"], [str(T1), "11", "13", "10", "12", "200"]]),
                    DONE]),
             ("e", [data_chunk([[str(T0), "10", "12", "9"]]), DONE]),
             ("f", [data_chunk([[str(T0), "10", "12", "9", "11", "100", "7"]]), DONE]))
    parsed = C.parse_bars(c).cache()
    got = {}
    for r in C.fill_missing_bars(parsed).orderBy("capture_id", "pos").collect():
        got.setdefault(r.capture_id, []).append((r.open, r.high, r.low, r.close, r.volume))
    assert got["a"] == [(10, 12, 9, 11, 100)]
    assert got["b"] == [(10, 12, 9, 11, 0)]
    assert got["c"] == [(10, 12, 9, 11, 100), (11, 13, 10, 12, 0), (12, 14, 11, 13, 300)]
    assert got["d"] == [(10, None, 9, 11, 100), (11, 13, 10, 12, 200)]
    assert got["e"] == [(10, 12, 9, None, 0)]
    assert got["f"] == [(10, 12, 9, 11, 100)]
    compat = {}
    for r in C.fill_missing_compat(parsed).orderBy("capture_id", "pos").collect():
        compat.setdefault(r.capture_id, []).append((r.open, r.high, r.low, r.close, r.volume))
    assert compat["c"] == [(10, 12, 9, 11, 100), (11, 13, 10, 12, 0), (12, 14, 11, 13, 0)]
    assert compat["d"] == [(10, 0, 9, 11, 0), (11, 13, 10, 12, 0)]
    assert compat["e"] == [(10, 12, 9, 0, 0)]


def test_status_and_failures(spark):
    c = caps(spark,
             ("ok", [data_chunk([[str(T0), "1", "2", "0.5", "1.5", "3"]]), DONE]),
             ("short", [data_chunk([[str(T0), "10", "12"], [str(T1), "1", "2", "0.5", "1.5", "3"]]), DONE]),
             ("badtime", [data_chunk([["null", "10", "12", "9", "11", "100"]]), DONE]),
             ("nodata", [frame('{"m":"symbol_error","p":["cs_x","invalid symbol"]}'), DONE]),
             ("cut", [data_chunk([[str(T0), "1", "2", "0.5", "1.5", "3"]])]),
             ("after", [DONE, data_chunk([[str(T0), "1", "2", "0.5", "1.5", "3"]])]),
             ("two", [data_chunk([[str(T0), "1", "2", "0.5", "1.5", "3"]]),
                      data_chunk([[str(T1), "5", "6", "4", "5", "1"], [str(T2), "5", "6", "4", "5", "1"]]), DONE]))
    st = {r.capture_id: (r.bars, r.status) for r in C.capture_status(c).collect()}
    assert st == {"ok": (1, "ok"), "short": (1, "malformed"), "badtime": (0, "malformed"),
                  "nodata": (0, "no_data"), "cut": (1, "incomplete"), "after": (0, "no_data"), "two": (1, "ok")}


def test_frames(spark):
    c = caps(spark, ("h", ["junk" + frame("~h~7") + frame('{"m":"qsd","p":[1,{"a":2}]}') + "~m~99~m~{}"]))
    rows = C.decode_messages(c).orderBy("pos").collect()
    assert [(r.pos, r.heartbeat, r.length_ok, r.method) for r in rows] == [
        (0, True, True, None), (1, False, True, "qsd"), (2, False, False, None)]
    assert json.loads(rows[1].params) == [1, {"a": 2}]


def _py_parse(captures: pd.DataFrame) -> pd.DataFrame:
    """Brute-force reading of the capture rules, one capture at a time."""
    out = []
    caps_ = captures.drop_duplicates(["capture_id", "seq"])
    for cid, g in caps_.groupby("capture_id"):
        g = g.sort_values("seq")
        done = g[g.chunk.str.contains("series_completed", regex=False)]
        if len(done):
            g = g[g.seq <= done.seq.min()]
        series = None
        for ch in g.chunk:
            lens = re.findall(r"~m~(\d+)~m~", ch)
            payloads = re.split(r"~m~\d+~m~", ch)[1:]
            for p in payloads[:len(lens)]:
                try:
                    msg = json.loads(p)
                except ValueError:
                    continue
                if not isinstance(msg, dict) or msg.get("m") != "data" or not isinstance(msg.get("p"), list):
                    continue
                for e in msg["p"]:
                    if isinstance(e, dict) and isinstance(e.get("s"), list):
                        series = e["s"]
                        break
                if series is not None:
                    break
            if series is not None:
                break
        if series is None:
            continue
        for pos, el in enumerate(series):
            v = el.get("v") if isinstance(el, dict) else None
            v = v if isinstance(v, list) else []

            def num(i):
                if i >= len(v) or v[i] is None or isinstance(v[i], (bool, str, list, dict)):
                    return None
                return float(v[i])
            t = num(0)
            ts = None if t is None or math.isnan(t) else (
                pd.Timestamp("1970-01-01") + pd.to_timedelta(round(t * 1e6), unit="us"))
            out.append((cid, g.symbol.iloc[0], g.interval.iloc[0], pos, len(v), ts,
                        num(1), num(2), num(3), num(4), num(5)))
    return pd.DataFrame(out, columns=C.PARSED_COLS)


def test_parse_bars_matches_brute_force_on_odd_rows(spark, odd_dir):
    m = Market(spark, odd_dir)
    got = C.parse_bars(m.captures).toPandas()
    want = _py_parse(pd.read_parquet(f"{odd_dir}/captures.parquet"))
    rows_equal(got, want, ["capture_id", "pos"])


def test_anomalies_on_odd_rows(spark, odd_dir):
    m = Market(spark, odd_dir)
    a = C.capture_chunk_anomalies(m.captures).toPandas().set_index("capture_id")
    raw = pd.read_parquet(f"{odd_dir}/captures.parquet")
    for cid, g in raw.groupby("capture_id"):
        d = g.drop_duplicates(["seq"]).sort_values("seq")
        assert a.loc[cid, "repeated_chunks"] == len(g) - len(d)
        assert a.loc[cid, "missing_seqs"] == len(set(range(int(d.seq.max()) + 1)) - set(d.seq))
        prev = d.received_at.cummax().shift(1)
        assert a.loc[cid, "out_of_order"] == int((d.received_at < prev).sum())
        done = d[d.chunk.str.contains("series_completed", regex=False)]
        cut = done.seq.min() if len(done) else None
        assert a.loc[cid, "after_completion"] == (0 if cut is None else int((d.seq > cut).sum()))


def test_values_key_and_fill_missing(spark):
    c = caps(spark, ("k", [frame('{"m":"data","p":["cs_x",{"s":[{"i":0,"w":[%d,1,2,0.5,1.5]}]}]}' % T0), DONE]))
    parsed = C.parse_bars(c, values_key="w")
    rows = C.fill_missing(parsed).collect()
    assert [(r.open, r.close, r.volume) for r in rows] == [(1.0, 1.5, 0.0)]
    assert C.fill_missing(parsed, compat=True).first().volume == 0.0
