import datetime as dt

from barspark.operators.futures import continuous_futures, roll_schedule
from barspark.operators.sessions import label_sessions, to_exchange_time
from barspark.operators.splits import adjust_splits, split_factors

EX_DDL = "exchange string, tz string, open_min int, close_min int, ext_open_min int, ext_close_min int"
TICK_DDL = "symbol string, ts timestamp_ntz, seq long, price double, size double, received_at timestamp_ntz"


def _ex(spark):
    return spark.createDataFrame([("NSE", "Asia/Kolkata", 555, 930, 540, 960), ("BIN", "UTC", 0, 1440, 0, 1440)],
                                 EX_DDL)


def test_session_labels(spark):
    times = [(3, 29, 59), (3, 30, 0), (3, 45, 0), (9, 59, 59), (10, 0, 0), (10, 30, 0)]
    rows = [("NSE:A", dt.datetime(2024, 1, 2, h, m, s), i, 1.0, 1.0, dt.datetime(2024, 1, 2, h, m, s))
            for i, (h, m, s) in enumerate(times)]
    rows.append(("ZETA:Q", dt.datetime(2024, 1, 2, 23, 0), 99, 1.0, 1.0, dt.datetime(2024, 1, 2, 23, 0)))
    t = spark.createDataFrame(rows, TICK_DDL)
    got = {r.seq: r.session for r in label_sessions(t, _ex(spark)).collect()}
    assert [got[i] for i in range(6)] == ["closed", "extended", "regular", "regular", "extended", "closed"]
    assert got[99] == "regular"


def test_exchange_time(spark):
    t = spark.createDataFrame([("NSE:A", dt.datetime(2024, 1, 2, 3, 45), 1, 1.0, 1.0, None),
                               ("ZETA:B", dt.datetime(2024, 1, 2, 3, 45), 2, 1.0, 1.0, None)], TICK_DDL)
    got = {r.seq: (r.tz, r.local_ts) for r in to_exchange_time(t, _ex(spark)).collect()}
    assert got[1] == ("Asia/Kolkata", dt.datetime(2024, 1, 2, 9, 15))
    assert got[2] == ("UTC", dt.datetime(2024, 1, 2, 3, 45))


def test_split_adjustment(spark):
    t = spark.createDataFrame([
        ("BIN:S", dt.datetime(2024, 1, 1, 12), 1, 600.0, 10.0, None),
        ("BIN:S", dt.datetime(2024, 1, 2, 12), 2, 300.0, 20.0, None),
        ("BIN:S", dt.datetime(2024, 1, 3, 12), 3, 100.0, 60.0, None)], TICK_DDL)
    s = spark.createDataFrame([("BIN:S", dt.date(2024, 1, 2), 2.0), ("BIN:S", dt.date(2024, 1, 3), 3.0),
                               ("BIN:S", dt.date(2024, 1, 3), 3.0), ("BIN:S", dt.date(2024, 1, 5), None)],
                              "symbol string, ex_date date, ratio double")
    got = sorted((r.seq, r.price, r.size) for r in adjust_splits(t, _ex(spark), s).collect())
    assert got == [(1, 100.0, 60.0), (2, 100.0, 60.0), (3, 100.0, 60.0)]
    f = sorted(((r.valid_from or dt.date.min), r.valid_to, r.factor) for r in split_factors(s).collect())
    assert f == [(dt.date.min, dt.date(2024, 1, 2), 6.0), (dt.date(2024, 1, 2), dt.date(2024, 1, 3), 3.0),
                 (dt.date(2024, 1, 3), None, 1.0)]


def test_continuous_futures_depths(spark):
    c = spark.createDataFrame([("BIN:F", 1, dt.date(2024, 1, 10)), ("BIN:F", 2, dt.date(2024, 1, 20)),
                               ("BIN:F", 3, dt.date(2024, 1, 30)), ("BIN:F", 3, dt.date(2024, 1, 30))],
                              "root string, contract_id long, expiry date")
    rows = []
    seq = 0
    for day in (10, 11, 21):
        for cid in (1, 2, 3):
            seq += 1
            rows.append(("BIN:F", cid, dt.datetime(2024, 1, day, 12), seq, 1.0, 1.0, None))
    t = spark.createDataFrame(rows, "root string, contract_id long, ts timestamp_ntz, seq long, price double, "
                                    "size double, received_at timestamp_ntz")
    for depth, want in ((1, {10: 1, 11: 2, 21: 3}), (2, {10: 2, 11: 3})):
        got = {r.ts.day: r.contract_id for r in continuous_futures(t, c, _ex(spark), depths=(depth,)).collect()}
        assert got == want
    sched = {(r.depth, r.contract_id): (r.first_date, r.last_date) for r in roll_schedule(c).collect()}
    assert sched[(1, 1)] == (None, dt.date(2024, 1, 10))
    assert sched[(2, 3)] == (dt.date(2024, 1, 11), dt.date(2024, 1, 20))
    assert (2, 1) not in sched
