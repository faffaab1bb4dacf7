"""Runs that stop, start again or repeat, and stores that must not keep what was replaced. All rows are made up."""

import datetime as dt
import os

from barspark.plans.captures_store import decode_into
from barspark.plans.stores import upsert
from barspark.operators.captures import decode_messages
from barspark.sources.files import read_bars, read_ticks
from tests.test_captures import CAP_DDL, DONE, T0, data_chunk, frame

DAY = dt.datetime(2024, 12, 2)


def tick(seq, minute, price, late_hours=0.0, symbol="QBIT:AAA"):
    at = DAY + dt.timedelta(hours=10, minutes=minute)
    return (symbol, at, seq, float(price), 1.0, at + dt.timedelta(hours=late_hours))


def test_first_write_of_a_store_keeps_one_row_per_key(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 6, "x"), ("b", 1, 7, "y")], "k string, at int, v int, part string")
    upsert(rows, str(tmp_path / "store"), ["k"], ["part"], prefer=["at"])
    assert sorted((r["k"], r["v"]) for r in spark.read.parquet(str(tmp_path / "store")).collect()) == [("a", 6), ("b", 7)]


def test_decoding_again_without_a_series_leaves_no_old_bars(spark, tmp_path):
    at = DAY
    bars = data_chunk([[str(T0), "1", "2", "0.5", "1.5", "10"]])

    def captures(*second):
        rows = [("c1", "QBIT:AAA", "1D", 0, at, bars), ("c1", "QBIT:AAA", "1D", 1, at, DONE)]
        return spark.createDataFrame(rows + [("c2", "QBIT:AAA", "1D", i, at, c) for i, c in enumerate(second)], CAP_DDL)

    decode_into(captures(bars, DONE), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 2
    decode_into(captures(frame('{"m":"symbol_error","p":["cs_x"]}')), str(tmp_path))
    assert [r["capture_id"] for r in spark.read.parquet(str(tmp_path / "bars")).collect()] == ["c1"]


def test_decoding_again_empties_the_folder_of_a_capture_without_bars(spark, tmp_path):
    bars = data_chunk([[str(T0), "1", "2", "0.5", "1.5", "10"]])
    for chunk, left in ((bars, 1), (frame('{"m":"symbol_error","p":["cs_x"]}'), 0)):
        decode_into(spark.createDataFrame([("c1", "QBIT:AAA", "1D", 0, DAY, chunk)], CAP_DDL), str(tmp_path))
        assert spark.read.parquet(str(tmp_path / "bars")).count() == left


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    ticks = "No,Extra,Sym,When,Px,Qty,Got\n7,zz,QBIT:AAA,2024-01-02 03:04:05,1.5,2,2024-01-02 03:04:06\n"
    (tmp_path / "t.csv").write_text(ticks)
    names = {"symbol": "Sym", "ts": "When", "seq": "No", "price": "Px", "size": "Qty", "received_at": "Got"}
    row = read_ticks(spark, str(tmp_path / "t.csv"), "csv", names).first()
    assert (row["symbol"], row["seq"], row["price"], row["ts"]) == ("QBIT:AAA", 7, 1.5, dt.datetime(2024, 1, 2, 3, 4, 5))
    (tmp_path / "b.csv").write_text("volume,close,low,high,open,note,datetime,symbol\n6,5,4,3,2,n,2024-01-02 00:00:00,S\n")
    bar = read_bars(spark, str(tmp_path / "b.csv"), "csv").first()
    assert (bar["symbol"], bar["open"], bar["volume"]) == ("S", 2.0, 6.0)


def test_parameters_keep_a_bare_nan(spark):
    chunk = frame('{"m":"data","p":[1, NaN]}') + frame('{"p":[2],"m":"x"}') + frame('{"m":"y","p":[3],"t":4}')
    rows = spark.createDataFrame([("c", "S", "1D", 0, DAY, chunk)], CAP_DDL)
    assert [r["params"] for r in decode_messages(rows).orderBy("pos").collect()] == ["[1, NaN]", "[2]", "[3]"]
    other = frame('{"m":"data","p":[1, NaN, "a NaN"],"t":4}')
    rows = spark.createDataFrame([("c", "S", "1D", 0, DAY, other)], CAP_DDL)
    assert decode_messages(rows).first()["params"].replace(" ", "") == '[1,NaN,"aNaN"]'
