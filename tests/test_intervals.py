import datetime as dt

from pyspark.sql import functions as F

from barspark.functions.intervals import INTERVALS, bar_start, interval_code


def _start(spark, local, code, anchor):
    df = spark.createDataFrame([(local,)], "t timestamp_ntz")
    return df.select(bar_start(F.col("t"), code, F.lit(anchor)).alias("s")).first().s


def test_hourly_anchor(spark):
    assert _start(spark, dt.datetime(2024, 1, 2, 10, 14, 59), "1H", 555) == dt.datetime(2024, 1, 2, 9, 15)
    assert _start(spark, dt.datetime(2024, 1, 2, 10, 15, 0), "1H", 555) == dt.datetime(2024, 1, 2, 10, 15)


def test_bar_before_open_starts_previous_day(spark):
    assert _start(spark, dt.datetime(2024, 1, 2, 0, 10), "4H", 570) == dt.datetime(2024, 1, 1, 21, 30)


def test_weekly_starts_monday(spark):
    assert _start(spark, dt.datetime(2024, 1, 7, 12), "1W", 0) == dt.datetime(2024, 1, 1)
    assert _start(spark, dt.datetime(2024, 1, 8, 0), "1W", 0) == dt.datetime(2024, 1, 8)


def test_monthly_is_a_month(spark):
    assert _start(spark, dt.datetime(2024, 2, 29, 23, 59), "1M", 0) == dt.datetime(2024, 2, 1)


def test_per_row_codes_match_literal(spark):
    t = dt.datetime(2024, 3, 5, 13, 47, 12)
    rows = [(t, code) for code in INTERVALS.values()]
    df = spark.createDataFrame(rows, "t timestamp_ntz, code string")
    got = {r.code: r.s for r in df.select("code", bar_start(F.col("t"), F.col("code"), F.lit(555)).alias("s")).collect()}
    for code in INTERVALS.values():
        assert got[code] == _start(spark, t, code, 555), code


def test_interval_names_and_codes(spark):
    df = spark.createDataFrame([("hour_1",), ("1H",), ("monthy",), ("60",), ("DAILY",), ("",)], "i string")
    got = [r.c for r in df.select(interval_code(F.col("i")).alias("c")).collect()]
    assert got == ["1H", "1H", None, None, None, None]
