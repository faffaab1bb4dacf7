import os

import pandas as pd

from barspark.plans import jobs
from tests.conftest import duck, rows_equal

SQL = os.path.join(os.path.dirname(jobs.__file__), "{}.sql")


def reference(data_dir, name):
    with open(SQL.format(name)) as f:
        return duck(data_dir).execute(f.read()).df()


def test_close_series_numbers_the_bars_of_the_daily_history(spark, small_dir):
    want = reference(small_dir, "daily_history").sort_values(["symbol", "datetime"])
    want["bar_no"] = want.groupby("symbol").cumcount()
    rows_equal(jobs.close_series(spark, small_dir).toPandas(), want, ["symbol", "bar_no"])
