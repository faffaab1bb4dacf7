import os

import duckdb
import pandas as pd
import pytest

from barspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "barspark-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def rows_equal(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-9):
    """Compare two frames as sets of rows keyed by ``key``; floats within ``rel``."""
    cols = list(got.columns)
    want = want[cols]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = got.copy()
    w = want.copy()
    for c in cols:
        if str(g[c].dtype).startswith("datetime") or str(w[c].dtype).startswith("datetime"):
            g[c] = pd.to_datetime(g[c]).astype("datetime64[us]")
            w[c] = pd.to_datetime(w[c]).astype("datetime64[us]")
    m = g.merge(w, on=list(key), how="outer", suffixes=("_got", "_want"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head(10).to_string()
    for c in cols:
        if c in key:
            continue
        a, b = m[c + "_got"], m[c + "_want"]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            both_nan = a.isna() & b.isna()
            close = (a - b).abs() <= rel * pd.concat([a.abs(), b.abs()], axis=1).max(axis=1) + 1e-12
            bad = ~(both_nan | close)
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c} differs:\n{m[bad].head(5).to_string()}"
