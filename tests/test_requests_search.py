import pandas as pd
import pytest

from barspark.operators.requests import normalize_requests, qualify_symbols, resolve_symbols
from barspark.plans.history import get_hist
from barspark.sources.tables import Market

REQ_DDL = ("request_id long, symbol string, exchange string, interval string, n_bars int, "
           "fut_contract string, extended_session boolean")


def test_contract_that_is_no_whole_number_is_named_in_the_error(spark, small_dir):
    for bad in (1.5, True, "x"):
        with pytest.raises(ValueError, match=str(bad)):
            get_hist(Market(spark, small_dir), "NIFTY", "NSE", fut_contract=bad)
    assert get_hist(Market(spark, small_dir), "MCX:GOLD", fut_contract="x").count() == 0


def test_qualify_and_normalize_table(spark):
    rows = [(1, "SOLUSD", "BINANCE", None, None, None, None), (2, "NIFTY", None, "hour_1", 5, "1", True),
            (3, "MCX:GOLD", "NSE", "1H", 10, "x", None), (4, "nifty", "NSE", "1D", 0, "0", None),
            (5, "NIFTY", "NSE", "monthy", 10, "1.5", None), (6, "A", "NSE", "1W", 3, " 1", None),
            (7, "A", "NSE", "weekly", 3, "01", None), (8, "A", "NSE", "", 3, "-1", None)]
    r = spark.createDataFrame(rows, REQ_DDL)
    q = {x.request_id: (x.qualified, x.error) for x in qualify_symbols(r).collect()}
    assert q[1] == ("BINANCE:SOLUSD", None) and q[2] == ("NSE:NIFTY1!", None)
    assert q[3] == ("MCX:GOLD", None) and q[4] == ("NSE:nifty0!", None)
    assert q[5] == (None, "bad_contract") and q[6] == (None, "bad_contract")
    assert q[7] == ("NSE:A1!", None) and q[8] == ("NSE:A-1!", None)
    n = {x.request_id: x for x in normalize_requests(r).collect()}
    assert (n[1].exchange, n[1].interval, n[1].n_bars, n[1].extended_session, n[1].error) == ("BINANCE", "1D", 10,
                                                                                               False, None)
    assert (n[2].interval, n[2].fut_contract) == ("1H", 1)
    assert (n[3].fut_contract, n[3].error) == (None, None)
    assert (n[4].n_bars, n[4].error) == (None, "bad_n_bars")
    assert (n[5].interval, n[5].error) == (None, "bad_interval")
    assert n[6].error == "bad_contract" and n[7].fut_contract == 1 and n[8].error == "bad_interval"


def test_resolve_futures_by_root(spark, small_dir):
    m = Market(spark, small_dir)
    root = m.contracts.first().root
    ex, tick = root.split(":", 1)
    r = spark.createDataFrame([(1, tick, ex, None, None, "2", None), (2, "NOPE", "ZETA", None, None, None, None)],
                              REQ_DDL)
    got = {x.request_id: (x.root, x.known) for x in resolve_symbols(r, m.listings, m.contracts).collect()}
    assert got == {1: (root, True), 2: (None, False)}


def _brute_search(listings: pd.DataFrame, text, exchange):
    out = []
    if text is None:
        return out
    t = text.lower()
    for row in listings.itertuples(index=False):
        s = row.short_name.lower()
        d = row.description.lower() if row.description is not None else None
        if exchange and row.exchange.lower() != exchange.lower():
            continue
        if s == t:
            cat = 1
        elif s.startswith(t):
            cat = 2
        elif t in s:
            cat = 3
        elif d is not None and t in d:
            cat = 4
        else:
            continue
        out.append((cat, row.symbol))
    return [(i + 1, sym) for i, (_, sym) in enumerate(sorted(out))]


def test_generic_tick_readers(spark, small_dir, tmp_path):
    from barspark.sources.files import read_ticks

    m = Market(spark, small_dir)
    m.ticks.write.json(str(tmp_path / "json"))
    got = read_ticks(spark, str(tmp_path / "json"), "json", symbols=["QBIT:ZORAUSD"])
    assert got.count() == m.ticks.where("symbol = 'QBIT:ZORAUSD'").count()
    assert dict(got.dtypes)["ts"] == "timestamp_ntz"
