import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barspark.operators import correlations
from barspark.operators.correlations import return_correlations
from barspark.operators.suggestions import suggest_symbols
from barspark.operators.captures import fill_missing_bars, parse_bars
from barspark.operators.requests import normalize_requests
from barspark.plans import jobs
from barspark.plans.captures_store import captured_bar_winners, merge_bar_versions, restated_bars
from barspark.sources.tables import Market


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_against_all_pairs(spark):
    rng = random.Random(5)

    def changed(text):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randrange(2):]
        return text

    roots = ["".join(rng.choice("abcd") for _ in range(n)) for n in (0, 1, 2, 3, 5, 7, 22, 24, 25, 26, 27, 60) for _ in range(3)]
    listed = {f"{rng.choice(['NSE', 'VELA'])}:{changed(r)}" for r in roots for _ in range(4)} | {"VELA:ABCDEF", "plain"}
    asked = {f"{rng.choice(['nse', 'OTHER'])}:{changed(r)} " for r in roots} | {"VELA: abcdef", "plane", "x" * 5000}
    want = []
    for symbol in asked:
        exchange, _, ticker = symbol.rpartition(":") if ":" in symbol else (None, "", symbol)
        near = []
        for other in listed:
            other_exchange, _, other_ticker = other.rpartition(":") if ":" in other else (None, "", other)
            if abs(len(ticker.strip(" ")) - len(other_ticker)) <= 2:
                n = edits(ticker.lower().strip(" "), other_ticker.lower().strip(" "))
                elsewhere = exchange is None or other_exchange is None or exchange.lower() != other_exchange.lower()
                near.append((n, elsewhere, other.encode(), other))
        want += [(symbol, i, s, n) for i, (n, _, _, s) in enumerate(sorted(x for x in near if x[0] <= 2)[:3], 1)]
    got = suggest_symbols(spark.createDataFrame([(s,) for s in asked], "symbol string"),
                          spark.createDataFrame([(s,) for s in listed], "symbol string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_correlations_against_pandas(spark):
    rng = np.random.default_rng(3)
    days = pd.date_range("2024-01-01", periods=60)
    table = pd.DataFrame(rng.normal(size=(60, 12)), index=days, columns=[f"S{i:02d}" for i in range(12)])
    table["S01"] = table["S00"] * 3 + 5
    table["S02"] = 0.1
    table.iloc[:5, 3] = 1e9
    table = table.mask(rng.random(table.shape) < 0.3)
    long = table.stack().rename("chp").reset_index().set_axis(["datetime", "symbol", "chp"], axis=1)
    changes = spark.createDataFrame([(r.symbol, r.datetime.to_pydatetime(), float(r.chp)) for r in long.itertuples()]
                                    + [("S00", None, float("nan")), ("S05", None, None)],
                                    "symbol string, datetime timestamp_ntz, chp double")
    for block in (512, 4):
        got = {(r.symbol_a, r.symbol_b): (r.days, r.correlation)
               for r in return_correlations(changes, 28, block).collect()}
        want = {}
        for a, b in itertools.combinations(table.columns, 2):
            both = table[[a, b]].dropna()
            if len(both) >= 28:
                flat = (both.nunique() == 1).any()
                want[a, b] = len(both), None if flat else np.corrcoef(both.to_numpy().T)[0, 1]
        assert got.keys() == want.keys()
        for pair, (n, value) in want.items():
            assert got[pair][0] == n
            assert got[pair][1] == (value if value is None else pytest.approx(value, abs=1e-9)), pair


def test_bar_versions_show_the_archive_as_it_stood(spark, odd_dir, tmp_path):
    captures = Market(spark, odd_dir).captures
    part = F.pmod(F.xxhash64("capture_id"), F.lit(2))
    once, parts = str(tmp_path / "once"), str(tmp_path / "parts")
    schema = merge_bar_versions(captures, once)
    for n in (1, 0, 1):
        merge_bar_versions(captures.where(part == n), parts)
    columns = [c for c in schema.names if c != "bar_date"]

    def rows(df):
        return sorted(map(repr, df.collect()))

    table = spark.read.schema(schema).parquet(f"{once}/versions").select(columns)
    assert rows(table) == rows(spark.read.schema(schema).parquet(f"{parts}/versions").select(columns))
    times = captures.groupBy("capture_id").agg(F.max("received_at").alias("time"))
    moments = sorted(r.time for r in times.collect())
    values = ["symbol", "interval", "datetime", "open", "high", "low", "close", "volume"]
    for at in (moments[len(moments) // 3], moments[-1]):
        then = captures.join(times.where(F.col("time") <= F.lit(at)), "capture_id", "left_semi")
        stood = table.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert rows(stood.select(values)) == rows(captured_bar_winners(then).select(values))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_answers_stop_at_holes(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    m = Market(spark, folder)
    spans, archive = {}, {}
    for r in fill_missing_bars(parse_bars(m.captures)).select("symbol", "interval", "capture_id", "datetime").collect():
        if r.datetime is not None:
            spans.setdefault((r.symbol, r.interval), {}).setdefault(r.capture_id, []).append(r.datetime)
    for r in restated_bars(m.captures, m.exchanges, m.splits).collect():
        archive.setdefault((r.symbol, r.interval), []).append(r.datetime)
    want, short = set(), set()
    for r in normalize_requests(m.requests).where("error is null").collect():
        key, found = (r.symbol, r.interval), []
        if key in archive and not r.extended_session:
            pieces = [(min(times), max(times)) for times in spans[key].values()]
            since, before = max(archive[key]), None
            while since != before:
                before, since = since, min([since, *[a for a, b in pieces if b >= since]])
            found = sorted(t for t in archive[key] if t >= since)[-r.n_bars:]
        want |= {(r.request_id, t, len(found) == r.n_bars) for t in found}
        if len(found) < r.n_bars:
            short.add(r.request_id)
    got = jobs.archive_history(spark, folder, str(tmp_path / "out")).select("request_id", "datetime", "complete").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.request_id for r in spark.read.parquet(str(tmp_path / "out" / "downloads")).collect()} == short


def test_correlations_of_a_block_are_computed_in_small_tables(spark, monkeypatch):
    rng, sizes, rows = np.random.default_rng(5), [], []
    compute = correlations._correlations
    monkeypatch.setattr(correlations, "_correlations", lambda x, y, *rest: sizes.append((len(x), len(y))) or compute(x, y, *rest))
    for i in range(300):
        rows.append((f"S{i:03d}", 0, 0, 0, np.arange(30, dtype="int32"), rng.normal(size=30)))
    block = pd.DataFrame(rows, columns=["symbol", "block", "low", "high", "days", "returns"])
    got = correlations.compare_block(block, 20)
    assert len(got) == 300 * 299 // 2 and (got.symbol_a < got.symbol_b).all()
    assert max(max(s) for s in sizes) <= correlations.AT_ONCE
    pair = got[(got.symbol_a == "S001") & (got.symbol_b == "S299")].correlation.iloc[0]
    assert pair == pytest.approx(np.corrcoef(rows[1][5], rows[299][5])[0, 1])
