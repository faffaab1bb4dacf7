"""Plan checks: batch jobs stay on the JVM and keep windows partitioned."""

import re

import pytest

from barspark.plans import jobs

BATCH_JOBS = [
    "bucket_ticks", "intraday_bars", "daily_bars", "weekly_bars", "monthly_bars", "rollup_bars",
    "rollup_daily_to_monthly", "last_n_bars", "daily_history", "close_series", "get_hist", "get_hist_future",
    "short_histories", "quote_snapshot", "quote_snapshot_as_of", "daily_change_series", "trim_captures",
    "decode_messages", "parse_bars", "fill_missing_bars", "fill_missing_compat", "capture_status",
    "capture_chunk_anomalies", "reconcile_captured_bars", "continuous_futures", "roll_schedule",
    "continuous_future_bars", "duplicate_ticks", "late_ticks", "symbol_history_span", "hot_symbols_approx",
    "active_symbols_approx", "tick_price_quantiles_approx", "normalize_requests", "qualify_symbols",
    "resolve_symbols", "unknown_symbols", "request_errors", "parse_search_results", "search_hits_vs_listings",
    "to_exchange_time", "label_sessions", "extended_session_bars", "session_volume_summary", "adjust_splits",
    "split_factors", "validate_splits", "adjusted_daily_bars",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_partitioned_windows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
    windows = list(re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan))
    for m in windows:
        assert m.group(1).strip(), f"{name}: window without a partition key"
    if name in ("last_n_bars", "close_series", "roll_schedule", "fill_missing_compat"):
        assert windows, f"{name}: expected a window in the plan"


def test_tick_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.get_hist(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,QBIT:ZORAUSD\)", plan)
    daily = _plan(jobs.daily_bars(spark, small_dir))
    assert "received_at" not in re.search(r"ReadSchema: (struct<[^>]*>)", daily).group(1)
