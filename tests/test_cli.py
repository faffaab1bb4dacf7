from barspark.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_history" in listed and "stream_bars" in listed
    assert listed == job_names()


def test_runs_a_job(spark, small_dir, tmp_path, capsys):
    out = tmp_path / "bars"
    assert main(["daily_bars", small_dir, "--out", str(out)]) == 0
    written = spark.read.parquet(str(out))
    assert written.columns == ["symbol", "datetime", "open", "high", "low", "close", "volume"]
    assert written.count() > 0
