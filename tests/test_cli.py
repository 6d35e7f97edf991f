from fieldbook.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    main(["list"])
    listed = capsys.readouterr().out
    assert "weather_month_stats" in listed and "trips_top_routes" in listed
    assert len(jobs()) >= 75


def test_run_writes_parquet(spark, small, tmp_path):
    out = str(tmp_path / "by_month")
    main(["run", "calls_by_month", small, "--param", "year=2018", "--out", out])
    assert spark.read.parquet(out).columns == ["CallDateMonth", "count"]
