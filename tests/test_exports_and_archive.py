"""Exports of unknown schema, published catalog tables, and folders kept by month."""

import glob
from decimal import Decimal, ROUND_FLOOR

import pytest
from pyspark.sql import functions as F

from fieldbook.functions.parse import floor_hundredths
from fieldbook.plans import calls, exports, publish, trips, weather
from fieldbook.session import unique_name
from fieldbook.sources import catalog

from .helpers import spark_rows


def test_export_with_line_breaks_and_malformed_records(spark, tmp_path):
    # Made-up export: values with separators, quotes and line breaks, and records with a field too many or too few.
    records = ['City,Note,Count', 'Aby,"x, ""y""\nsecond line",3', 'Bex,plain,4,surplus', 'Cor,"\n",5', 'Dun,short', 'Eck,,', 'Fee,"a\r\nb",12']
    (tmp_path / "export.csv").write_bytes("\n".join(records).encode() + b"\n")
    modes = exports.load_modes(spark, str(tmp_path / "export.csv"))
    assert modes["inferred"].dtypes == modes["clean"].dtypes == [("City", "string"), ("Note", "string"), ("Count", "int")]
    assert {t for _, t in modes["text"].dtypes} == {"string"}
    assert [(r.City, r.Count) for r in modes["inferred"].collect()] == [("Aby", 3), ("Bex", 4), ("Cor", 5), ("Dun", None), ("Eck", None), ("Fee", 12)]
    assert [tuple(r) for r in modes["clean"].collect()] == [("Aby", 'x, "y"\nsecond line', 3), ("Cor", "\n", 5), ("Eck", None, None), ("Fee", "a\r\nb", 12)]
    report = exports.load_report(spark, {"notes": (str(tmp_path / "export.csv"), ",")}).collect()
    assert {(r.mode, r.row_count) for r in report} == {("inferred", 6), ("text", 6), ("clean", 4)}
    assert len(report) == 9


def test_published_tables_hold_the_typed_rows(spark, odd):
    prefix = unique_name("Shelf") + "_"
    spark.range(3).createOrReplaceTempView("a_view_of_others")
    spark.sql(f"CREATE DATABASE {prefix}others")
    spark.range(3).write.saveAsTable(f"{prefix}others.numbers")
    first = spark_rows(publish.catalog_publish(spark, odd, prefix))
    assert spark_rows(publish.catalog_publish(spark, odd, prefix)) == first
    typed = publish.typed_exports(spark, odd)
    assert [r[:2] for r in first] == sorted((f"{prefix}{s}".lower(), t) for s, t in typed)
    for (subject, table), rows in typed.items():
        saved = spark.table(f"{prefix}{subject}.{table}")
        assert saved.dtypes == rows.dtypes
        assert spark_rows(saved) == spark_rows(rows)
    assert (f"{prefix}others".lower(), "numbers") in catalog.database_tables(spark, prefix)


def test_archive_folders_hold_all_calls_once(spark, odd, tmp_path):
    out, typed = str(tmp_path / "archive"), calls.typed_calls(spark, odd)
    calls.save_monthly_archive(spark, odd, out, year_pattern="yy", month_pattern="MMM")
    for _ in range(2):  # the second run replaces the first
        archive = calls.save_monthly_archive(spark, odd, out)
        assert archive.drop("CallDateYear", "CallDateMonth").dtypes == typed.dtypes
        assert spark_rows(archive.drop("CallDateYear", "CallDateMonth")) == spark_rows(typed)
    assert not glob.glob(f"{out}/CallDateYear=1[0-9]")
    march = archive.where("CallDateYear = '2018' AND CallDateMonth = '3'")
    assert march.count() == typed.where("year(CallDate) = 2018 AND month(CallDate) = 3").count() > 0
    assert len(glob.glob(f"{out}/CallDateYear=2018/CallDateMonth=3/*.parquet")) == 1


def test_calls_without_a_date_have_a_folder(spark, tmp_path):
    raw = spark.createDataFrame([(1, "03/07/2018"), (2, "02/30/2018"), (3, None)], "CallNumber bigint, CallDate string")
    columns = {c: F.lit(None).cast(t) for c, t in (f.strip().split(" ") for f in calls.CALL_SCHEMA_DDL.split(","))
               if c not in raw.columns}
    texts = {c: F.lit(None).cast("string") for c in ("WatchDate", "AvailableDtTm", "OriginalPriority")}
    raw.withColumns({**columns, **texts}).write.parquet(str(tmp_path / "fire_calls.parquet"))
    got = {(r.CallDateYear, r.CallDateMonth): r.row_count for r in calls.calls_monthly_archive(spark, str(tmp_path)).collect()}
    assert got == {("2018", "3"): 1, (None, None): 2}


def test_stored_months_have_few_files_and_need_no_raw_lines(spark, odd, tmp_path):
    out = str(tmp_path / "typed")
    weather.weather_month_stats_stored(spark, odd, out=out)
    for folder in glob.glob(f"{out}/*/*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1, folder
    stored = spark.read.parquet(out)
    assert spark_rows(stored.select(*weather.OBSERVATION_COLUMNS)) == spark_rows(weather.observations(spark, odd))
    july = weather.weather_month_stats(spark, str(tmp_path / "no tables here"), month=7, typed_dir=out)
    assert spark_rows(july) == spark_rows(weather.weather_month_stats(spark, odd, month=7))
    assert "ObservationMonth" in str(july._jdf.queryExecution().executedPlan()).split("PartitionFilters: ")[1].split("]")[0]


def test_numbers_are_rounded_down_as_written(spark):
    texts = ["37.770000", "-122.445572", "-122.44", "-122.4400", "0.01", "-0.009", "-0.00", "5", "-5", "+3.1", "0.29", "1.15", "-0.0100000000000000000000001", "7."]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(floor_hundredths("t")).collect()
    assert [r[0] for r in got] == [int((Decimal(t) * 100).to_integral_value(ROUND_FLOOR)) for t in texts]
    bad = spark.createDataFrame([(None,), ("",), ("x",), ("1,5",), ("99999999999",), ("-",)], "t string")
    assert {r[0] for r in bad.select(floor_hundredths("t")).collect()} == {None}


def test_response_share_is_the_same_with_repeated_rows(spark, odd, tmp_path):
    raw = calls.raw_calls(spark, odd)
    raw.unionByName(raw.where("RowID LIKE '%1'")).write.parquet(str(tmp_path / "fire_calls.parquet"))
    assert spark_rows(calls.calls_response_sla(spark, str(tmp_path))) == spark_rows(calls.calls_response_sla(spark, odd))


def write_trips(spark, folder, rows):
    """Made-up trips: id, start, stop, bike, from, to."""
    trips_ = spark.createDataFrame(rows, "trip_id bigint, starttime string, stoptime string, bikeid int, from_station_id int, to_station_id int")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in trips.TRIP_SCHEMA if f.name not in trips_.columns}
    trips_.withColumns(rest).write.parquet(f"{folder}/bike_trips.parquet")


def test_station_stock_within_a_minute_and_over_midnight(spark, tmp_path):
    write_trips(spark, tmp_path, [
        (1, "1/5/2015 8:00", "1/5/2015 8:10", 1, 7, 8), (2, "1/5/2015 8:10", "1/6/2015 0:05", 2, 8, 7),
        (3, "1/5/2015 8:10", "bad text", 3, 8, 7), (4, None, "1/5/2015 9:00", 4, 9, 9)])
    got = sorted((r.station_id, r.trip_date.day, r.departures, r.arrivals, r.bikes_needed) for r in trips.trips_station_stock(spark, str(tmp_path)).collect())
    # Station 8 has two departures in the minute in which a bike arrives: both come first.
    assert got == [(7, 5, 1, 0, 1), (7, 6, 0, 1, 0), (8, 5, 2, 1, 2), (9, 5, 0, 1, 0)]


def test_relocations_follow_a_bike_from_day_to_day(spark, tmp_path):
    write_trips(spark, tmp_path, [
        (2, "1/5/2015 8:00", None, 1, 2, 3), (1, "1/5/2015 8:00", None, 1, 1, 2),  # at the same minute, by trip id
        (3, "1/9/2015 7:00", None, 1, 5, 5), (4, "1/9/2015 9:00", None, 1, 5, 1), (5, None, None, 1, 6, 6), (6, "1/9/2015 9:00", None, 2, 4, 4)])
    got = sorted(tuple(r) for r in trips.trips_bike_relocations(spark, str(tmp_path)).collect())
    assert got == [(3, 1, 0), (5, 0, 1)]
