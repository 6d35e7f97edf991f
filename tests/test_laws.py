"""Whole-table identities the jobs must keep."""

from pyspark.sql import functions as F

from fieldbook.plans import calls, candy, flights, weather


def test_quarantine_and_clean_lines_make_up_the_input(spark, odd, tmp_path):
    out = str(tmp_path / "quality")
    bad = weather.weather_invalid_lines(spark, odd, out=out)
    clean = spark.read.parquet(f"{out}/clean")
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet")
    assert bad.count() + clean.count() == lines.count()
    assert clean.where("ObservationDate IS NULL").count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"short", "bad_date"}


def test_copies_add_up_to_the_input(spark, odd):
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet").count()
    assert weather.weather_dedup_observations(spark, odd).agg(F.sum("copies")).first()[0] == lines
    rows = spark.read.parquet(f"{odd}/fire_calls.parquet").count()
    assert calls.calls_distinct_rows(spark, odd).agg(F.sum("copies")).first()[0] == rows


def test_band_counts_add_up_per_origin(spark, odd):
    per_origin = {r.origin: r["count"] for r in
                  spark.read.parquet(f"{odd}/departure_delays.parquet").groupBy("origin").count().collect()}
    bands = flights.flights_delay_band_counts(spark, odd).groupBy("origin").agg(F.sum("flights").alias("n"))
    assert {r.origin: r.n for r in bands.collect()} == per_origin


def test_colour_shares_sum_to_one(spark, odd):
    sums = candy.candy_color_share(spark, odd).groupBy("State").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_invalid_dates_and_time_parts_partition_the_flights(spark, odd):
    bad = flights.flights_invalid_dates(spark, odd).count()
    parts = flights.flights_time_parts(spark, odd)
    good = parts.where(F.col("Date_Format").isNotNull() & F.col("delay").isNotNull()).count()
    assert bad + good == spark.read.parquet(f"{odd}/departure_delays.parquet").count()
