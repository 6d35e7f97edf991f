"""Trip table kept current by deliveries, and forecasts of trips."""

import datetime
import random

from pyspark.sql import functions as F

from fieldbook.plans import trips

from .helpers import spark_rows

JANUARY, FEBRUARY = datetime.date(2015, 1, 1), datetime.date(2015, 2, 1)


def test_deliveries_complete_trips_and_may_come_twice(spark, small, tmp_path):
    table = str(tmp_path / "trips")
    typed = trips.typed_trips(spark, small).where("starttime IS NOT NULL").cache()
    january = typed.where("month(starttime) = 1")
    still_open = january.withColumns({c: F.lit(None).cast(typed.schema[c].dataType) for c in ("stoptime", "tripduration", "to_station_id", "to_station_name")})
    own = typed.columns
    assert trips.saved_trips(spark, table).count() == 0
    trips.merge_delivery(spark, table, still_open, JANUARY)
    assert spark_rows(trips.saved_trips(spark, table).select(own)) == spark_rows(still_open)
    second = january.unionByName(typed.where("month(starttime) = 2"))
    for _ in range(2):
        trips.merge_delivery(spark, table, second, FEBRUARY)
        saved = trips.saved_trips(spark, table)
        assert spark_rows(saved.select(own)) == spark_rows(second)
        dates = {tuple(r) for r in saved.select("start_month", "first_delivery", "last_delivery").distinct().collect()}
        assert dates == {("2015-01", JANUARY, FEBRUARY), ("2015-02", FEBRUARY, FEBRUARY)}


def write_starts(spark, folder, starts):
    """Made-up trips: station and start time."""
    rows = [(i, station, f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}") for i, (station, t) in enumerate(starts)]
    frame = spark.createDataFrame(rows, "trip_id bigint, from_station_id int, starttime string")
    frame.withColumns({f.name: F.lit(None).cast("string" if f.name == "stoptime" else f.dataType) for f in trips.TRIP_SCHEMA if f.name not in frame.columns}).write.parquet(f"{folder}/bike_trips.parquet")


def test_forecast_follows_station_and_hour_and_ignores_the_test_days(spark, tmp_path):
    rng, first = random.Random(1), datetime.datetime(2015, 1, 1)
    starts = []
    for day in range(60):
        for station, busy in ((1, 8), (2, 17)):  # one station has a morning peak, the other an evening peak
            hours = [busy] * (6 * station) + [rng.randrange(24) for _ in range(4)]
            starts += [(station, first + datetime.timedelta(day, hours=h, minutes=rng.randrange(60))) for h in hours]
    write_starts(spark, tmp_path / "a", starts)
    got = trips.trips_demand_forecast(spark, str(tmp_path / "a")).cache()
    assert got.count() == 2 * 14 * 24 and got.agg(F.sum("trips")).first()[0] == sum((t - first).days >= 46 for _, t in starts)
    sums = {(r.station_id, r.start_hour): r for r in got.groupBy("station_id", "start_hour").agg(F.sum("expected_trips").alias("e"), F.sum("trips").alias("t")).collect()}
    errors, counts = [r.e - r.t for r in sums.values()], [r.t for r in sums.values()]
    mean = sum(counts) / len(counts)
    assert sum(e * e for e in errors) < 0.5 * sum((c - mean) ** 2 for c in counts)
    # Other trips on the test days change no forecast as long as the latest date stays.
    kept = [s for s in starts if (s[1] - first).days < 46] + [(3, first + datetime.timedelta(59))]
    write_starts(spark, tmp_path / "b", kept)
    assert spark_rows(trips.trips_demand_forecast(spark, str(tmp_path / "b")).drop("trips")) == spark_rows(got.drop("trips"))


def test_forecast_without_trips_to_learn_from(spark, tmp_path):
    write_starts(spark, tmp_path, [(1, datetime.datetime(2015, 1, 1, 5))])
    assert trips.trips_demand_forecast(spark, str(tmp_path)).count() == 0
