"""Parsing and grouping rules on small made-up rows."""

import datetime

from pyspark.sql import functions as F

from fieldbook.plans import calls, flights, trips


def test_iso_week_is_grouped_within_the_calendar_year(spark):
    df = spark.createDataFrame([("12/31/2018",), ("01/01/2018",), ("06/15/2018",)], "d string")
    weeks = [r[0] for r in df.select(F.weekofyear(F.try_to_date("d", calls.DATE_PATTERN))).collect()]
    assert weeks == [1, 1, 24]


def test_twelve_hour_clock_and_letter_priorities(spark):
    # Made-up export rows for the test.
    raw = spark.createDataFrame(
        [("01/02/2018 12:05:00 AM", "E"), ("01/02/2018 12:05:00 PM", "2"), ("02/30/2018 01:00:00 PM", " 3"), (None, None)],
        "AvailableDtTm string, OriginalPriority string")
    got = raw.select(calls.to_wall_clock("AvailableDtTm", calls.TIMESTAMP_PATTERN).alias("t"),
                     calls.to_int("OriginalPriority").alias("p")).collect()
    assert got[0].t == datetime.datetime(2018, 1, 2, 0, 5) and got[0].p is None
    assert got[1].t == datetime.datetime(2018, 1, 2, 12, 5) and got[1].p == 2
    assert got[2].t is None
    assert got[3].t is None and got[3].p is None


def test_flight_dates_follow_the_chosen_year(spark):
    df = spark.createDataFrame([("02291230",), ("02301230",), ("03150800",)], "date string")
    leap = [r[0] for r in df.select(flights.departure_time(F.col("date"), 2000)).collect()]
    plain = [r[0] for r in df.select(flights.departure_time(F.col("date"), 2001)).collect()]
    assert leap == [datetime.datetime(2000, 2, 29, 12, 30), None, datetime.datetime(2000, 3, 15, 8, 0)]
    assert plain == [None, None, datetime.datetime(2001, 3, 15, 8, 0)]


def test_trip_times_without_leading_zeros(spark):
    raw = spark.createDataFrame([("1/5/2015 8:41",), ("12/31/2015 23:05",), ("13/1/2015 1:00",)], "s string")
    got = [r[0] for r in raw.select(trips.to_wall_clock("s", trips.TIME_PATTERN)).collect()]
    assert got == [datetime.datetime(2015, 1, 5, 8, 41), datetime.datetime(2015, 12, 31, 23, 5), None]


def test_wall_clock_survives_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("03/11/2018 02:30:00 AM",), ("02/30/2018 01:00:00 PM",)], "t string")
        got = [r[0] for r in df.select(calls.to_wall_clock("t", calls.TIMESTAMP_PATTERN)).collect()]
        flight = spark.createDataFrame([("03111430",)], "date string").select(
            flights.departure_time(F.col("date"), 2018)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [datetime.datetime(2018, 3, 11, 2, 30), None]
    assert flight == datetime.datetime(2018, 3, 11, 14, 30)
