"""Estimated air temperatures: held-back error, repeats and missing values."""

import datetime
import math
import random
from tempfile import TemporaryDirectory

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import climate, weather

from .helpers import spark_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_estimates_of_held_back_and_missing_readings(spark, request, folder):
    tables = request.getfixturevalue(folder)
    obs = weather.observations(spark, tables).dropna(subset=climate.PLACE_AND_TIME)
    got = climate.weather_fill_temperature(spark, tables)
    test = got.where("role = 'test'")
    assert got.where("role = 'missing'").count() == obs.where("AirTemperature = 999.9").count()
    assert test.count() == obs.where("AirTemperature BETWEEN -129 AND 134 AND year(ObservationDate) % 10 = 9").count()
    assert got.where(F.col("EstimatedAirTemperature").isNull() | F.isnan("EstimatedAirTemperature")).count() == 0
    error, spread = test.agg(F.sqrt(F.avg((F.col("EstimatedAirTemperature") - F.col("AirTemperature")) ** 2)), F.stddev_pop("AirTemperature")).first()
    assert error <= 0.7 * spread


def test_learns_a_made_up_climate(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        latitude, elevation = rng.uniform(-70, 70), rng.choice([0, 500, 2500, climate.NO_ELEVATION])
        date, hour = datetime.date(1971, 1, 1) + datetime.timedelta(rng.randrange(365)), rng.randrange(24)
        season = math.cos(2 * math.pi * date.timetuple().tm_yday / 365.25)
        height = 0 if elevation == climate.NO_ELEVATION else elevation / 500
        rows.append((date, hour * 100, latitude, 10.0, elevation, 25 - latitude ** 2 / 150 - latitude / 5 * season - height - 3 * math.cos(hour * math.pi / 12)))
    readings = spark.createDataFrame(rows, "ObservationDate date, ObservationHour int, Latitude double, Longitude double, Elevation int, AirTemperature double")
    estimate = climate.fit_usual_temperature(readings.limit(2000))
    error = readings.select(F.abs(estimate - F.col("AirTemperature")).alias("e")).agg(F.avg("e")).first()[0]
    assert error < 0.3
    nothing = climate.fit_usual_temperature(readings.limit(0))
    assert readings.limit(1).select(nothing).first()[0] == 0


def test_suspect_and_clean_observations_are_all_there_are(spark, odd, tmp_path):
    out = str(tmp_path / "judged")
    suspect = climate.weather_suspect_temperatures(spark, odd, out=out)
    saved = spark.read.parquet(out)
    assert spark_rows(saved.select(*weather.OBSERVATION_COLUMNS)) == spark_rows(weather.observations(spark, odd))
    assert saved.where("suspect = 'true'").count() == suspect.count() > 0


def test_a_warm_thermometer_moves_no_anomaly(spark, odd):
    lines = weather.raw_lines(spark, odd)
    valid = weather.observations(spark, odd).where("ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134")
    sites = valid.groupBy("WeatherStation", "WBAN").agg(F.count("*").alias("n"), F.max("AirTemperature").alias("hottest"))
    site = sites.where("hottest < 100").orderBy(F.desc("n"), "WeatherStation", "WBAN").first()  # still valid when 2 degrees warmer
    reading = F.substring("line", 88, 5)
    warmer = F.concat(F.substring("line", 1, 87), F.format_string("%+05d", reading.try_cast("int") + 20), F.substring("line", 93, 10_000))
    here = (F.substring("line", 5, 11) == site.WeatherStation + site.WBAN) & reading.try_cast("int").between(-1290, 1000)
    with TemporaryDirectory() as folder:
        lines.withColumn("line", F.when(here, warmer).otherwise(F.col("line"))).write.parquet(f"{folder}/weather_lines.parquet")
        changed = spark_rows(climate.weather_yearly_anomaly(spark, folder))
    assert changed == spark_rows(climate.weather_yearly_anomaly(spark, odd))
