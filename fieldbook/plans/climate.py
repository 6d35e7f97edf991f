"""What air temperature is usual for a place and season, and what departs from it.

The model behind :func:`weather_fill_temperature` is a linear regression on smooth functions of position and elevation, each of them free to vary over the year, and
of the hour, whose swing depends on latitude and season.  It is fitted from one pass of sums over the readings,
so its cost grows with their number and what reaches the driver doesn't.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.materialize import materialize
from fieldbook.plans.weather import (
    INGEST_SQL, MISSING_MARKERS, OBSERVATION_COLUMNS, OBSERVATIONS_SQL, observations, valid_temperature,
)
from fieldbook.session import work_dir

PLACE_AND_TIME = ["ObservationDate", "ObservationHour", "Latitude", "Longitude", "Elevation"]
NO_ELEVATION = 9999  # marks an unknown elevation


def _terms() -> list[Column]:
    """Model inputs: products of functions of the place with functions of the season or the hour."""
    one = F.lit(1.0)
    latitude = F.greatest(F.least(F.col("Latitude") / 90, one), -one)
    longitude = F.greatest(F.least(F.col("Longitude") / 180, one), -one)
    unknown = (F.col("Elevation") == NO_ELEVATION).cast("double")
    elevation = F.when(unknown == 0, F.greatest(F.least(F.col("Elevation") / 3000, F.lit(3.0)), F.lit(-0.2))).otherwise(0.0)
    year = F.dayofyear("ObservationDate") * (2 * math.pi / 365.25)
    day = (F.floor(F.col("ObservationHour") / 100) + F.col("ObservationHour") % 100 / 60) * (2 * math.pi / 24)
    place = [one, latitude, latitude ** 2, latitude ** 3, longitude, longitude ** 2, latitude * longitude, elevation, elevation * latitude, unknown]
    season = [one, F.cos(year), F.sin(year), F.cos(2 * year), F.sin(2 * year)]
    swing = [one, latitude, F.cos(year)]
    terms = [p * s for p in place for s in season] + [h * s for h in (F.cos(day), F.sin(day)) for s in swing]
    return terms[1:]  # the first one is constant


def fit_usual_temperature(readings: DataFrame) -> Column:
    """The estimate as an expression of place, date and hour; 0 degrees if there are no readings to learn from."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    if readings.isEmpty():
        return F.lit(0.0)
    rows = readings.select(array_to_vector(F.array(*_terms())).alias("features"), "AirTemperature")
    model = LinearRegression(labelCol="AirTemperature", solver="normal", regParam=1e-3).fit(rows)
    weighted = [term * float(weight) for term, weight in zip(_terms(), model.coefficients)]
    return reduce(lambda total, term: total + term, weighted, F.lit(float(model.intercept)))


def weather_fill_temperature(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Estimate the air temperature wherever the reading is missing (role ``missing``).

    Readings of years ending in 9 are held back and estimated too (role ``test``), so the result shows how far
    the estimates can be trusted.  Observations without a place, date or hour are left out.
    """
    obs = observations(spark, tables_dir, typed_dir).select("WeatherStation", "WBAN", *PLACE_AND_TIME, "AirTemperature")
    placed = materialize(obs.dropna(subset=PLACE_AND_TIME), "placed_observations")
    held_back = F.year("ObservationDate") % 10 == 9
    estimate = fit_usual_temperature(placed.where(valid_temperature() & ~held_back))
    missing = F.col("AirTemperature") == MISSING_MARKERS["missing_temperature"][1]
    role = F.when(missing, F.lit("missing")).when(valid_temperature() & held_back, F.lit("test"))
    return placed.withColumn("role", role).where(F.col("role").isNotNull()).select(
        "WeatherStation", "WBAN", "ObservationDate", "ObservationHour", "AirTemperature", "role", estimate.alias("EstimatedAirTemperature"))


def weather_suspect_temperatures(spark: SparkSession, tables_dir: str, limit: int = 6, least_rows: int = 10, out: str | None = None,
                                 typed_dir: str | None = None) -> DataFrame:
    """Set aside valid temperatures that are not believable for their site and calendar month.

    A reading is suspect if it differs from the median of its site and month by more than ``limit`` times the median
    difference.  All observations are saved under ``out``: ``suspect=true`` is the quarantine, ``suspect=false`` the
    clean rest.  Returns the suspect readings with what is usual.  Medians are taken over tenths of a
    degree, so the values held for a group are few, and compared as whole numbers, so no rounding decides.
    """
    place = ["WeatherStation", "WBAN", "_month"]
    obs = observations(spark, tables_dir, typed_dir).select(*OBSERVATION_COLUMNS)
    judged = F.col("ObservationDate").isNotNull() & valid_temperature()
    rows = obs.withColumns({"_month": F.when(judged, F.month("ObservationDate")), "_tenths": F.when(judged, F.round(F.col("AirTemperature") * 10).cast("int"))})
    rows = materialize(rows, "monthly_observations")
    readings = rows.where("_month IS NOT NULL").select(*place, "_tenths")
    usual = readings.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"), F.median("_tenths").alias("_usual")).where(F.col("_n") >= least_rows)
    apart = F.abs(F.col("_tenths") - F.col("_usual"))  # whole or half tenths, which doubles hold exactly
    spread = readings.join(usual, place).groupBy(*place).agg(F.first("_usual").alias("_usual"), F.median(apart).alias("_spread"))
    suspect = F.coalesce(apart > limit * F.col("_spread"), F.lit(False))
    tagged = rows.join(spread, place, "left").select(
        *OBSERVATION_COLUMNS, (F.col("_usual") / 10).alias("UsualTemperature"), (F.col("_spread") / 10).alias("UsualDeviation"), suspect.alias("suspect"))
    path = out or work_dir(spark, "suspect_temperatures")
    tagged.write.mode("overwrite").partitionBy("suspect").parquet(path)
    return spark.read.schema(tagged.schema).parquet(path).where("suspect").select(
        "WeatherStation", "WBAN", "ObservationDate", "ObservationHour", "AirTemperature", "UsualTemperature", "UsualDeviation")


def weather_yearly_anomaly(spark: SparkSession, tables_dir: str, min_years: int = 10, typed_dir: str | None = None) -> DataFrame:
    """How much warmer or colder than usual each year was, whichever sites reported in it.

    Monthly means of a site are compared with the site's own mean for that calendar month, so neither a change of
    sites nor a thermometer that always reads too high moves the result.
    """
    obs = observations(spark, tables_dir, typed_dir).select(*OBSERVATION_COLUMNS)
    valid = obs.where(F.col("ObservationDate").isNotNull() & valid_temperature()).distinct()
    place = ["WeatherStation", "WBAN", "_month"]
    monthly = valid.groupBy("WeatherStation", "WBAN", F.month("ObservationDate").alias("_month"), F.year("ObservationDate").alias("ObservationYear")).agg(
        F.avg("AirTemperature").alias("_mean"))
    # A site has one row a month, so a window over its years is small.
    years = Window.partitionBy(*place)
    departures = monthly.select("ObservationYear", (F.col("_mean") - F.avg("_mean").over(years)).alias("_departure"), F.count(F.lit(1)).over(years).alias("_years"))
    return departures.where(F.col("_years") >= min_years).groupBy("ObservationYear").agg(
        F.count(F.lit(1)).alias("SiteMonths"), F.avg("_departure").alias("TemperatureAnomaly"))


SUSPECT_TEMPERATURES_SQL = f"""
WITH v AS (SELECT *, month(ObservationDate) AS m, CAST(round(AirTemperature * 10) AS INTEGER) AS tenths FROM ({OBSERVATIONS_SQL})
           WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134),
u AS (SELECT WeatherStation, WBAN, m, median(tenths) AS usual FROM v GROUP BY ALL HAVING count(*) >= 10),
d AS (SELECT v.*, usual, abs(tenths - usual) AS apart FROM v JOIN u USING (WeatherStation, WBAN, m)),
s AS (SELECT WeatherStation, WBAN, m, median(apart) AS spread FROM d GROUP BY ALL)
SELECT WeatherStation, WBAN, ObservationDate, ObservationHour, AirTemperature, usual / 10 AS UsualTemperature, spread / 10 AS UsualDeviation
FROM d JOIN s USING (WeatherStation, WBAN, m) WHERE apart > 6 * spread
"""

YEARLY_ANOMALY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({INGEST_SQL}) WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134),
t AS (SELECT WeatherStation, WBAN, month(ObservationDate) AS m, CAST(year(ObservationDate) AS INTEGER) AS ObservationYear, avg(AirTemperature) AS mean
      FROM v GROUP BY ALL),
n AS (SELECT WeatherStation, WBAN, m, avg(mean) AS normal FROM t GROUP BY ALL HAVING count(*) >= 10)
SELECT ObservationYear, count(*) AS SiteMonths, avg(mean - normal) AS TemperatureAnomaly
FROM t JOIN n USING (WeatherStation, WBAN, m) GROUP BY 1
"""
