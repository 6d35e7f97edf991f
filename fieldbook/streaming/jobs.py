"""Streaming jobs over the raw exports.

Every job takes a landing folder of new files, an output folder and a
checkpoint folder, and returns the started :class:`StreamingQuery`.  Started
with the default ``availableNow`` trigger a job processes what has landed and
stops; started again with the same checkpoint folder it continues with the
files that arrived since, so a stop never loses or repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldbook.plans import calls, flights, trips, weather
from fieldbook.streaming.counts import current_counts, start_running_counts
from fieldbook.streaming.sources import parquet_stream, text_stream

WEATHER_DAY_KEYS = ["WeatherStation", "ObservationDate"]
CALL_MONTH_KEYS = ["CallYear", "CallDateMonth"]
FLIGHT_BAND_KEYS = ["origin", "Flight_Delays"]
TRIP_HOUR_KEYS = ["start_date", "start_hour"]


def start_weather_ingest(spark: SparkSession, landing: str, table_dir: str, checkpoint_dir: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append typed observations of newly landed weather text files to a Parquet table.

    The file sink records every committed file in its own log, so readers of
    ``table_dir`` see each landed line exactly once even across restarts.
    """
    parsed = weather.parse_observations(text_stream(spark, landing, max_files))
    writer = (parsed.writeStream.format("parquet")
              .option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def weather_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The observations appended by :func:`start_weather_ingest`."""
    return spark.read.schema(weather.OBSERVATION_SCHEMA).parquet(table_dir)


def start_weather_daily_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                               max_files: int | None = None) -> StreamingQuery:
    """Running observations per station id and day from newly landed weather text files."""
    parsed = weather.parse_observations(text_stream(spark, landing, max_files)).where(
        F.col("WeatherStation").isNotNull() & F.col("ObservationDate").isNotNull())
    return start_running_counts(parsed, WEATHER_DAY_KEYS, "Observations", out_dir, checkpoint_dir)


def weather_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, WEATHER_DAY_KEYS, "Observations")


def start_call_month_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                            raw_schema, max_files: int | None = None) -> StreamingQuery:
    """Running dispatch rows per year and month from newly landed batches of the call export."""
    typed = calls.parse_calls(parquet_stream(spark, landing, raw_schema, max_files)).where(
        F.col("CallDate").isNotNull())
    keyed = typed.select(F.year("CallDate").alias("CallYear"), F.month("CallDate").alias("CallDateMonth"))
    return start_running_counts(keyed, CALL_MONTH_KEYS, "count", out_dir, checkpoint_dir)


def call_month_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, CALL_MONTH_KEYS, "count")


def start_flight_band_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                             raw_schema, max_files: int | None = None) -> StreamingQuery:
    """Running flights per origin and delay band from newly landed batches of departures."""
    rows = parquet_stream(spark, landing, raw_schema, max_files)
    keyed = rows.select("origin", flights.delay_band().alias("Flight_Delays"))
    return start_running_counts(keyed, FLIGHT_BAND_KEYS, "flights", out_dir, checkpoint_dir)


def flight_band_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, FLIGHT_BAND_KEYS, "flights")


def start_trip_hourly_counts(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                             raw_schema, max_files: int | None = None) -> StreamingQuery:
    """Running trips per start date and hour from newly landed batches of the trip export."""
    typed = trips.parse_trips(parquet_stream(spark, landing, raw_schema, max_files)).where(
        F.col("starttime").isNotNull())
    keyed = typed.select(F.to_date("starttime").alias("start_date"), F.hour("starttime").alias("start_hour"))
    return start_running_counts(keyed, TRIP_HOUR_KEYS, "trips", out_dir, checkpoint_dir)


def trip_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_counts(spark, out_dir, TRIP_HOUR_KEYS, "trips")
