"""Hourly weather station observations delivered as fixed-width text.

Raw input: ``weather_lines`` (``line``, ``source_file``), one record per line,
split into decade files.  :func:`parse_observations` cuts a line into the
nineteen typed observation columns in one projection.  Missing readings are
runs of nines that survive ingest as values; analyses keep only valid air
temperatures through :func:`valid_temperature`.

Every job parses the raw lines inside its own plan, so Catalyst prunes the
fields a job does not use.  Analyses also accept ``typed_dir``: a typed table
written once by :func:`save_typed_observations`, partitioned by year and
month, which they read with partition pruning and pushed filters instead of
cutting the text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, FloatType, IntegerType, StringType, StructField, StructType,
)

from fieldbook.functions.fixed_width import Field, cut, record_length
from fieldbook.operators.dedup import count_copies
from fieldbook.operators.ranking import top_k
from fieldbook.operators.sketches import approx_distinct, approx_median, distinct_key
from fieldbook.operators.stats import median_small_domain, pearson
from fieldbook.session import work_dir
from fieldbook.sources import files, jdbc, object_store, sinks
from fieldbook.sources.tables import read_table

# Fixed-width layout of one observation record: column, 1-based start, width,
# kind and divisor.  Latitude and longitude are in thousandths of a degree, air
# temperature and sea-level pressure in tenths; the dew point is kept unscaled.
WEATHER_LAYOUT = (
    Field("WeatherStation", 5, 6, "text"),
    Field("WBAN", 11, 5, "text"),
    Field("ObservationDate", 16, 8, "date", pattern="yyyyMMdd"),
    Field("ObservationHour", 24, 4, "int"),
    Field("Latitude", 29, 6, "scaled", divisor=1000),
    Field("Longitude", 35, 7, "scaled", divisor=1000),
    Field("Elevation", 47, 5, "int"),
    Field("WindDirection", 61, 3, "int"),
    Field("WDQualityCode", 64, 1, "int"),
    Field("SkyCeilingHeight", 71, 5, "int"),
    Field("SCQualityCode", 76, 1, "int"),
    Field("VisibilityDistance", 79, 6, "int"),
    Field("VDQualityCode", 86, 1, "int"),
    Field("AirTemperature", 88, 5, "scaled", divisor=10),
    Field("ATQualityCode", 93, 1, "int"),
    Field("DewPoint", 94, 5, "float"),
    Field("DPQualityCode", 99, 1, "int"),
    Field("AtmosphericPressure", 100, 5, "scaled", divisor=10),
    Field("APQualityCode", 105, 1, "int"),
)

RECORD_LENGTH = record_length(WEATHER_LAYOUT)

_TYPES = {"text": StringType(), "date": DateType(), "int": IntegerType(),
          "float": FloatType(), "scaled": DoubleType()}
OBSERVATION_SCHEMA = StructType([StructField(f.name, _TYPES[f.kind], True) for f in WEATHER_LAYOUT])
OBSERVATION_COLUMNS = [f.name for f in WEATHER_LAYOUT]

# Valid air temperature range in degrees Celsius (inclusive); values outside,
# such as the 999.9 missing marker, are not readings.
TEMPERATURE_LOW = -129
TEMPERATURE_HIGH = 134

# Missing-value markers of the main readings.
MISSING_MARKERS = {
    "missing_temperature": ("AirTemperature", 999.9),
    "missing_dew_point": ("DewPoint", 9999.0),
    "missing_visibility": ("VisibilityDistance", 999999),
    "missing_ceiling": ("SkyCeilingHeight", 99999),
    "missing_pressure": ("AtmosphericPressure", 9999.9),
    "missing_wind": ("WindDirection", 999),
}

DEFAULT_DECADE_FILE = "30.txt"


# ---------------------------------------------------------------- building blocks

def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``weather_lines`` table of a data folder."""
    return read_table(spark, tables_dir, "weather_lines")


def parse_observations(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nineteen typed observation columns of each line (plus ``keep`` columns)."""
    return lines.select(*cut(F.col("line"), WEATHER_LAYOUT), *keep)


def observations(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Observations of every raw line, duplicates kept.

    Parsed from the raw lines of ``tables_dir``, or, when ``typed_dir`` is
    given, read from a typed table written by :func:`save_typed_observations`.
    The typed table is partitioned by year and month, so month and year
    filters prune folders and value filters reach the Parquet scan.
    """
    if typed_dir:
        return spark.read.parquet(typed_dir)
    return parse_observations(raw_lines(spark, tables_dir))


def save_typed_observations(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse every raw line once and store the observations partitioned by year and month.

    Analyses then read the typed table (``typed_dir=out``) instead of cutting
    text again.  Rows without a date go to the default partition.  A month
    gets as many files as its rows fill, however many tasks parse them.
    """
    parsed = observations(spark, tables_dir).withColumns({
        "ObservationYear": F.year("ObservationDate"),
        "ObservationMonth": F.month("ObservationDate"),
    })
    sinks.partitioned_parquet_sink(parsed, out, ["ObservationYear", "ObservationMonth"])
    return spark.read.parquet(out)


def valid_temperature(col: Column | str = "AirTemperature", lo: float = TEMPERATURE_LOW,
                      hi: float = TEMPERATURE_HIGH) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(lo, hi)


def temperature_stats(value: str = "AirTemperature") -> list[Column]:
    """Count, mean, exact median and population deviation of a temperature column.

    Temperatures sit on a grid of tenths inside the valid range (at most 2,631
    distinct values), so the exact median's per-group value map stays small.
    """
    return [
        F.count(value).alias("NumberRecords"),
        F.avg(value).alias("AverageAirTemperature"),
        median_small_domain(value).alias("MedianAirTemperature"),
        F.stddev_pop(value).alias("StandardDeviationAirTemperature"),
    ]


def month_temperatures(obs: DataFrame, month: int, lo: float, hi: float) -> DataFrame:
    """Rows dated in ``month`` of any year with a valid air temperature.

    On a typed table partitioned by month the month test is a partition
    filter; the temperature range is pushed to the Parquet scan.
    """
    in_month = (F.col("ObservationMonth") == month if "ObservationMonth" in obs.columns
                else F.month("ObservationDate") == month)
    return obs.where(in_month & valid_temperature("AirTemperature", lo, hi))


def bad_line_reason() -> Column:
    """``short`` for a line too short for a record, ``bad_date`` for an unreadable date, else NULL."""
    date = F.try_to_date(F.substring("line", 16, 8), "yyyyMMdd")
    return (F.when(F.length("line") < RECORD_LENGTH, F.lit("short"))
            .when(date.isNull(), F.lit("bad_date")))


def _output(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_dir(spark, name)


# ---------------------------------------------------------------- ingest and files

def weather_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cut every raw line into typed columns, save them as Parquet and return the saved table."""
    path = _output(spark, out, "weather_observations")
    sinks.parquet_sink(observations(spark, tables_dir), path)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)


def ingest_text_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read raw weather text files line by line, save the typed observations as Parquet.

    ``path`` is a file, folder or glob of the delivered text files.  Lines are
    read as whole text rows (never as CSV, so commas in the free-form tail do
    not cut a record).  Returns the saved table.
    """
    lines = files.text_lines(spark, path, with_source=False)
    sinks.parquet_sink(parse_observations(lines), out)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(out)


def weather_invalid_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine lines that cannot give a dated observation; save the rest parsed.

    Writes ``<out>/quarantine`` (line, source_file, reason) and ``<out>/clean``
    (parsed observations of the remaining lines) and returns the quarantine.
    """
    base = _output(spark, out, "weather_quality")
    tagged = raw_lines(spark, tables_dir).withColumn("reason", bad_line_reason())
    sinks.parquet_sink(tagged.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    sinks.parquet_sink(parse_observations(tagged.where(F.col("reason").isNull())), f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine").select("line", "source_file", "reason")


def weather_dedup_observations(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """One row per distinct parsed observation with the number of copies delivered."""
    return count_copies(observations(spark, tables_dir, typed_dir), OBSERVATION_COLUMNS, "copies")


EXPORT_FORMATS = ("parquet", "json", "csv", "csv_lz4", "csv_single")


def weather_export_formats(spark: SparkSession, tables_dir: str, source_file: str = DEFAULT_DECADE_FILE,
                           out: str | None = None, formats: tuple[str, ...] = EXPORT_FORMATS) -> DataFrame:
    """Write one decade's observations in several formats and count each copy read back.

    The decade is parsed once into Parquet; the other copies are written from
    that Parquet copy, so the text is cut only once.
    """
    base = _output(spark, out, "weather_export")
    decade = parse_observations(raw_lines(spark, tables_dir).where(F.col("source_file") == source_file))
    sinks.write_copy(decade, f"{base}/parquet", "parquet")
    typed = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{base}/parquet")
    counts = []
    for fmt in formats:
        if fmt != "parquet":
            sinks.write_copy(typed, f"{base}/{fmt}", fmt)
        back = files.read_copy(spark, f"{base}/{fmt}", fmt, OBSERVATION_SCHEMA)
        counts.append(back.select(F.lit(fmt).alias("format"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def weather_decade_convert(spark: SparkSession, tables_dir: str, out: str | None = None,
                           storage_settings: dict[str, str] | None = None, layout: str = "named") -> DataFrame:
    """Convert each decade file into its own CSV folder and Parquet folder; count each read back.

    Every line is cut once, for the Parquet folder; the CSV folder is written from that.
    With ``layout="named"`` (the default) the folders are called
    ``<decade>-parquet`` and ``<decade>-csv`` (``30.txt`` gives ``30-parquet``
    and ``30-csv``).  With ``layout="partitioned"`` there is one Parquet and one CSV folder for
    all decades, both partitioned by ``source_file``.

    ``out`` may be an ``s3a://`` location; ``storage_settings`` (see
    :func:`fieldbook.sources.object_store.s3a_settings`) then supplies the
    endpoint and credentials.
    """
    if storage_settings:
        object_store.apply_s3a_settings(spark, storage_settings)
    base = _output(spark, out, "weather_decades")
    lines = raw_lines(spark, tables_dir)
    if layout == "partitioned":
        schema = StructType(OBSERVATION_SCHEMA.fields + [StructField("source_file", StringType(), True)])
        sinks.parquet_sink(parse_observations(lines, keep=("source_file",)), f"{base}/parquet", partition_by=["source_file"])
        typed = spark.read.schema(schema).parquet(f"{base}/parquet")
        sinks.csv_sink(typed, f"{base}/csv", partition_by=["source_file"])
        counts = []
        for fmt in ("csv", "parquet"):
            back = files.read_copy(spark, f"{base}/{fmt}", fmt, schema)
            counts.append(back.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
                          .select("source_file", F.lit(fmt).alias("format"), "row_count"))
        return counts[0].unionByName(counts[1])
    if layout != "named":
        raise ValueError(f"unknown layout {layout!r}")
    counts = []
    for decade in sorted(r[0] for r in lines.select("source_file").distinct().collect()):  # one name for each decade
        stem = decade.removesuffix(".txt")
        sinks.parquet_sink(parse_observations(lines.where(F.col("source_file") == decade)), f"{base}/{stem}-parquet")
        sinks.csv_sink(spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{base}/{stem}-parquet"), f"{base}/{stem}-csv")
        for fmt in ("csv", "parquet"):
            back = files.read_copy(spark, f"{base}/{stem}-{fmt}", fmt, OBSERVATION_SCHEMA)
            counts.append(back.agg(F.lit(decade).alias("source_file"), F.lit(fmt).alias("format"),
                                   F.count(F.lit(1)).alias("row_count")))
    if not counts:
        return spark.createDataFrame([], "source_file string, format string, row_count bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def weather_read_back(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                      out: str | None = None) -> DataFrame:
    """Save the observations as csv, json or parquet and reload them under the declared schema."""
    path = _output(spark, out, f"weather_copy_{fmt}")
    sinks.write_copy(observations(spark, tables_dir), path, fmt)
    return files.read_copy(spark, path, fmt, OBSERVATION_SCHEMA)


def weather_sample_rows(spark: SparkSession, tables_dir: str, n: int = 5, out: str | None = None) -> DataFrame:
    """Open the saved Parquet observations and return ``n`` rows to inspect."""
    return weather_ingest(spark, tables_dir, out).limit(n)


def weather_jdbc_roundtrip(spark: SparkSession, tables_dir: str, source_file: str = DEFAULT_DECADE_FILE,
                           url: str | None = None, table: str = "WEATHER_OBSERVATIONS",
                           properties: dict[str, str] | None = None, partitions: int = 4) -> DataFrame:
    """Replace a database table's rows with one decade's observations and read it back in ranges.

    Without ``url`` an in-memory Derby database in the local JVM is used (local
    mode only); pass a MySQL or MariaDB URL and driver properties on a cluster.
    Predicates are not pushed to Derby, which stores text as CLOB.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the url of a database that all executors reach")
        url = jdbc.embedded_derby_url("fieldbook")
        properties = {**jdbc.DERBY_PROPERTIES, **(properties or {})}
        push = False
    else:
        push = True
    decade = parse_observations(raw_lines(spark, tables_dir).where(F.col("source_file") == source_file))
    jdbc.jdbc_replace(decade, url, table, properties)
    back = jdbc.jdbc_read_ranges(spark, url, table, "ObservationHour", 0, 2400, partitions,
                                 properties, push_down_predicate=push)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields])


# ---------------------------------------------------------------- temperature statistics

def weather_month_stats(spark: SparkSession, tables_dir: str, month: int = 2,
                        lo: float = TEMPERATURE_LOW, hi: float = TEMPERATURE_HIGH, typed_dir: str | None = None) -> DataFrame:
    """One row: count, mean, exact median and population deviation of a month's valid temperatures."""
    rows = month_temperatures(observations(spark, tables_dir, typed_dir), month, lo, hi)
    return rows.agg(*temperature_stats())


def weather_month_stats_stored(spark: SparkSession, tables_dir: str, month: int = 2, lo: float = TEMPERATURE_LOW,
                               hi: float = TEMPERATURE_HIGH, out: str | None = None) -> DataFrame:
    """Save the typed observations, then answer :func:`weather_month_stats` from the saved table.

    For further months, pass the saved table to the analyses as ``typed_dir=out``: they read
    only that month's folders and never the raw lines.
    """
    path = _output(spark, out, "weather_typed")
    save_typed_observations(spark, tables_dir, path)
    return weather_month_stats(spark, tables_dir, month, lo, hi, typed_dir=path)


def weather_save_answers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save each February statistic as its own one-row Parquet table; return them read back.

    The statistics are computed once and saved as a small table; each answer
    table is then cut from that saved row, so the observations are scanned once.
    """
    base = _output(spark, out, "weather_answers")
    sinks.parquet_sink(weather_month_stats(spark, tables_dir).coalesce(1), f"{base}/_stats")
    stats = spark.read.parquet(f"{base}/_stats")
    names = ["NumberRecords", "AverageAirTemperature", "MedianAirTemperature", "StandardDeviationAirTemperature"]
    parts = []
    for name in names:
        sinks.parquet_sink(stats.select(name), f"{base}/{name}")
        back = spark.read.parquet(f"{base}/{name}")
        parts.append(back.select(F.lit(name).alias("statistic"), F.col(name).cast("double").alias("value")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def weather_month_stats_by_year(spark: SparkSession, tables_dir: str, month: int = 2,
                                lo: float = TEMPERATURE_LOW, hi: float = TEMPERATURE_HIGH, typed_dir: str | None = None) -> DataFrame:
    """The month statistics separately for every observation year."""
    rows = month_temperatures(observations(spark, tables_dir, typed_dir), month, lo, hi)
    return rows.groupBy(F.year("ObservationDate").alias("ObservationYear")).agg(*temperature_stats())


def weather_monthly_climatology(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Temperature statistics for each calendar month over all years."""
    obs = observations(spark, tables_dir, typed_dir)
    rows = obs.where(F.col("ObservationDate").isNotNull() & valid_temperature())
    return rows.groupBy(F.month("ObservationDate").alias("ObservationMonth")).agg(*temperature_stats())


def weather_station_mean(spark: SparkSession, tables_dir: str, month: int = 2, typed_dir: str | None = None) -> DataFrame:
    """Mean valid temperature of a month per station id (the placeholder id is one group)."""
    rows = month_temperatures(observations(spark, tables_dir, typed_dir), month, TEMPERATURE_LOW, TEMPERATURE_HIGH)
    return rows.groupBy("WeatherStation").agg(
        F.count("AirTemperature").alias("Observations"),
        F.avg("AirTemperature").alias("AverageAirTemperature"),
    )


def weather_hourly_profile(spark: SparkSession, tables_dir: str, month: int = 2, typed_dir: str | None = None) -> DataFrame:
    """Mean valid temperature of a month by hour of day over all years and stations."""
    rows = month_temperatures(observations(spark, tables_dir, typed_dir), month, TEMPERATURE_LOW, TEMPERATURE_HIGH)
    rows = rows.where(F.col("ObservationHour").isNotNull())
    return rows.groupBy(F.floor(F.col("ObservationHour") / 100).cast("int").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Observations"),
        F.avg("AirTemperature").alias("AverageAirTemperature"),
    )


def weather_station_year_median(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Exact median of valid temperature per station id and year."""
    obs = observations(spark, tables_dir, typed_dir)
    rows = obs.where(F.col("ObservationDate").isNotNull() & valid_temperature())
    return rows.groupBy("WeatherStation", F.year("ObservationDate").alias("ObservationYear")).agg(
        F.count(F.lit(1)).alias("Observations"),
        median_small_domain("AirTemperature").alias("MedianAirTemperature"),
    )


def weather_hottest_observations(spark: SparkSession, tables_dir: str, k: int = 10, typed_dir: str | None = None) -> DataFrame:
    """The ``k`` hottest valid observations of the whole data set."""
    rows = observations(spark, tables_dir, typed_dir).where(valid_temperature()).select(
        "WeatherStation", "WBAN", "ObservationDate", "ObservationHour", "AirTemperature")
    order = [F.col("AirTemperature").desc()] + [
        F.col(c).asc_nulls_first() for c in ("WeatherStation", "WBAN", "ObservationDate", "ObservationHour")]
    return top_k(rows, order, k)


def weather_temp_pressure_corr(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Pearson correlation of valid temperature and valid sea-level pressure per station site."""
    obs = observations(spark, tables_dir, typed_dir)
    rows = obs.where(valid_temperature() & F.col("AtmosphericPressure").isNotNull()
                     & (F.col("AtmosphericPressure") != 9999.9))
    return rows.groupBy("WeatherStation", "WBAN").agg(
        F.count(F.lit(1)).alias("Pairs"),
        pearson(F.col("AirTemperature"), F.col("AtmosphericPressure")).alias("Correlation"),
    )


# ---------------------------------------------------------------- stations and days

def weather_low_visibility_days(spark: SparkSession, tables_dir: str, limit: int = 200, typed_dir: str | None = None) -> DataFrame:
    """Distinct days with visibility strictly below ``limit`` per station id and year.

    Distinct (station, date) pairs are formed first, so repeated readings of
    one day collapse map-side before the per-year count.
    """
    obs = observations(spark, tables_dir, typed_dir)
    days = (obs.where(F.col("ObservationDate").isNotNull() & (F.col("VisibilityDistance") < limit))
            .select("WeatherStation", "ObservationDate").distinct())
    return days.groupBy("WeatherStation", F.year("ObservationDate").alias("ObservationYear")).agg(
        F.count(F.lit(1)).alias("LowVisibilityDays"))


def weather_station_inventory(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Per station site: first and last date, observations and distinct observed days."""
    obs = observations(spark, tables_dir, typed_dir).where(F.col("ObservationDate").isNotNull())
    per_day = obs.groupBy("WeatherStation", "WBAN", "ObservationDate").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("WeatherStation", "WBAN").agg(
        F.min("ObservationDate").alias("FirstDate"),
        F.max("ObservationDate").alias("LastDate"),
        F.sum("_n").alias("Observations"),
        F.count(F.lit(1)).alias("Days"),
    )


def weather_daily_summary(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Daily min, max and mean valid temperature per station site."""
    obs = observations(spark, tables_dir, typed_dir).where(F.col("ObservationDate").isNotNull())
    valid = F.when(valid_temperature(), F.col("AirTemperature"))
    return obs.groupBy("WeatherStation", "WBAN", "ObservationDate").agg(
        F.count(F.lit(1)).alias("Observations"),
        F.count(valid).alias("ValidTemperatures"),
        F.min(valid).alias("MinAirTemperature"),
        F.max(valid).alias("MaxAirTemperature"),
        F.avg(valid).alias("MeanAirTemperature"),
    )


def weather_daily_temperature_list(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Each site's valid temperatures of a day as one ascending list, repeats kept."""
    obs = observations(spark, tables_dir, typed_dir)
    rows = obs.where(F.col("ObservationDate").isNotNull() & valid_temperature())
    return rows.groupBy("WeatherStation", "WBAN", "ObservationDate").agg(
        F.sort_array(F.collect_list("AirTemperature")).alias("Temperatures"))


def weather_missing_marker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade file: lines, short lines, bad dates and missing-value markers per reading."""
    lines = raw_lines(spark, tables_dir)
    parsed = lines.select("source_file", F.length("line").alias("_len"), *cut(F.col("line"), WEATHER_LAYOUT))
    counts = [
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_len") < RECORD_LENGTH, 1)).alias("short_lines"),
        F.count(F.when((F.col("_len") >= RECORD_LENGTH) & F.col("ObservationDate").isNull(), 1)).alias("bad_dates"),
    ]
    for name, (col, marker) in MISSING_MARKERS.items():
        counts.append(F.count(F.when(F.col(col) == F.lit(marker).cast(
            OBSERVATION_SCHEMA[col].dataType), 1)).alias(name))
    return parsed.groupBy("source_file").agg(*counts)


# ---------------------------------------------------------------- sketches

def weather_approx_station_count(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Estimated distinct station sites (station id and WBAN) reporting in each year."""
    obs = observations(spark, tables_dir, typed_dir).where(
        F.col("ObservationDate").isNotNull() & F.col("WeatherStation").isNotNull())
    return obs.groupBy(F.year("ObservationDate").alias("ObservationYear")).agg(
        approx_distinct(distinct_key(F.col("WeatherStation"), F.col("WBAN"))).alias("ApproxStations"))


def weather_approx_median_by_station(spark: SparkSession, tables_dir: str, month: int = 2, typed_dir: str | None = None) -> DataFrame:
    """Approximate median valid temperature of a month per station id (rank error 1/10,000)."""
    rows = month_temperatures(observations(spark, tables_dir, typed_dir), month, TEMPERATURE_LOW, TEMPERATURE_HIGH)
    return rows.groupBy("WeatherStation").agg(
        F.count(F.lit(1)).alias("Observations"),
        approx_median(F.col("AirTemperature")).alias("ApproxMedianAirTemperature"),
    )


def weather_reporting_gaps(spark: SparkSession, tables_dir: str, days: int = 30, typed_dir: str | None = None) -> DataFrame:
    """Periods of at least ``days`` days in which a station site (station and WBAN) reported nothing.

    Repeats are dropped first, so the ordered step sees one row for each site and
    observed day, even for the busiest site.
    """
    obs = observations(spark, tables_dir, typed_dir).where(F.col("ObservationDate").isNotNull())
    observed = obs.select("WeatherStation", "WBAN", F.col("ObservationDate").alias("LastBefore")).distinct()
    following = F.lead("LastBefore").over(Window.partitionBy("WeatherStation", "WBAN").orderBy("LastBefore"))
    gaps = observed.withColumn("FirstAfter", following).withColumn("GapDays", F.datediff("FirstAfter", "LastBefore") - 1)
    return gaps.where(F.col("GapDays") >= days)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The nineteen observation columns cut from weather_lines, written out by hand
# in DuckDB's dialect as an independent check of the layout.
OBSERVATIONS_SQL = """
SELECT
  source_file,
  CASE WHEN length(line) >= 10 THEN substr(line, 5, 6) END AS WeatherStation,
  CASE WHEN length(line) >= 15 THEN substr(line, 11, 5) END AS WBAN,
  CASE WHEN length(line) >= 23 THEN CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) END AS ObservationDate,
  CASE WHEN length(line) >= 27 THEN TRY_CAST(substr(line, 24, 4) AS INTEGER) END AS ObservationHour,
  CASE WHEN length(line) >= 34 THEN TRY_CAST(substr(line, 29, 6) AS INTEGER) / 1000 END AS Latitude,
  CASE WHEN length(line) >= 41 THEN TRY_CAST(substr(line, 35, 7) AS INTEGER) / 1000 END AS Longitude,
  CASE WHEN length(line) >= 51 THEN TRY_CAST(substr(line, 47, 5) AS INTEGER) END AS Elevation,
  CASE WHEN length(line) >= 63 THEN TRY_CAST(substr(line, 61, 3) AS INTEGER) END AS WindDirection,
  CASE WHEN length(line) >= 64 THEN TRY_CAST(substr(line, 64, 1) AS INTEGER) END AS WDQualityCode,
  CASE WHEN length(line) >= 75 THEN TRY_CAST(substr(line, 71, 5) AS INTEGER) END AS SkyCeilingHeight,
  CASE WHEN length(line) >= 76 THEN TRY_CAST(substr(line, 76, 1) AS INTEGER) END AS SCQualityCode,
  CASE WHEN length(line) >= 84 THEN TRY_CAST(substr(line, 79, 6) AS INTEGER) END AS VisibilityDistance,
  CASE WHEN length(line) >= 86 THEN TRY_CAST(substr(line, 86, 1) AS INTEGER) END AS VDQualityCode,
  CASE WHEN length(line) >= 92 THEN TRY_CAST(substr(line, 88, 5) AS INTEGER) / 10 END AS AirTemperature,
  CASE WHEN length(line) >= 93 THEN TRY_CAST(substr(line, 93, 1) AS INTEGER) END AS ATQualityCode,
  CASE WHEN length(line) >= 98 THEN CAST(TRY_CAST(substr(line, 94, 5) AS INTEGER) AS FLOAT) END AS DewPoint,
  CASE WHEN length(line) >= 99 THEN TRY_CAST(substr(line, 99, 1) AS INTEGER) END AS DPQualityCode,
  CASE WHEN length(line) >= 104 THEN TRY_CAST(substr(line, 100, 5) AS INTEGER) / 10 END AS AtmosphericPressure,
  CASE WHEN length(line) >= 105 THEN TRY_CAST(substr(line, 105, 1) AS INTEGER) END AS APQualityCode
FROM weather_lines
"""

OBSERVATION_LIST_SQL = (
    "WeatherStation, WBAN, ObservationDate, ObservationHour, Latitude, Longitude, Elevation, "
    "WindDirection, WDQualityCode, SkyCeilingHeight, SCQualityCode, VisibilityDistance, VDQualityCode, "
    "AirTemperature, ATQualityCode, DewPoint, DPQualityCode, AtmosphericPressure, APQualityCode"
)

REPORTING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT WeatherStation, WBAN, ObservationDate AS day FROM ({OBSERVATIONS_SQL}) WHERE ObservationDate IS NOT NULL),
pairs AS (SELECT WeatherStation, WBAN, day AS LastBefore,
                 lead(day) OVER (PARTITION BY WeatherStation, WBAN ORDER BY day) AS FirstAfter FROM days)
SELECT WeatherStation, WBAN, LastBefore, FirstAfter, CAST(FirstAfter - LastBefore - 1 AS INTEGER) AS GapDays
FROM pairs WHERE FirstAfter - LastBefore > 30
"""

INGEST_SQL = f"WITH obs AS ({OBSERVATIONS_SQL}) SELECT {OBSERVATION_LIST_SQL} FROM obs"

MONTH_STATS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT count(*) AS NumberRecords, avg(AirTemperature) AS AverageAirTemperature,
       median(AirTemperature) AS MedianAirTemperature, stddev_pop(AirTemperature) AS StandardDeviationAirTemperature
FROM obs WHERE month(ObservationDate) = 2 AND AirTemperature BETWEEN -129 AND 134
"""

MONTH_STATS_BY_YEAR_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT CAST(year(ObservationDate) AS INTEGER) AS ObservationYear, count(*) AS NumberRecords,
       avg(AirTemperature) AS AverageAirTemperature, median(AirTemperature) AS MedianAirTemperature,
       stddev_pop(AirTemperature) AS StandardDeviationAirTemperature
FROM obs WHERE month(ObservationDate) = 2 AND AirTemperature BETWEEN -129 AND 134
GROUP BY 1
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT CAST(month(ObservationDate) AS INTEGER) AS ObservationMonth, count(*) AS NumberRecords,
       avg(AirTemperature) AS AverageAirTemperature, median(AirTemperature) AS MedianAirTemperature,
       stddev_pop(AirTemperature) AS StandardDeviationAirTemperature
FROM obs WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134
GROUP BY 1
"""

STATION_MEAN_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, count(*) AS Observations, avg(AirTemperature) AS AverageAirTemperature
FROM obs WHERE month(ObservationDate) = 2 AND AirTemperature BETWEEN -129 AND 134
GROUP BY 1
"""

HOURLY_PROFILE_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT CAST(ObservationHour // 100 AS INTEGER) AS Hour, count(*) AS Observations,
       avg(AirTemperature) AS AverageAirTemperature
FROM obs WHERE month(ObservationDate) = 2 AND AirTemperature BETWEEN -129 AND 134
  AND ObservationHour IS NOT NULL
GROUP BY 1
"""

STATION_YEAR_MEDIAN_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS ObservationYear, count(*) AS Observations,
       median(AirTemperature) AS MedianAirTemperature
FROM obs WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134
GROUP BY 1, 2
"""

HOTTEST_OBSERVATIONS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, WBAN, ObservationDate, ObservationHour, AirTemperature
FROM obs WHERE AirTemperature BETWEEN -129 AND 134
ORDER BY AirTemperature DESC, WeatherStation ASC NULLS FIRST, WBAN ASC NULLS FIRST,
         ObservationDate ASC NULLS FIRST, ObservationHour ASC NULLS FIRST
LIMIT 10
"""

TEMP_PRESSURE_CORR_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
valid AS (SELECT * FROM obs WHERE AirTemperature BETWEEN -129 AND 134
          AND AtmosphericPressure IS NOT NULL AND AtmosphericPressure <> 9999.9)
SELECT WeatherStation, WBAN, count(*) AS Pairs,
       CASE WHEN count(*) < 2 OR stddev_pop(AirTemperature) = 0 OR stddev_pop(AtmosphericPressure) = 0 THEN NULL
            ELSE covar_pop(AirTemperature, AtmosphericPressure)
                 / (stddev_pop(AirTemperature) * stddev_pop(AtmosphericPressure)) END AS Correlation
FROM valid GROUP BY 1, 2
"""

LOW_VISIBILITY_DAYS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS ObservationYear,
       count(DISTINCT ObservationDate) AS LowVisibilityDays
FROM obs WHERE ObservationDate IS NOT NULL AND VisibilityDistance < 200
GROUP BY 1, 2
"""

STATION_INVENTORY_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, WBAN, min(ObservationDate) AS FirstDate, max(ObservationDate) AS LastDate,
       count(*) AS Observations, count(DISTINCT ObservationDate) AS Days
FROM obs WHERE ObservationDate IS NOT NULL
GROUP BY 1, 2
"""

DAILY_SUMMARY_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, WBAN, ObservationDate, count(*) AS Observations,
       count(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -129 AND 134) AS ValidTemperatures,
       min(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -129 AND 134) AS MinAirTemperature,
       max(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -129 AND 134) AS MaxAirTemperature,
       avg(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -129 AND 134) AS MeanAirTemperature
FROM obs WHERE ObservationDate IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_TEMPERATURE_LIST_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, WBAN, ObservationDate, list_sort(list(AirTemperature)) AS Temperatures
FROM obs WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -129 AND 134
GROUP BY 1, 2, 3
"""

MISSING_MARKER_REPORT_SQL = f"""
WITH obs AS (SELECT length(line) AS len, * FROM ({OBSERVATIONS_SQL.replace('source_file,', 'source_file, line,', 1)}))
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE len < 105) AS short_lines,
       count(*) FILTER (WHERE len >= 105 AND ObservationDate IS NULL) AS bad_dates,
       count(*) FILTER (WHERE AirTemperature = 999.9) AS missing_temperature,
       count(*) FILTER (WHERE DewPoint = 9999) AS missing_dew_point,
       count(*) FILTER (WHERE VisibilityDistance = 999999) AS missing_visibility,
       count(*) FILTER (WHERE SkyCeilingHeight = 99999) AS missing_ceiling,
       count(*) FILTER (WHERE AtmosphericPressure = 9999.9) AS missing_pressure,
       count(*) FILTER (WHERE WindDirection = 999) AS missing_wind
FROM obs GROUP BY 1
"""

INVALID_LINES_SQL = """
SELECT line, source_file,
       CASE WHEN length(line) < 105 THEN 'short' ELSE 'bad_date' END AS reason
FROM weather_lines
WHERE length(line) < 105 OR try_strptime(substr(line, 16, 8), '%Y%m%d') IS NULL
"""

DEDUP_OBSERVATIONS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT {OBSERVATION_LIST_SQL}, count(*) AS copies FROM obs GROUP BY ALL
"""

EXPORT_FORMATS_SQL = """
SELECT f.format, (SELECT count(*) FROM weather_lines WHERE source_file = '30.txt') AS row_count
FROM (VALUES ('parquet'), ('json'), ('csv'), ('csv_lz4'), ('csv_single')) f(format)
"""

DECADE_CONVERT_SQL = """
SELECT source_file, f.format, count(*) AS row_count
FROM weather_lines, (VALUES ('csv'), ('parquet')) f(format)
GROUP BY source_file, f.format
"""

JDBC_ROUNDTRIP_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT {OBSERVATION_LIST_SQL} FROM obs WHERE source_file = '30.txt'
"""

SAVE_ANSWERS_SQL = f"""
WITH s AS ({MONTH_STATS_SQL})
SELECT 'NumberRecords' AS statistic, CAST(NumberRecords AS DOUBLE) AS value FROM s
UNION ALL SELECT 'AverageAirTemperature', AverageAirTemperature FROM s
UNION ALL SELECT 'MedianAirTemperature', MedianAirTemperature FROM s
UNION ALL SELECT 'StandardDeviationAirTemperature', StandardDeviationAirTemperature FROM s
"""


def weather_station_positions(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Per station site: distinct reported positions (latitude, longitude, elevation) and date span.

    A site whose position count is above 1 has moved or reports inconsistent
    coordinates.  Rows with any NULL coordinate or date are left out.
    """
    obs = observations(spark, tables_dir, typed_dir).where(
        F.col("ObservationDate").isNotNull() & F.col("Latitude").isNotNull()
        & F.col("Longitude").isNotNull() & F.col("Elevation").isNotNull())
    per_position = obs.groupBy("WeatherStation", "WBAN", "Latitude", "Longitude", "Elevation").agg(
        F.min("ObservationDate").alias("_first"), F.max("ObservationDate").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    return per_position.groupBy("WeatherStation", "WBAN").agg(
        F.count(F.lit(1)).alias("Positions"),
        F.min("_first").alias("FirstDate"),
        F.max("_last").alias("LastDate"),
        F.sum("_n").alias("Observations"),
    )


STATION_POSITIONS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT WeatherStation, WBAN, count(DISTINCT (Latitude, Longitude, Elevation)) AS Positions,
       min(ObservationDate) AS FirstDate, max(ObservationDate) AS LastDate, count(*) AS Observations
FROM obs WHERE ObservationDate IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL
  AND Elevation IS NOT NULL
GROUP BY 1, 2
"""
