"""Bike rentals: one row per trip.

Raw input: ``bike_trips`` with start and stop times as ``M/d/yyyy H:mm`` text
(no leading zeros).  :func:`parse_trips` reads them as wall-clock
``timestamp_ntz`` values; text that does not parse gives NULL.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from fieldbook.functions.parse import to_wall_clock
from fieldbook.operators.materialize import materialize
from fieldbook.operators.ranking import top_k
from fieldbook.operators.sequence import successive
from fieldbook.operators.stats import grouped_exact_median, null_safe_condition
from fieldbook.session import work_dir
from fieldbook.sources import files, sinks
from fieldbook.sources.tables import exists, read_table

TIME_PATTERN = "M/d/yyyy H:mm"

TRIP_SCHEMA = StructType([
    StructField("trip_id", LongType()),
    StructField("starttime", TimestampNTZType()),
    StructField("stoptime", TimestampNTZType()),
    StructField("bikeid", IntegerType()),
    StructField("tripduration", IntegerType()),
    StructField("from_station_id", IntegerType()),
    StructField("from_station_name", StringType()),
    StructField("to_station_id", IntegerType()),
    StructField("to_station_name", StringType()),
    StructField("usertype", StringType()),
    StructField("gender", StringType()),
    StructField("birthyear", IntegerType()),
])

# The same typed schema written as a DDL string.
TRIP_DDL = (
    "trip_id BIGINT, starttime TIMESTAMP_NTZ, stoptime TIMESTAMP_NTZ, bikeid INT, tripduration INT, "
    "from_station_id INT, from_station_name STRING, to_station_id INT, to_station_name STRING, "
    "usertype STRING, gender STRING, birthyear INT"
)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_trips")


def parse_trips(raw: DataFrame) -> DataFrame:
    """Typed trips: start and stop times parsed, every other column copied unchanged."""
    parsed = {"starttime": to_wall_clock("starttime", TIME_PATTERN),
              "stoptime": to_wall_clock("stoptime", TIME_PATTERN)}
    return raw.select(*[parsed.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA])


def typed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_trips(raw_trips(spark, tables_dir))


def trips_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse the trip export, save it as Parquet and return the saved table."""
    path = out or work_dir(spark, "trips_typed")
    sinks.parquet_sink(typed_trips(spark, tables_dir), path)
    return spark.read.parquet(path)


def load_three_ways(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a trip CSV export untyped, by a schema object and by a DDL string; count each load.

    Typed loads are permissive: a value that fails to parse becomes NULL and
    its row is kept, so every mode yields every row.
    """
    loads = {
        "untyped": files.csv_untyped(spark, csv_path),
        "struct": files.csv_typed(spark, csv_path, TRIP_SCHEMA, timestamp_format=TIME_PATTERN),
        "ddl": files.csv_typed(spark, csv_path, TRIP_DDL, timestamp_format=TIME_PATTERN),
    }
    parts = [df.agg(F.lit(mode).alias("mode"), F.count(F.lit(1)).alias("row_count")) for mode, df in loads.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def trips_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station id (either may be 0)."""
    trips = raw_trips(spark, tables_dir)
    ends = trips.select(F.col("from_station_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a")) \
        .unionByName(trips.select(F.col("to_station_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a")))
    return ends.groupBy("station_id").agg(F.sum("d").cast("bigint").alias("departures"),
                                          F.sum("a").cast("bigint").alias("arrivals"))


def trips_duration_by_usertype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rider type: trips, mean, exact median and population deviation of duration."""
    trips = raw_trips(spark, tables_dir).select("usertype", "tripduration")
    stats = trips.groupBy("usertype").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tripduration").alias("mean_duration"),
        F.stddev_pop("tripduration").alias("stddev_duration"),
    )
    medians = grouped_exact_median(trips, ["usertype"], "tripduration", "median_duration")
    joined = stats.join(medians, null_safe_condition(stats, medians, ["usertype"]), "left")
    return joined.select(stats["usertype"], "trips", "mean_duration", "median_duration", "stddev_duration")


def trips_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start hour and rider type."""
    trips = typed_trips(spark, tables_dir).where(F.col("starttime").isNotNull())
    return trips.groupBy(F.hour("starttime").alias("start_hour"), "usertype").agg(F.count(F.lit(1)).alias("trips"))


def trips_top_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used directed routes with their exact median duration.

    Routes are ranked first; the exact median is computed only for the ``k``
    winners, joined back through a broadcast of at most ``k`` rows.
    """
    trips = raw_trips(spark, tables_dir).select("from_station_id", "to_station_id", "tripduration")
    routes = trips.groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("from_station_id").asc(), F.col("to_station_id").asc()]
    top = materialize(top_k(routes, order, k), "top_routes")
    keys = ["from_station_id", "to_station_id"]
    chosen = trips.join(F.broadcast(top.select(*keys)), keys, "left_semi")
    medians = grouped_exact_median(chosen, keys, "tripduration", "median_duration")
    return top.join(medians, keys, "left").select(*keys, "trips", "median_duration").orderBy(*order)


def trips_station_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids seen under two or more names, with trip ends per name in name order."""
    trips = raw_trips(spark, tables_dir)
    ends = trips.select(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("name")) \
        .unionByName(trips.select(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("name")))
    per_name = ends.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "n"))).alias("_pairs"))
    multi = grouped.where(F.size("_pairs") >= 2)
    return multi.select("station_id", F.col("_pairs.name").alias("names"), F.col("_pairs.n").alias("trips_per_name"))


def trips_station_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes that each station must hold at the start of a day so that no rider finds it empty.

    Trips are first added up by station and minute, so a station's day has at most 1,440 rows to run
    through in order.  Within a minute all departures come before all arrivals.
    """
    trips = typed_trips(spark, tables_dir)

    def ends(station: str, time: str, departures: int) -> DataFrame:
        return trips.where(F.col(time).isNotNull()).select(
            F.col(station).alias("station_id"), F.to_date(time).alias("trip_date"), (F.hour(time) * 60 + F.minute(time)).alias("minute"),
            F.lit(departures).alias("d"), F.lit(1 - departures).alias("a"))

    moves = ends("from_station_id", "starttime", 1).unionByName(ends("to_station_id", "stoptime", 0))
    minutes = moves.groupBy("station_id", "trip_date", "minute").agg(F.sum("d").alias("d"), F.sum("a").alias("a"))
    so_far = Window.partitionBy("station_id", "trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.sum(F.col("d") - F.col("a")).over(so_far) + F.col("a")  # before the minute's arrivals
    return minutes.withColumn("missing", missing).groupBy("station_id", "trip_date").agg(
        F.sum("d").alias("departures"), F.sum("a").alias("arrivals"), F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed"))


def trips_bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes carried out of and into each station between rentals.

    A bike was carried when its next trip starts at another station than the one where its last trip ended.
    """
    trips = typed_trips(spark, tables_dir).where(F.col("starttime").isNotNull())
    follow = successive(trips, "bikeid", ["starttime", "trip_id"], F.to_date("starttime"), last="to_station_id", next="from_station_id")
    carried = follow.where(F.col("last") != F.col("next"))
    ends = carried.select(F.inline(F.array(
        F.struct(F.col("last").alias("station_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("next").alias("station_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    return ends.groupBy("station_id").agg(F.sum("o").alias("carried_out"), F.sum("i").alias("carried_in"))


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, month: datetime.date) -> None:
    """Bring the saved trip table at ``table`` up to date with one delivery of typed trips.

    Unknown trips are added and known ones get the delivered values.  ``first_delivery`` and ``last_delivery`` tell which
    deliveries added a trip and held it last; ``month`` is this one's.  The table has a folder for each month in
    which trips started, which never changes for a trip, so a delivery rewrites only the months it
    holds.  Merging a delivery again changes nothing, also after a run that stopped half-way.
    """
    own = [f.name for f in TRIP_SCHEMA]
    new = delivery.select(*own, F.date_format("starttime", "yyyy-MM").alias("start_month"))
    months = [r[0] for r in new.select("start_month").distinct().collect()]  # the few months of one delivery
    known = saved_trips(spark, table).where(F.col("start_month").isin(months))
    dated = new.withColumns({"first_delivery": F.lit(month), "last_delivery": F.lit(month)})
    rank = F.struct(F.col("last_delivery"), F.col("_new"))
    both = known.withColumn("_new", F.lit(0)).unionByName(dated.withColumn("_new", F.lit(1)))
    latest = both.groupBy("trip_id").agg(
        F.max_by(F.struct(*own[1:], "start_month"), rank).alias("row"), F.min("first_delivery").alias("first_delivery"), F.max("last_delivery").alias("last_delivery"))
    merged = materialize(latest.select("trip_id", "row.*", "first_delivery", "last_delivery"), "merged_trips")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("start_month").parquet(table)


def saved_trips(spark: SparkSession, table: str) -> DataFrame:
    """The table kept by :func:`merge_delivery`; no rows before the first delivery."""
    dates = [StructField("first_delivery", DateType()), StructField("last_delivery", DateType()), StructField("start_month", StringType())]
    schema = StructType([*TRIP_SCHEMA.fields, *dates])
    return spark.read.schema(schema).parquet(table) if exists(spark, table) else spark.createDataFrame([], schema)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge the deliveries, told apart by their month ``delivery``, one after another; return the saved table."""
    for month in sorted(r[0] for r in deliveries.select("delivery").distinct().collect()):
        merge_delivery(spark, table, deliveries.where(F.col("delivery") == F.lit(month)), month)
    return saved_trips(spark, table).drop("start_month")


def trips_demand_forecast(spark: SparkSession, tables_dir: str, test_days: int = 14) -> DataFrame:
    """Expected trips from each station in every hour of the last ``test_days`` days, next to those that took place.

    The forecast is the station's mean for that hour on working days or on weekends, learned from the days before
    only.  A mean of few days says little, so it counts together with ``FORECAST_DAYS`` days of what the station's
    size and the hour's share of all trips suggest.
    """
    starts = typed_trips(spark, tables_dir).where(F.col("starttime").isNotNull()).select(
        F.col("from_station_id").alias("station_id"), F.to_date("starttime").alias("trip_date"), F.hour("starttime").alias("start_hour"))
    hourly = materialize(starts.groupBy("station_id", "trip_date", "start_hour").agg(F.count(F.lit(1)).alias("trips")), "hourly_starts")
    first, last = hourly.agg(F.min("trip_date"), F.max("trip_date")).first()
    if last is None:
        return spark.createDataFrame([], "station_id int, trip_date date, start_hour int, expected_trips double, trips bigint")
    split = last - datetime.timedelta(test_days)  # the last day to learn from
    learned = hourly.where(F.col("trip_date") <= F.lit(split)).withColumn("weekend", F.weekday("trip_date") >= 5)
    weekend_days = sum((first + datetime.timedelta(n)).weekday() >= 5 for n in range((split - first).days + 1))
    n_days = F.when(F.col("weekend"), weekend_days).otherwise(max((split - first).days + 1, 0) - weekend_days)
    means = learned.groupBy("station_id", "weekend", "start_hour").agg(F.sum("trips").alias("own"))
    # Two small tables: one row for each station, and one for each of the 48 hours.
    stations = learned.groupBy("station_id").agg(F.sum("trips").alias("of_station"))
    hours = learned.groupBy("weekend", "start_hour").agg(F.sum("trips").alias("of_hour"))
    total = learned.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]

    dates = F.sequence(F.lit(split + datetime.timedelta(1)), F.lit(last))
    grid = stations.select("*", F.explode(dates).alias("trip_date")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("start_hour"), (F.weekday("trip_date") >= 5).alias("weekend"))
    took_place = hourly.where(F.col("trip_date") > F.lit(split))
    rows = grid.join(means, ["station_id", "weekend", "start_hour"], "left").join(hours, ["weekend", "start_hour"], "left").join(
        took_place, ["station_id", "trip_date", "start_hour"], "left")
    suggested = F.coalesce(F.try_divide(F.col("of_station") * F.col("of_hour"), n_days * total), F.lit(0.0))
    expected = (F.coalesce("own", F.lit(0)) + FORECAST_DAYS * suggested) / (n_days + FORECAST_DAYS)
    return rows.select("station_id", "trip_date", "start_hour", expected.alias("expected_trips"), F.coalesce("trips", F.lit(0)).alias("trips"))


FORECAST_DAYS = 60  # how many days the suggestion is worth in a forecast

TYPED_TRIPS_SQL = """
SELECT trip_id, try_strptime(starttime, '%-m/%-d/%Y %-H:%M') AS starttime,
       try_strptime(stoptime, '%-m/%-d/%Y %-H:%M') AS stoptime, bikeid, tripduration, from_station_id,
       from_station_name, to_station_id, to_station_name, usertype, gender, birthyear
FROM bike_trips
"""

INGEST_SQL = TYPED_TRIPS_SQL

STATION_STOCK_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL}),
e AS (SELECT from_station_id AS station_id, starttime AS moment, 0 AS arrival FROM t WHERE starttime IS NOT NULL
      UNION ALL SELECT to_station_id, stoptime, 1 FROM t WHERE stoptime IS NOT NULL),
r AS (SELECT *, sum(1 - 2 * arrival) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment, arrival
                                           ROWS UNBOUNDED PRECEDING) AS missing FROM e)
SELECT station_id, CAST(moment AS DATE) AS trip_date, count(*) FILTER (arrival = 0) AS departures,
       count(*) FILTER (arrival = 1) AS arrivals, CAST(greatest(max(missing), 0) AS BIGINT) AS bikes_needed
FROM r GROUP BY 1, 2
"""

BIKE_RELOCATIONS_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL}),
p AS (SELECT from_station_id AS next, lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY starttime, trip_id) AS last
      FROM t WHERE starttime IS NOT NULL),
m AS (SELECT unnest([last, next]) AS station_id, unnest([1, 0]) AS o FROM p WHERE last <> next)
SELECT station_id, CAST(sum(o) AS BIGINT) AS carried_out, CAST(sum(1 - o) AS BIGINT) AS carried_in FROM m GROUP BY 1
"""

STATION_COUNTS_SQL = """
WITH e AS (SELECT from_station_id AS station_id, 1 AS d, 0 AS a FROM bike_trips
           UNION ALL SELECT to_station_id, 0, 1 FROM bike_trips)
SELECT station_id, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM e GROUP BY 1
"""

DURATION_BY_USERTYPE_SQL = """
SELECT usertype, count(*) AS trips, avg(tripduration) AS mean_duration,
       CAST(median(tripduration) AS DOUBLE) AS median_duration, stddev_pop(tripduration) AS stddev_duration
FROM bike_trips GROUP BY 1
"""

HOURLY_COUNTS_SQL = f"""
SELECT CAST(hour(starttime) AS INTEGER) AS start_hour, usertype, count(*) AS trips
FROM ({TYPED_TRIPS_SQL}) t WHERE starttime IS NOT NULL GROUP BY 1, 2
"""

TOP_ROUTES_SQL = """
SELECT from_station_id, to_station_id, count(*) AS trips, CAST(median(tripduration) AS DOUBLE) AS median_duration
FROM bike_trips GROUP BY 1, 2 ORDER BY trips DESC, from_station_id, to_station_id LIMIT 10
"""

STATION_NAME_CHANGES_SQL = """
WITH e AS (SELECT from_station_id AS station_id, from_station_name AS name FROM bike_trips
           UNION ALL SELECT to_station_id, to_station_name FROM bike_trips),
n AS (SELECT station_id, name, count(*) AS c FROM e GROUP BY 1, 2)
SELECT station_id, list(name ORDER BY name) AS names, list(c ORDER BY name) AS trips_per_name
FROM n GROUP BY 1 HAVING count(*) >= 2
"""


def trips_duration_mismatch(spark: SparkSession, tables_dir: str, tolerance: int = 60) -> DataFrame:
    """Trips whose recorded duration differs from stop minus start time by more than ``tolerance`` seconds.

    Start and stop times are recorded to the minute, so up to a minute of
    difference is expected.
    """
    typed = typed_trips(spark, tables_dir).where(F.col("starttime").isNotNull() & F.col("stoptime").isNotNull())
    elapsed = (F.unix_timestamp("stoptime") - F.unix_timestamp("starttime"))
    return typed.where(F.abs(F.col("tripduration") - elapsed) > tolerance).select(
        "trip_id", "starttime", "stoptime", "tripduration", elapsed.alias("elapsed_seconds"))


DURATION_MISMATCH_SQL = f"""
WITH t AS ({TYPED_TRIPS_SQL})
SELECT trip_id, starttime, stoptime, tripduration, CAST(epoch(stoptime) - epoch(starttime) AS BIGINT) AS elapsed_seconds
FROM t WHERE starttime IS NOT NULL AND stoptime IS NOT NULL
  AND abs(tripduration - (epoch(stoptime) - epoch(starttime))) > 60
"""
