"""Scheduled flight departures and the airport lookup.

Raw inputs: ``departure_delays`` (``date`` as ``MMddHHmm`` text without a
year, ``delay``, ``distance``, ``origin``, ``destination``) and
``airport_codes`` (City, State, Country, IATA).  The year is a parameter:
:func:`departure_time` prefixes it and parses ``yyyyMMddHHmm``, so 29 February
exists only in leap years and impossible dates give NULL.

Questions are asked both through the DataFrame API and through SQL over a
temporary view; both forms compile to the same Catalyst plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.bands import band, band_sql
from fieldbook.functions.parse import to_wall_clock
from fieldbook.operators.graph import pagerank, reachable, weighted_edges
from fieldbook.operators.joins import role_join
from fieldbook.operators.ranking import top_k
from fieldbook.operators.sketches import approx_distinct
from fieldbook.operators.stats import median_small_domain
from fieldbook.session import unique_name, work_dir
from fieldbook.sources import catalog, files, sinks
from fieldbook.sources.tables import read_table

DEFAULT_YEAR = 2000
BASE_COLUMNS = ["date", "delay", "distance", "origin", "destination"]
AIRPORT_COLUMNS = ["City", "State", "Country"]


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departure_delays")


def raw_airports(spark: SparkSession, tables_dir: str, airports_tsv: str | None = None) -> DataFrame:
    """The airport lookup: from a tab-separated export with a header when given, else the table."""
    if airports_tsv:
        return files.tsv_untyped(spark, airports_tsv).select("City", "State", "Country", "IATA")
    return read_table(spark, tables_dir, "airport_codes")


def departure_time(date: Column, year: int) -> Column:
    """The wall-clock departure time of ``MMddHHmm`` text in ``year`` (NULL if not a real time)."""
    return to_wall_clock(F.concat(F.lit(f"{year:04d}"), date), "yyyyMMddHHmm")


def with_time_parts(flights: DataFrame, year: int) -> DataFrame:
    """Add ``Date_Format`` and its day, month, year, hour, minute and second."""
    ts = departure_time(F.col("date"), year)
    return flights.select(*BASE_COLUMNS, ts.alias("Date_Format")).select(
        *BASE_COLUMNS, "Date_Format",
        F.dayofmonth("Date_Format").alias("Date_Format_Day"),
        F.month("Date_Format").alias("Date_Format_Month"),
        F.year("Date_Format").alias("Date_Format_Year"),
        F.hour("Date_Format").alias("Date_Format_Hour"),
        F.minute("Date_Format").alias("Date_Format_Minute"),
        F.second("Date_Format").cast("int").alias("Date_Format_Second"),
    )


def delay_band(col: Column | str = "delay") -> Column:
    return band(F.col(col) if isinstance(col, str) else col)


# ---------------------------------------------------------------- the flight questions

def flights_long_haul(spark: SparkSession, tables_dir: str, over: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` longest flights above ``over`` miles, longest first."""
    rows = raw_flights(spark, tables_dir).where(F.col("distance") > over).select("distance", "origin", "destination")
    return top_k(rows, [F.col("distance").desc(), F.col("origin").asc(), F.col("destination").asc()], k)


LONG_HAUL_SPARK_SQL = """
SELECT distance, origin, destination FROM {view}
WHERE distance > {over}
ORDER BY distance DESC, origin, destination
LIMIT {k}
"""


def flights_long_haul_sql(spark: SparkSession, tables_dir: str, over: int = 1000, k: int = 10) -> DataFrame:
    """The SQL form of :func:`flights_long_haul`, over a temporary view."""
    view = unique_name("departures")
    return catalog.temp_view_sql(raw_flights(spark, tables_dir), view,
                                 LONG_HAUL_SPARK_SQL.format(view=view, over=int(over), k=int(k)))


def flights_route_delays(spark: SparkSession, tables_dir: str, origin: str = "SFO", destination: str = "ORD",
                         over: int = 120, k: int = 10) -> DataFrame:
    """The ``k`` worst delays above ``over`` minutes on one route, date kept as text."""
    rows = raw_flights(spark, tables_dir).where(
        (F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > over)
    ).select("date", "delay", "origin", "destination")
    return top_k(rows, [F.col("delay").desc(), F.col("date").asc()], k)


ROUTE_DELAYS_SPARK_SQL = """
SELECT date, delay, origin, destination FROM {view}
WHERE origin = '{origin}' AND destination = '{destination}' AND delay > {over}
ORDER BY delay DESC, date
LIMIT {k}
"""


def flights_route_delays_sql(spark: SparkSession, tables_dir: str, origin: str = "SFO",
                             destination: str = "ORD", over: int = 120, k: int = 10) -> DataFrame:
    """The SQL form of :func:`flights_route_delays`, over a temporary view."""
    for code in (origin, destination):
        if not code.isalnum():
            raise ValueError(f"airport code must be alphanumeric: {code!r}")
    view = unique_name("departures")
    sql = ROUTE_DELAYS_SPARK_SQL.format(view=view, origin=origin, destination=destination, over=int(over), k=int(k))
    return catalog.temp_view_sql(raw_flights(spark, tables_dir), view, sql)


def flights_delay_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight with its delay band, by origin then delay, worst first."""
    rows = raw_flights(spark, tables_dir).select("delay", "origin", "destination", delay_band().alias("Flight_Delays"))
    return rows.orderBy(F.col("origin").asc(), F.col("delay").desc_nulls_last(), F.col("destination").asc())


DELAY_BANDS_SPARK_SQL = """
SELECT delay, origin, destination, {bands} AS Flight_Delays
FROM {view}
ORDER BY origin, delay DESC NULLS LAST, destination
"""


def flights_delay_bands_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL form of :func:`flights_delay_bands`, over a temporary view."""
    view = unique_name("departures")
    return catalog.temp_view_sql(raw_flights(spark, tables_dir), view, DELAY_BANDS_SPARK_SQL.format(view=view, bands=band_sql("delay")))


def flights_time_parts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                       table: str | None = None, path: str | None = None) -> DataFrame:
    """Flights with the parsed departure time and its parts, saved as a catalog table at ``path``."""
    table = table or unique_name("flights_time_parts")
    path = path or work_dir(spark, "flights_time_parts")
    catalog.external_table(with_time_parts(raw_flights(spark, tables_dir), year), table, path)
    return spark.table(table)


def flights_origin_period(spark: SparkSession, tables_dir: str, origin: str = "ORD", month: int = 3,
                          first_day: int = 1, last_day: int = 15, year: int = DEFAULT_YEAR,
                          view: str | None = None) -> DataFrame:
    """Flights from one origin within an inclusive day range of a month, as a named view.

    Days are also compared as text, which the scan can use to skip rows before dates are parsed.
    """
    ts = departure_time(F.col("date"), year)
    days = F.col("date").between(f"{month:02d}{first_day:02d}", f"{month:02d}{last_day:02d}~")
    rows = raw_flights(spark, tables_dir).where(
        days & (F.col("origin") == origin) & (F.month(ts) == month) & F.dayofmonth(ts).between(first_day, last_day)
    ).select(*BASE_COLUMNS)
    view = view or f"flights_{origin.lower()}_m{month:02d}_d{first_day:02d}_{last_day:02d}"
    rows.createOrReplaceTempView(view)
    return spark.table(view)


EXPORT_FORMATS = {"json": ("json", None), "json_snappy": ("json", "snappy"), "parquet": ("parquet", None)}


def flights_with_timestamp(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The five flight columns with ``date`` replaced by its parsed departure time."""
    return raw_flights(spark, tables_dir).select(
        departure_time(F.col("date"), year).alias("date"), "delay", "distance", "origin", "destination")


def flights_export(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, database: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Save the flights as JSON, Snappy JSON and Parquet catalog tables; count each read back.

    Each format gets its own table name and folder.  Write errors propagate.
    """
    base = out or work_dir(spark, "flights_export")
    prefix = f"{database}." if database else ""
    tag = unique_name("flights")
    rows = flights_with_timestamp(spark, tables_dir, year)
    counts = []
    for name, (fmt, compression) in EXPORT_FORMATS.items():
        table = f"{prefix}{tag}_{name}"
        catalog.external_table(rows, table, f"{base}/{name}", fmt, compression)
        counts.append(spark.table(table).agg(F.lit(name).alias("format"), F.count(F.lit(1)).alias("row_count")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def flights_origin_extract(spark: SparkSession, tables_dir: str, origin: str = "ORD", year: int = DEFAULT_YEAR,
                           out: str | None = None) -> DataFrame:
    """Read the saved Parquet copy of the flights and save one origin's flights as a table."""
    base = out or work_dir(spark, "flights_origin_extract")
    sinks.parquet_sink(flights_with_timestamp(spark, tables_dir, year), f"{base}/parquet")
    extract = spark.read.parquet(f"{base}/parquet").where(F.col("origin") == origin)
    table = unique_name(f"flights_{origin.lower()}")
    catalog.external_table(extract, table, f"{base}/{origin}")
    return spark.table(table)


def flights_catalog_listing(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Columns and types of the tables the flight jobs save, listed from a fresh database."""
    database = unique_name("flights_db")
    base = work_dir(spark, "flights_catalog")
    catalog.create_database(spark, database, f"{base}/warehouse")
    catalog.external_table(with_time_parts(raw_flights(spark, tables_dir), year),
                           f"{database}.flights_time_parts", f"{base}/time_parts")
    rows = flights_with_timestamp(spark, tables_dir, year)
    for name, (fmt, compression) in EXPORT_FORMATS.items():
        catalog.external_table(rows, f"{database}.flights_{name}", f"{base}/{name}", fmt, compression)
    return catalog.catalog_listing(spark, database)


# ---------------------------------------------------------------- airports

def enrich_with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner-join flights to airports on origin and on destination, adding city, state and country."""
    joined = role_join(flights.select(*BASE_COLUMNS), airports, "IATA",
                       {"origin": "origin_", "destination": "destination_"}, AIRPORT_COLUMNS)
    return joined.select(*BASE_COLUMNS, "origin_city", "origin_state", "origin_country",
                         "destination_city", "destination_state", "destination_country")


def flights_with_airports(spark: SparkSession, tables_dir: str, airports_tsv: str | None = None) -> DataFrame:
    """Every flight with city, state and country of both airports (unmatched flights drop)."""
    return enrich_with_airports(raw_flights(spark, tables_dir), raw_airports(spark, tables_dir, airports_tsv))


def flights_delayed_route_table(spark: SparkSession, tables_dir: str, origin: str = "SEA",
                                destination: str = "SFO", prefix: str = "01010", database: str | None = None,
                                table: str = "delayed_route", airports_tsv: str | None = None,
                                location: str | None = None) -> DataFrame:
    """Store one route's delayed flights on dates with ``prefix`` as a managed table, once.

    The database is created if absent; the table is created from the query
    only if it does not exist, so a second run keeps the first run's rows.
    """
    database = database or unique_name("flights_db")
    enriched = flights_with_airports(spark, tables_dir, airports_tsv)
    rows = enriched.where((F.col("origin") == origin) & (F.col("destination") == destination)
                          & (F.col("delay") > 0) & F.col("date").startswith(prefix))
    catalog.create_database(spark, database, location or f"{work_dir(spark, 'flights_db')}")
    view = unique_name("delayed_route_rows")
    rows.createOrReplaceTempView(view)
    catalog.create_table_as(spark, f"{database}.{table}", view)
    spark.catalog.dropTempView(view)
    return spark.table(f"{database}.{table}")


def flights_state_delays(spark: SparkSession, tables_dir: str, airports_tsv: str | None = None) -> DataFrame:
    """Flights and mean delay per origin state and country, through the airport lookup."""
    airports = raw_airports(spark, tables_dir, airports_tsv)
    side = airports.select("IATA", "State", "Country")
    joined = raw_flights(spark, tables_dir).select("origin", "delay").join(
        side, F.col("origin") == F.col("IATA"))
    return joined.groupBy(F.col("State").alias("origin_state"), F.col("Country").alias("origin_country")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("mean_delay"))


def flights_unmatched_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used as origin or destination with no airport entry, and the flights using them.

    Flights are counted per (role, code) first, so only distinct codes meet
    the lookup in the anti-join.
    """
    flights = raw_flights(spark, tables_dir)
    per_code = flights.select(F.lit("origin").alias("role"), F.col("origin").alias("code")).unionByName(
        flights.select(F.lit("destination").alias("role"), F.col("destination").alias("code"))
    ).groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    known = raw_airports(spark, tables_dir).where(F.col("IATA").isNotNull() & (F.col("IATA") != "")).select("IATA").distinct()
    missing = per_code.join(known, per_code["code"] == known["IATA"], "left_anti")
    return missing.select("code", "role", "flights")


def airports_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once, and one row (IATA NULL) for rows with no usable code."""
    airports = raw_airports(spark, tables_dir)
    code = F.when(F.col("IATA").isNotNull() & (F.col("IATA") != ""), F.col("IATA"))
    grouped = airports.groupBy(code.alias("IATA")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("City")).alias("cities"),
    )
    return grouped.where(F.col("IATA").isNull() | (F.col("rows") > 1))


# ---------------------------------------------------------------- reports

def flights_delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: flights, delayed flights, mean and exact median delay.

    Delays are whole minutes, so the exact median's value map per origin is
    bounded by the range of delays, whatever the number of flights.
    """
    flights = raw_flights(spark, tables_dir)
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("delay") > 0, 1)).alias("delayed"),
        F.avg("delay").alias("mean_delay"),
        median_small_domain("delay").cast("double").alias("median_delay"),
    )


def flights_top_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes with their mean delay."""
    routes = raw_flights(spark, tables_dir).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("mean_delay"))
    return top_k(routes, [F.col("flights").desc(), F.col("origin").asc(), F.col("destination").asc()], k)


def flights_delay_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per origin and delay band."""
    flights = raw_flights(spark, tables_dir)
    return flights.groupBy("origin", delay_band().alias("Flight_Delays")).agg(F.count(F.lit(1)).alias("flights"))


def flights_daily_delay_trend(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                              late_after: int = 15) -> DataFrame:
    """Per calendar day: flights, mean delay and share of flights delayed over ``late_after`` minutes."""
    ts = departure_time(F.col("date"), year)
    rows = raw_flights(spark, tables_dir).select(ts.alias("_ts"), "delay").where(F.col("_ts").isNotNull())
    return rows.groupBy(F.to_date("_ts").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("mean_delay"),
        F.try_divide(F.count(F.when(F.col("delay") > late_after, 1)).cast("double"),
                     F.count("delay").cast("double")).alias("late_share"),
    )


def flights_invalid_dates(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                          out: str | None = None) -> DataFrame:
    """Quarantine flights whose date is not a real time in ``year`` or whose delay is missing.

    Writes ``<out>/quarantine`` (the five columns and a reason) and
    ``<out>/clean`` (the remaining flights) and returns the quarantine.
    """
    base = out or work_dir(spark, "flights_quality")
    ts = departure_time(F.col("date"), year)
    tagged = raw_flights(spark, tables_dir).withColumn(
        "reason", F.when(ts.isNull(), F.lit("bad_date")).when(F.col("delay").isNull(), F.lit("no_delay")))
    sinks.parquet_sink(tagged.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    sinks.parquet_sink(tagged.where(F.col("reason").isNull()).select(*BASE_COLUMNS), f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine").select(*BASE_COLUMNS, "reason")


def flights_approx_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct destinations per origin from a mergeable HyperLogLog sketch."""
    return raw_flights(spark, tables_dir).groupBy("origin").agg(
        approx_distinct(F.col("destination")).alias("approx_destinations"))


# ---------------------------------------------------------------- network

def flights_airport_reachability(spark: SparkSession, tables_dir: str, start: str = "SFO") -> DataFrame:
    """Airports reachable from ``start`` with the fewest flights needed."""
    edges = weighted_edges(raw_flights(spark, tables_dir), "origin", "destination")
    return reachable(edges, start).select(F.col("node").alias("airport"), "hops")


def flights_airport_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports weighted by flight counts."""
    edges = weighted_edges(raw_flights(spark, tables_dir), "origin", "destination")
    return pagerank(edges, damping).select(F.col("node").alias("airport"), "rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TIME_PARTS_SQL = """
WITH f AS (SELECT *, try_strptime('2000' || date, '%Y%m%d%H%M') AS ts FROM departure_delays)
SELECT date, delay, distance, origin, destination, ts AS Date_Format,
       CAST(day(ts) AS INTEGER) AS Date_Format_Day, CAST(month(ts) AS INTEGER) AS Date_Format_Month,
       CAST(year(ts) AS INTEGER) AS Date_Format_Year, CAST(hour(ts) AS INTEGER) AS Date_Format_Hour,
       CAST(minute(ts) AS INTEGER) AS Date_Format_Minute, CAST(second(ts) AS INTEGER) AS Date_Format_Second
FROM f
"""

LONG_HAUL_SQL = """
SELECT distance, origin, destination FROM departure_delays WHERE distance > 1000
ORDER BY distance DESC, origin, destination LIMIT 10
"""

ROUTE_DELAYS_SQL = """
SELECT date, delay, origin, destination FROM departure_delays
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120
ORDER BY delay DESC, date LIMIT 10
"""

DELAY_BANDS_SQL = """
SELECT delay, origin, destination,
       CASE WHEN delay > 360 THEN 'Very Long Delays' WHEN delay >= 120 THEN 'Long Delays'
            WHEN delay >= 60 THEN 'Short Delays' WHEN delay >= 1 THEN 'Tolerable Delays'
            WHEN delay = 0 THEN 'No Delays' ELSE 'Early' END AS Flight_Delays
FROM departure_delays
ORDER BY origin, delay DESC NULLS LAST, destination
"""

ORIGIN_PERIOD_SQL = """
WITH f AS (SELECT *, try_strptime('2000' || date, '%Y%m%d%H%M') AS ts FROM departure_delays)
SELECT date, delay, distance, origin, destination FROM f
WHERE origin = 'ORD' AND month(ts) = 3 AND day(ts) BETWEEN 1 AND 15
"""

WITH_AIRPORTS_SQL = """
SELECT f.date, f.delay, f.distance, f.origin, f.destination,
       o.City AS origin_city, o.State AS origin_state, o.Country AS origin_country,
       d.City AS destination_city, d.State AS destination_state, d.Country AS destination_country
FROM departure_delays f
JOIN airport_codes o ON f.origin = o.IATA
JOIN airport_codes d ON f.destination = d.IATA
"""

DELAYED_ROUTE_TABLE_SQL = f"""
SELECT * FROM ({WITH_AIRPORTS_SQL}) w
WHERE origin = 'SEA' AND destination = 'SFO' AND delay > 0 AND starts_with(date, '01010')
"""

STATE_DELAYS_SQL = """
SELECT o.State AS origin_state, o.Country AS origin_country, count(*) AS flights, avg(f.delay) AS mean_delay
FROM departure_delays f JOIN airport_codes o ON f.origin = o.IATA GROUP BY 1, 2
"""

UNMATCHED_AIRPORTS_SQL = """
WITH codes AS (SELECT origin AS code, 'origin' AS role FROM departure_delays
               UNION ALL SELECT destination, 'destination' FROM departure_delays)
SELECT code, role, count(*) AS flights FROM codes
WHERE code NOT IN (SELECT IATA FROM airport_codes WHERE IATA IS NOT NULL AND IATA <> '')
GROUP BY 1, 2
"""

DUPLICATE_CODES_SQL = """
WITH a AS (SELECT CASE WHEN IATA IS NULL OR IATA = '' THEN NULL ELSE IATA END AS code, City FROM airport_codes)
SELECT code AS IATA, count(*) AS rows, list_sort(list(DISTINCT City)) AS cities
FROM a GROUP BY code HAVING code IS NULL OR count(*) > 1
"""

DELAY_BY_ORIGIN_SQL = """
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE delay > 0) AS delayed,
       avg(delay) AS mean_delay, CAST(median(delay) AS DOUBLE) AS median_delay
FROM departure_delays GROUP BY 1
"""

TOP_ROUTES_SQL = """
SELECT origin, destination, count(*) AS flights, avg(delay) AS mean_delay
FROM departure_delays GROUP BY 1, 2 ORDER BY flights DESC, origin, destination LIMIT 10
"""

DELAY_BAND_COUNTS_SQL = f"""
SELECT origin, Flight_Delays, count(*) AS flights FROM ({DELAY_BANDS_SQL}) b GROUP BY 1, 2
"""

DAILY_DELAY_TREND_SQL = """
WITH f AS (SELECT *, try_strptime('2000' || date, '%Y%m%d%H%M') AS ts FROM departure_delays)
SELECT CAST(ts AS DATE) AS flight_date, count(*) AS flights, avg(delay) AS mean_delay,
       CASE WHEN count(delay) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE delay > 15)) / count(delay) END AS late_share
FROM f WHERE ts IS NOT NULL GROUP BY 1
"""

INVALID_DATES_SQL = """
WITH f AS (SELECT *, try_strptime('2000' || date, '%Y%m%d%H%M') AS ts FROM departure_delays)
SELECT date, delay, distance, origin, destination,
       CASE WHEN ts IS NULL THEN 'bad_date' ELSE 'no_delay' END AS reason
FROM f WHERE ts IS NULL OR delay IS NULL
"""

REACHABILITY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT origin AS src, destination AS dst FROM departure_delays),
walk(airport, hops) AS (
  SELECT 'SFO', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.airport WHERE w.hops < 20
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1
"""

EXPORT_SQL = """
SELECT f.format, (SELECT count(*) FROM departure_delays) AS row_count
FROM (VALUES ('json'), ('json_snappy'), ('parquet')) f(format)
"""

ORIGIN_EXTRACT_SQL = """
SELECT try_strptime('2000' || date, '%Y%m%d%H%M') AS date, delay, distance, origin, destination
FROM departure_delays WHERE origin = 'ORD'
"""
