"""Publishing the typed exports as catalog tables, one database for each subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.plans import calls, flights, trips, weather
from fieldbook.session import work_dir
from fieldbook.sources import catalog
from fieldbook.sources.tables import read_table


def typed_exports(spark: SparkSession, tables_dir: str) -> dict[tuple[str, str], DataFrame]:
    """The typed rows of every export, by subject and table name."""
    return {
        ("weather", "observations"): weather.observations(spark, tables_dir),
        ("calls", "calls"): calls.typed_calls(spark, tables_dir),
        ("flights", "departures"): flights.with_time_parts(flights.raw_flights(spark, tables_dir), flights.DEFAULT_YEAR),
        ("flights", "airports"): flights.raw_airports(spark, tables_dir),
        ("candy", "counts"): read_table(spark, tables_dir, "candy_counts"),
        ("trips", "trips"): trips.typed_trips(spark, tables_dir),
    }


def catalog_publish(spark: SparkSession, tables_dir: str, prefix: str = "lake_", location: str | None = None) -> DataFrame:
    """Save every typed export as a managed table and count the rows of what the catalog then lists.

    Databases are named ``prefix`` and subject, and created under ``location`` (default: the shared folder)
    unless they exist.  A second run replaces the tables.  Tables and databases of others are left alone and not listed.
    """
    root, saved = location or work_dir(spark, "lake"), set()
    for (subject, table), rows in typed_exports(spark, tables_dir).items():
        database = f"{prefix}{subject}"
        catalog.create_database(spark, database, f"{root}/{database}.db")
        catalog.managed_table(rows, f"`{database}`.`{table}`")
        saved.add((database.lower(), table))
    counts = [spark.table(f"`{d}`.`{t}`").agg(F.lit(d).alias("database_name"), F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for d, t in catalog.database_tables(spark, prefix) if (d, t) in saved]
    listing = counts[0]
    for part in counts[1:]:
        listing = listing.unionByName(part)
    return listing


PUBLISH_SQL = """
SELECT 'lake_weather' AS database_name, 'observations' AS table_name, count(*) AS row_count FROM weather_lines
UNION ALL SELECT 'lake_calls', 'calls', count(*) FROM fire_calls
UNION ALL SELECT 'lake_flights', 'departures', count(*) FROM departure_delays
UNION ALL SELECT 'lake_flights', 'airports', count(*) FROM airport_codes
UNION ALL SELECT 'lake_candy', 'counts', count(*) FROM candy_counts
UNION ALL SELECT 'lake_trips', 'trips', count(*) FROM bike_trips
"""
