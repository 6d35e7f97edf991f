import glob

from pyspark.sql import functions as F

from fieldbook.plans import calls, flights, weather
from fieldbook.session import unique_name, work_dir
from fieldbook.sources.object_store import s3a_settings

from .helpers import spark_rows


def test_export_formats_read_back_whole(spark, odd):
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet")
    expected = lines.where(F.col("source_file") == "30.txt").count()
    out = work_dir(spark, "export_test")
    got = {r.format: r.row_count for r in weather.weather_export_formats(spark, odd, out=out).collect()}
    assert got == {f: expected for f in weather.EXPORT_FORMATS}
    local = out.removeprefix("file:")
    assert len(glob.glob(f"{local}/csv_single/part-*")) == 1
    assert glob.glob(f"{local}/csv_lz4/part-*.lz4")


def test_decade_convert_counts_every_line(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet")
    expected = {r.source_file: r["count"] for r in lines.groupBy("source_file").count().collect()}
    want = {(s, f): n for s, n in expected.items() for f in ("csv", "parquet")}
    named = str(tmp_path / "named")
    got = weather.weather_decade_convert(spark, odd, out=named).collect()
    assert {(r.source_file, r.format): r.row_count for r in got} == want
    assert (tmp_path / "named" / "30-csv").is_dir() and (tmp_path / "named" / "90-parquet").is_dir()
    got = weather.weather_decade_convert(spark, odd, layout="partitioned").collect()
    assert {(r.source_file, r.format): r.row_count for r in got} == want


def test_jdbc_round_trip_replaces_rows(spark, odd):
    first = weather.weather_jdbc_roundtrip(spark, odd, table="ROUND_TRIP_TEST")
    second = weather.weather_jdbc_roundtrip(spark, odd, table="ROUND_TRIP_TEST")
    decade = weather.parse_observations(
        spark.read.parquet(f"{odd}/weather_lines.parquet").where(F.col("source_file") == "30.txt"))
    assert spark_rows(second) == spark_rows(decade)
    assert second.rdd.getNumPartitions() == 4
    assert first.count() == second.count()


def test_save_answers(spark, small):
    stats = weather.weather_month_stats(spark, small).first()
    saved = {r.statistic: r.value for r in weather.weather_save_answers(spark, small).collect()}
    assert saved["NumberRecords"] == stats.NumberRecords
    assert saved["StandardDeviationAirTemperature"] == stats.StandardDeviationAirTemperature
    answers = {r.answer: r.rows for r in calls.calls_save_answers(spark, small).collect()}
    assert answers["calls_by_month"] == calls.calls_by_month(spark, small).count()
    assert set(answers) == set(calls.SIX_ANSWERS)


def test_flight_tables_and_listing(spark, small):
    total = spark.read.parquet(f"{small}/departure_delays.parquet").count()
    got = {r.format: r.row_count for r in flights.flights_export(spark, small).collect()}
    assert got == {"json": total, "json_snappy": total, "parquet": total}
    extract = flights.flights_origin_extract(spark, small)
    assert extract.where(F.col("origin") != "ORD").count() == 0
    assert extract.count() == spark.read.parquet(f"{small}/departure_delays.parquet").where("origin = 'ORD'").count()
    listing = flights.flights_catalog_listing(spark, small).collect()
    tables = {r.table_name for r in listing}
    assert tables == {"flights_time_parts", "flights_json", "flights_json_snappy", "flights_parquet"}
    types = {(r.table_name, r.column_name): r.data_type for r in listing}
    assert types[("flights_parquet", "date")] == "timestamp_ntz"
    assert types[("flights_time_parts", "Date_Format_Day")] == "int"


def test_create_table_keeps_first_rows(spark, small):
    db = unique_name("test_db")
    route = (flights.flights_with_airports(spark, small).where("delay > 0 AND date LIKE '01%'")
             .groupBy("origin", "destination").count().orderBy(F.desc("count")).first())
    args = dict(origin=route.origin, destination=route.destination, database=db)
    first = flights.flights_delayed_route_table(spark, small, prefix="01", **args).count()
    again = flights.flights_delayed_route_table(spark, small, prefix="02", **args).count()
    assert first == again == route["count"]


def test_s3a_settings_keep_tls_on_by_default():
    # Made-up endpoint and credentials for the test.
    conf = s3a_settings("https://store.example:9000", "test-access", "test-secret")
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "test-access"
    assert conf["spark.hadoop.fs.s3a.secret.key"] == "test-secret"


def test_storage_settings_reach_the_hadoop_configuration(spark, small):
    # Made-up endpoint and credentials for the test; the output stays local.
    conf = s3a_settings("https://store.example:9000", "test-access", "test-secret")
    weather.weather_decade_convert(spark, small, storage_settings=conf).collect()
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    assert hadoop.get("fs.s3a.endpoint") == "https://store.example:9000"
    assert hadoop.get("fs.s3a.connection.ssl.enabled") == "true"
