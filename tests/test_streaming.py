from pyspark.sql import functions as F

from fieldbook.plans import calls, flights, weather
from fieldbook.streaming import jobs

from .helpers import spark_rows


def test_weather_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "ckpt"))
    counts_out, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")
    for i, name in enumerate(files):
        lines.where(F.col("source_file") == name).select("line").write.text(f"{landing}/{i:03d}")
        jobs.start_weather_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
        jobs.start_weather_daily_counts(spark, f"{landing}/*", counts_out, counts_ckpt).awaitTermination()
    jobs.start_weather_ingest(spark, f"{landing}/*", table, ckpt).awaitTermination()
    assert spark_rows(jobs.weather_table(spark, table)) == spark_rows(weather.observations(spark, odd))
    expected = (weather.observations(spark, odd)
                .where(F.col("WeatherStation").isNotNull() & F.col("ObservationDate").isNotNull())
                .groupBy("WeatherStation", "ObservationDate").agg(F.count(F.lit(1)).alias("Observations")))
    assert spark_rows(jobs.weather_daily_counts(spark, counts_out)) == spark_rows(expected)


def test_batch_streams_match_batch_counts(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/fire_calls.parquet")
    landing = str(tmp_path / "calls")
    raw.repartition(3).write.parquet(f"{landing}/a")
    jobs.start_call_month_counts(spark, f"{landing}/*", str(tmp_path / "o"), str(tmp_path / "c"),
                                 raw.schema).awaitTermination()
    raw.limit(50).write.parquet(f"{landing}/b")
    jobs.start_call_month_counts(spark, f"{landing}/*", str(tmp_path / "o"), str(tmp_path / "c"),
                                 raw.schema).awaitTermination()
    both = calls.parse_calls(spark.read.parquet(f"{landing}/*")).where(F.col("CallDate").isNotNull())
    expected = both.groupBy(F.year("CallDate").alias("y"), F.month("CallDate").alias("m")).count()
    assert spark_rows(jobs.call_month_counts(spark, str(tmp_path / "o"))) == spark_rows(expected)

    dep = spark.read.parquet(f"{odd}/departure_delays.parquet")
    dl = str(tmp_path / "dep")
    dep.write.parquet(f"{dl}/a")
    jobs.start_flight_band_counts(spark, f"{dl}/*", str(tmp_path / "fo"), str(tmp_path / "fc"),
                                  dep.schema).awaitTermination()
    assert spark_rows(jobs.flight_band_counts(spark, str(tmp_path / "fo"))) == \
        spark_rows(flights.flights_delay_band_counts(spark, odd))


def test_counts_are_compacted_into_snapshots(spark, odd, tmp_path):
    dep = spark.read.parquet(f"{odd}/departure_delays.parquet")
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for i in range(5):
        dep.where(F.abs(F.hash("date", "origin")) % 5 == i).write.parquet(f"{landing}/b{i}")
        jobs.start_flight_band_counts(spark, f"{landing}/*", out, ckpt, dep.schema).awaitTermination()
    from fieldbook.streaming.counts import _latest_snapshot, compact_counts, current_counts
    assert _latest_snapshot(spark, out) is None
    from fieldbook.streaming.counts import start_running_counts
    assert spark_rows(jobs.flight_band_counts(spark, out)) == spark_rows(flights.flights_delay_band_counts(spark, odd))
    out2, ckpt2 = str(tmp_path / "out2"), str(tmp_path / "ckpt2")
    stream = spark.readStream.schema(dep.schema).option("maxFilesPerTrigger", "1").parquet(f"{landing}/*")
    keyed = stream.select("origin", flights.delay_band().alias("Flight_Delays"))
    start_running_counts(keyed, jobs.FLIGHT_BAND_KEYS, "flights", out2, ckpt2, compact_every=2).awaitTermination()
    newest = _latest_snapshot(spark, out2)
    assert newest is not None
    before = spark_rows(current_counts(spark, out2, jobs.FLIGHT_BAND_KEYS, "flights"))
    compact_counts(spark, out2, jobs.FLIGHT_BAND_KEYS, "flights", newest)  # as when the batch is replayed
    assert spark_rows(current_counts(spark, out2, jobs.FLIGHT_BAND_KEYS, "flights")) == before
    assert spark_rows(jobs.flight_band_counts(spark, out2)) == spark_rows(flights.flights_delay_band_counts(spark, odd))
