"""Approximate jobs against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from fieldbook.plans import calls, flights, weather


def within_distinct_bound(approx, exact):
    return approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact


def rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates(spark, data_root):
    tables = f"{data_root}/sf0.01"
    obs = weather.observations(spark, tables).where("ObservationDate IS NOT NULL AND WeatherStation IS NOT NULL")
    exact = {r[0]: r[1] for r in obs.groupBy(F.year("ObservationDate")).agg(
        F.count_distinct(F.coalesce("WBAN", F.lit("<null>")), "WeatherStation")).collect()}
    for r in weather.weather_approx_station_count(spark, tables).collect():
        assert within_distinct_bound(r.ApproxStations, exact[r.ObservationYear])
    typed = calls.typed_calls(spark, tables).where("CallDate IS NOT NULL")
    exact = {r[0]: r[1] for r in typed.groupBy(F.year("CallDate")).agg(F.count_distinct("IncidentNumber")).collect()}
    got = {r.CallYear: r.approx_incidents for r in calls.calls_approx_distinct_incidents(spark, tables).collect()}
    assert set(got) == set(exact)
    assert any(v > 100 for v in exact.values())
    assert all(within_distinct_bound(got[y], exact[y]) for y in exact)
    dep = spark.read.parquet(f"{tables}/departure_delays.parquet")
    exact = {r[0]: r[1] for r in dep.groupBy("origin").agg(F.count_distinct("destination")).collect()}
    for r in flights.flights_approx_destinations(spark, tables).collect():
        assert within_distinct_bound(r.approx_destinations, exact[r.origin])


def test_percentile_estimates(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = calls.typed_calls(spark, tables).where("Delay IS NOT NULL").select("CallType", "Delay").toPandas()
    groups = rows.groupby("CallType")["Delay"].apply(list).to_dict()
    for r in calls.calls_approx_delay_percentiles(spark, tables).collect():
        vals = groups[r.CallType]
        assert r.delays == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, got, q), (r.CallType, q)
    obs = weather.month_temperatures(weather.observations(spark, tables), 2, -129, 134)
    temps = obs.select("WeatherStation", "AirTemperature").toPandas()
    groups = temps.groupby("WeatherStation", dropna=False)["AirTemperature"].apply(list).to_dict()
    for r in weather.weather_approx_median_by_station(spark, tables).collect():
        vals = groups[r.WeatherStation]
        assert r.Observations == len(vals)
        assert rank_ok(vals, r.ApproxMedianAirTemperature, 0.5)
