"""Weather analyses over the stored typed table agree with parsing the raw lines."""

import pytest

from fieldbook.plans import weather

from .helpers import spark_rows

JOBS = [
    weather.weather_dedup_observations, weather.weather_month_stats, weather.weather_month_stats_by_year,
    weather.weather_monthly_climatology, weather.weather_station_mean, weather.weather_hourly_profile,
    weather.weather_station_year_median, weather.weather_hottest_observations, weather.weather_temp_pressure_corr,
    weather.weather_low_visibility_days, weather.weather_station_inventory, weather.weather_daily_summary,
    weather.weather_daily_temperature_list, weather.weather_station_positions,
]


@pytest.fixture(scope="module")
def typed(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("typed") / "observations")
    weather.save_typed_observations(spark, odd, out)
    return out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_typed_table_gives_the_same_answer(spark, odd, typed, job):
    assert spark_rows(job(spark, odd, typed_dir=typed)) == spark_rows(job(spark, odd))


def test_month_filter_prunes_partitions_and_range_reaches_the_scan(spark, odd, typed):
    plan = weather.weather_month_stats(spark, odd, typed_dir=typed)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ObservationMonth" in plan and "(ObservationMonth#" in plan
    assert "GreaterThanOrEqual(AirTemperature,-129.0)" in plan
    assert "LessThanOrEqual(AirTempera" in plan
    assert "ReadSchema: struct<AirTemperature:double>" in plan
