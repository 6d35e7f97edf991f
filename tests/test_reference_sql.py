"""Each job against hand-written DuckDB SQL over the same raw tables."""

import pytest

from fieldbook.plans import calls, candy, climate, flights, publish, trips, weather

from .helpers import canonical, duckdb_rows, spark_rows

CASES = [
    (weather.weather_ingest, weather.INGEST_SQL),
    (weather.weather_month_stats, weather.MONTH_STATS_SQL),
    (weather.weather_month_stats_by_year, weather.MONTH_STATS_BY_YEAR_SQL),
    (weather.weather_monthly_climatology, weather.MONTHLY_CLIMATOLOGY_SQL),
    (weather.weather_station_mean, weather.STATION_MEAN_SQL),
    (weather.weather_hourly_profile, weather.HOURLY_PROFILE_SQL),
    (weather.weather_station_year_median, weather.STATION_YEAR_MEDIAN_SQL),
    (weather.weather_hottest_observations, weather.HOTTEST_OBSERVATIONS_SQL),
    (weather.weather_temp_pressure_corr, weather.TEMP_PRESSURE_CORR_SQL),
    (weather.weather_low_visibility_days, weather.LOW_VISIBILITY_DAYS_SQL),
    (weather.weather_station_inventory, weather.STATION_INVENTORY_SQL),
    (weather.weather_daily_summary, weather.DAILY_SUMMARY_SQL),
    (weather.weather_daily_temperature_list, weather.DAILY_TEMPERATURE_LIST_SQL),
    (weather.weather_missing_marker_report, weather.MISSING_MARKER_REPORT_SQL),
    (weather.weather_invalid_lines, weather.INVALID_LINES_SQL),
    (weather.weather_dedup_observations, weather.DEDUP_OBSERVATIONS_SQL),
    (calls.calls_ingest, calls.CALLS_INGEST_SQL),
    (calls.calls_types, calls.CALLS_TYPES_SQL),
    (calls.calls_by_month, calls.CALLS_BY_MONTH_SQL),
    (calls.calls_top_neighborhood, calls.CALLS_TOP_NEIGHBORHOOD_SQL),
    (calls.calls_delay_by_neighborhood, calls.CALLS_DELAY_BY_NEIGHBORHOOD_SQL),
    (calls.calls_top_week, calls.CALLS_TOP_WEEK_SQL),
    (calls.calls_correlation, calls.CALLS_CORRELATION_SQL),
    (calls.calls_neighborhood_ordinal, calls.CALLS_NEIGHBORHOOD_ORDINAL_SQL),
    (calls.calls_delay_stats_by_type, calls.CALLS_DELAY_STATS_BY_TYPE_SQL),
    (calls.calls_priority_changes, calls.CALLS_PRIORITY_CHANGES_SQL),
    (calls.calls_unit_workload, calls.CALLS_UNIT_WORKLOAD_SQL),
    (calls.calls_distinct_rows, calls.CALLS_DISTINCT_ROWS_SQL),
    (calls.calls_zip_counts_ranked, calls.CALLS_ZIP_COUNTS_RANKED_SQL),
    (calls.calls_multi_alarm_incidents, calls.CALLS_MULTI_ALARM_INCIDENTS_SQL),
    (calls.calls_year_type_counts, calls.CALLS_YEAR_TYPE_COUNTS_SQL),
    (calls.calls_available_epoch, calls.CALLS_AVAILABLE_EPOCH_SQL),
    (flights.flights_long_haul, flights.LONG_HAUL_SQL),
    (flights.flights_long_haul_sql, flights.LONG_HAUL_SQL),
    (flights.flights_route_delays, flights.ROUTE_DELAYS_SQL),
    (flights.flights_route_delays_sql, flights.ROUTE_DELAYS_SQL),
    (flights.flights_delay_bands, flights.DELAY_BANDS_SQL),
    (flights.flights_delay_bands_sql, flights.DELAY_BANDS_SQL),
    (flights.flights_time_parts, flights.TIME_PARTS_SQL),
    (flights.flights_origin_period, flights.ORIGIN_PERIOD_SQL),
    (flights.flights_with_airports, flights.WITH_AIRPORTS_SQL),
    (flights.flights_delayed_route_table, flights.DELAYED_ROUTE_TABLE_SQL),
    (flights.flights_delay_by_origin, flights.DELAY_BY_ORIGIN_SQL),
    (flights.flights_top_routes, flights.TOP_ROUTES_SQL),
    (flights.flights_delay_band_counts, flights.DELAY_BAND_COUNTS_SQL),
    (flights.flights_unmatched_airports, flights.UNMATCHED_AIRPORTS_SQL),
    (flights.airports_duplicate_codes, flights.DUPLICATE_CODES_SQL),
    (flights.flights_daily_delay_trend, flights.DAILY_DELAY_TREND_SQL),
    (flights.flights_state_delays, flights.STATE_DELAYS_SQL),
    (flights.flights_invalid_dates, flights.INVALID_DATES_SQL),
    (flights.flights_airport_reachability, flights.REACHABILITY_SQL),
    (candy.candy_totals, candy.TOTALS_SQL),
    (candy.candy_state_totals, candy.STATE_TOTALS_SQL),
    (candy.candy_color_share, candy.COLOR_SHARE_SQL),
    (candy.candy_state_summary, candy.STATE_SUMMARY_SQL),
    (trips.trips_ingest, trips.INGEST_SQL),
    (trips.trips_station_counts, trips.STATION_COUNTS_SQL),
    (trips.trips_duration_by_usertype, trips.DURATION_BY_USERTYPE_SQL),
    (trips.trips_hourly_counts, trips.HOURLY_COUNTS_SQL),
    (trips.trips_top_routes, trips.TOP_ROUTES_SQL),
    (trips.trips_station_name_changes, trips.STATION_NAME_CHANGES_SQL),
    (weather.weather_station_positions, weather.STATION_POSITIONS_SQL),
    (calls.calls_watch_date_check, calls.CALLS_WATCH_DATE_CHECK_SQL),
    (trips.trips_duration_mismatch, trips.DURATION_MISMATCH_SQL),
    (trips.trips_station_stock, trips.STATION_STOCK_SQL),
    (trips.trips_bike_relocations, trips.BIKE_RELOCATIONS_SQL),
    (weather.weather_month_stats_stored, weather.MONTH_STATS_SQL),
    (weather.weather_reporting_gaps, weather.REPORTING_GAPS_SQL),
    (calls.calls_monthly_archive, calls.CALLS_MONTHLY_ARCHIVE_SQL),
    (calls.calls_response_sla, calls.CALLS_RESPONSE_SLA_SQL),
    (calls.calls_hotspots, calls.CALLS_HOTSPOTS_SQL),
    (publish.catalog_publish, publish.PUBLISH_SQL),
    (calls.calls_annual_report, calls.CALLS_ANNUAL_REPORT_SQL),
    (calls.calls_surge_days, calls.CALLS_SURGE_DAYS_SQL),
    (climate.weather_suspect_temperatures, climate.SUSPECT_TEMPERATURES_SQL),
    (climate.weather_yearly_anomaly, climate.YEARLY_ANOMALY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert spark_rows(job(spark, tables)) == canonical(duckdb_rows(tables, sql))


def test_read_back_formats_equal_ingest(spark, odd):
    expected = spark_rows(weather.observations(spark, odd))
    for fmt in ("csv", "json", "parquet"):
        assert spark_rows(weather.weather_read_back(spark, odd, fmt)) == expected, fmt
