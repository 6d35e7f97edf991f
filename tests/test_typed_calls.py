"""Call questions over the saved typed table agree with parsing the export."""

from datetime import date

import pytest

from fieldbook.plans import calls

from .helpers import shuffled_rows, spark_rows

JOBS = [
    calls.calls_distinct_rows, calls.calls_available_epoch, calls.calls_types, calls.calls_by_month,
    calls.calls_top_neighborhood, calls.calls_delay_by_neighborhood, calls.calls_top_week, calls.calls_correlation,
    calls.calls_neighborhood_ordinal, calls.calls_delay_stats_by_type, calls.calls_multi_alarm_incidents,
    calls.calls_year_type_counts, calls.calls_watch_date_check,
]


@pytest.fixture(scope="module")
def typed(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("calls") / "typed")
    calls.calls_ingest(spark, odd, out=out)
    return out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_typed_table_gives_the_same_answer(spark, odd, typed, job):
    assert spark_rows(job(spark, odd, typed_dir=typed)) == spark_rows(job(spark, odd))


def test_year_filter_reaches_the_scan(spark, odd, typed):
    plan = calls.calls_by_month(spark, odd, typed_dir=typed)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(CallDate,2018-01-01)" in plan
    assert "LessThan(CallDate,2019-01-01)" in plan


def test_annual_report_counts_each_number_once_a_group(spark, tmp_path):
    schema = "CallDate date, Battalion string, StationArea int, IncidentNumber bigint, CallNumber bigint, RowID string, Delay double"
    day = date(2018, 3, 1)
    rows = [(day, "B1", 1, 10, 100, "a", 2.0), (day, "B1", 1, 10, 100, "a", 5.0), (day, "B1", 2, 10, 101, "b", 1.0), (day, "B2", None, 10, 101, "b", 4.0),
            (day, None, None, None, None, None, 3.0), (None, "B1", 1, 99, 999, "z", 9.0)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "few"))
    got = {(r.level, r.Battalion, r.StationArea): tuple(r)[4:] for r in calls.calls_annual_report(spark, "", str(tmp_path / "few")).collect()}
    assert got == {
        ("station", "B1", 1): (1, 1, 1, 5.0), ("station", "B1", 2): (1, 1, 1, 1.0), ("station", "B2", None): (1, 1, 1, 4.0), ("station", None, None): (0, 0, 0, 3.0),
        ("battalion", "B1", None): (1, 2, 2, 3.0), ("battalion", "B2", None): (1, 1, 1, 4.0), ("battalion", None, None): (0, 0, 0, 3.0),
        ("total", None, None): (1, 2, 2, 4.0)}


def test_annual_report_shuffles_a_number_before_it_is_put_on_the_levels(spark, tmp_path):
    spark.range(4000).selectExpr(
        "date'2018-03-01' AS CallDate", "concat('B', id % 5) AS Battalion", "int(id % 20) AS StationArea", "id AS IncidentNumber", "id AS CallNumber",
        "string(id) AS RowID", "double(id % 50) AS Delay").write.parquet(str(tmp_path / "calls"))
    report = calls.calls_annual_report(spark, "", str(tmp_path / "calls"))
    assert report.collect()
    assert shuffled_rows(report) < 6 * 4000  # three levels of three numbers would make 9 rows of each
