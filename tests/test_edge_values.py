"""Constant readings, daylight-saving gaps, empty totals and iterations that don't settle."""

import pytest
from pyspark.sql import functions as F

from fieldbook.functions.bands import band, band_sql
from fieldbook.functions.parse import iso_text
from fieldbook.operators.graph import pagerank
from fieldbook.operators.stats import pearson
from fieldbook.plans import candy


def test_a_constant_reading_has_no_correlation(spark):
    rows = spark.range(1000).select(F.lit(7.3).alias("x"), (F.col("id") * 0.1).alias("y")).repartition(7)
    assert rows.agg(pearson(F.col("x"), F.col("y")), pearson(F.col("y"), F.col("x")), pearson(F.col("y"), F.col("y"))).first()[:2] == (None, None)


def test_text_of_a_time_in_a_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert spark.range(1).select(iso_text(F.expr("timestamp_ntz'2018-03-11 02:30:00'"))).first()[0] == "2018-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_share_in_a_state_without_sweets(spark, tmp_path):
    spark.createDataFrame([("TX", "Red", 0), ("TX", "Blue", 0), ("CA", "Red", 3), ("CA", "Blue", 1)], "State string, Color string, Count long").write.parquet(
        f"{tmp_path}/candy_counts.parquet")
    got = {(r.State, r.Color): r.share for r in candy.candy_color_share(spark, str(tmp_path)).collect()}
    assert got == {("TX", "Red"): None, ("TX", "Blue"): None, ("CA", "Red"): 0.75, ("CA", "Blue"): 0.25}


def test_pagerank_raises_when_steps_run_out(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("b", "c", 1), ("c", "a", 1)], "src string, dst string, w long")
    with pytest.raises(RuntimeError, match="max_iter"):
        pagerank(edges, rel_tol=1e-12, max_iter=5)
    assert pagerank(edges).agg(F.sum("rank")).first()[0] == pytest.approx(1)


def test_both_forms_of_bands_follow_one_table(spark):
    bands = (("high", 10, None), ("low", 0, 9))
    rows = spark.createDataFrame([(-1,), (0,), (9,), (10,), (None,)], "v int")
    got = rows.select(band(F.col("v"), bands, "none"), F.expr(band_sql("v", bands, "none"))).collect()
    assert [tuple(r) for r in got] == [("none", "none"), ("low", "low"), ("low", "low"), ("high", "high"), ("none", "none")]
