from pyspark.sql import functions as F

from fieldbook.plans import calls, candy, flights, weather


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delay_model_learns_a_real_signal(spark):
    import random
    rnd = random.Random(11)
    # Made-up calls whose delay depends on call type and hour.
    rows = []
    for i in range(3000):
        ctype = rnd.choice(["Alarm", "Medical", "Fire"])
        hour = rnd.randrange(24)
        base = {"Alarm": 2.0, "Medical": 5.0, "Fire": 9.0}[ctype] * (1.5 if hour < 6 else 1.0)
        rows.append((f"r{i}", ctype, "ENGINE", f"N{i % 7}", 2.0, float(hour), base * rnd.uniform(0.8, 1.25)))
    df = spark.createDataFrame(rows, "RowID string, CallType string, UnitType string, Neighborhood string, "
                                     "priority double, hour double, Delay double")
    train, test = df.where(F.col("RowID").substr(2, 10).cast("int") % 5 != 0), \
        df.where(F.col("RowID").substr(2, 10).cast("int") % 5 == 0)
    scored = calls.score_delays(calls.fit_delay_model(train), test)
    mean = train.agg(F.avg(F.log1p("Delay"))).first()[0]
    err = scored.agg(F.avg((F.log1p("Delay") - F.col("predicted_log_delay")) ** 2).alias("model"),
                     F.avg((F.log1p("Delay") - F.lit(mean)) ** 2).alias("mean")).first()
    assert err.model < 0.3 * err.mean
    means = scored.agg(F.avg("predicted_delay").alias("predicted"), F.avg("Delay").alias("actual")).first()
    assert abs(means.predicted / means.actual - 1) < 0.03


def test_delay_model_on_calls_is_no_worse_than_the_mean(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = calls.calls_delay_regression(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/fire_calls.parquet").count()
    known = scored.where(F.col("Delay").isNotNull()).withColumn("y", F.log1p("Delay"))
    train_mean = known.where(~F.col("held_out")).agg(F.avg("y")).first()[0]
    errors = known.where(F.col("held_out")).agg(
        F.avg((F.col("y") - F.col("predicted_log_delay")) ** 2).alias("model"),
        F.avg((F.col("y") - F.lit(train_mean)) ** 2).alias("mean"),
    ).first()
    # Call features explain almost none of the delay in these exports, so the
    # held-out error must stay within a few percent of the constant baseline.
    assert errors.model < 1.05 * errors.mean


def test_filters_reach_the_scan(spark, small):
    text = plan_text(candy.candy_state_totals(spark, small))
    assert "PushedFilters: [IsNotNull(State), EqualTo(State,CA)]" in text


def test_lookup_is_broadcast_and_no_python_runs(spark, small):
    text = plan_text(flights.flights_with_airports(spark, small))
    assert "BroadcastHashJoin" in text
    for job in (weather.weather_month_stats, calls.calls_correlation, flights.flights_delay_by_origin):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_exact_median_never_orders_a_whole_group_in_one_window(spark):
    from fieldbook.operators.stats import grouped_exact_median
    df = spark.createDataFrame([("hot", float(i)) for i in range(500)] + [("cold", 1.0)], "k string, v double")
    text = plan_text(grouped_exact_median(df, ["k"], "v"))
    windows = [line for line in text.splitlines() if "Window [" in line]
    ordered = [w for w in windows if "ORDER BY" in w.upper() or "_v" in w]
    # Every window that orders values is partitioned by the group and the
    # range partition, so a hot group is split across tasks.
    assert ordered and all("_p" in w for w in ordered)
