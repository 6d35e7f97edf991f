import datetime
import decimal
import math

import duckdb

RAW_TABLES = ("weather_lines", "fire_calls", "departure_delays", "airport_codes", "candy_counts", "bike_trips")


def norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def canonical(rows, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return canonical(tuple(r) for r in df.collect())


def shuffled_rows(frame):
    """Rows written by the shuffles of a frame that has been collected."""
    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind in ("ShuffleQueryStageExec", "ResultQueryStageExec"):
            return below(node.plan())
        metrics, children = node.metrics(), node.children()
        own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") else 0
        return own + sum(below(children.apply(i)) for i in range(children.size()))

    return below(frame._jdf.queryExecution().executedPlan())
