"""Emergency call dispatches: one row per unit sent to a call.

Raw input: ``fire_calls``, with dates as ``MM/dd/yyyy`` text, the unit's
available time as a 12-hour clock and priorities that are digits or letter
codes.  :func:`typed_calls` parses them leniently (bad text gives NULL).  Year
parameters become half-open date ranges so they can be pushed to a columnar
scan of the typed table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.parse import epoch_seconds_utc, floor_hundredths, format_date, iso_text, to_date, to_int, to_wall_clock, year_range
from fieldbook.operators.dedup import count_copies
from fieldbook.operators.materialize import materialize
from fieldbook.operators.ranking import dense_rank_desc, number_distinct, top_with_ties
from fieldbook.operators.sketches import approx_distinct, approx_quantiles
from fieldbook.operators.stats import grouped_exact_median, null_safe_condition, pearson
from fieldbook.session import work_dir
from fieldbook.sources import files, sinks
from fieldbook.sources.tables import read_table

if TYPE_CHECKING:
    from pyspark.ml import PipelineModel

# Text patterns of the call export.
DATE_PATTERN = "MM/dd/yyyy"
TIMESTAMP_PATTERN = "MM/dd/yyyy hh:mm:ss a"

# City spellings that count as the city proper (exact text).
CITY_PROPER = ("SF", "SFO", "SAN FRANCISCO", "San Francisco")

DEFAULT_YEAR = 2018

CALL_COLUMNS = [
    "CallNumber", "UnitID", "IncidentNumber", "CallType", "CallDate", "WatchDate", "CallFinalDisposition",
    "AvailableDtTm", "Address", "City", "Zipcode", "Battalion", "StationArea", "Box", "OriginalPriority",
    "Priority", "FinalPriority", "ALSUnit", "CallTypeGroup", "NumAlarms", "UnitType",
    "UnitSequenceInCallDispatch", "FirePreventionDistrict", "SupervisorDistrict", "Neighborhood", "Location",
    "RowID", "Delay",
]


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fire_calls")


def parse_calls(raw: DataFrame) -> DataFrame:
    """Typed call rows: dates, the available time as wall-clock ``timestamp_ntz`` and an int priority."""
    parsed = {
        "CallNumber": F.col("CallNumber").cast("bigint"),
        "IncidentNumber": F.col("IncidentNumber").cast("bigint"),
        "CallDate": to_date("CallDate", DATE_PATTERN),
        "WatchDate": to_date("WatchDate", DATE_PATTERN),
        "AvailableDtTm": to_wall_clock("AvailableDtTm", TIMESTAMP_PATTERN),
        "OriginalPriority": to_int("OriginalPriority"),
    }
    return raw.select(*[parsed.get(c, F.col(c)).alias(c) for c in CALL_COLUMNS])


# Declared schema of the typed call table, used to read the CSV export directly.
CALL_SCHEMA_DDL = (
    "CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, CallDate DATE, WatchDate DATE, "
    "CallFinalDisposition STRING, AvailableDtTm TIMESTAMP_NTZ, Address STRING, City STRING, Zipcode INT, "
    "Battalion STRING, StationArea INT, Box INT, OriginalPriority INT, Priority INT, FinalPriority INT, "
    "ALSUnit BOOLEAN, CallTypeGroup STRING, NumAlarms INT, UnitType STRING, UnitSequenceInCallDispatch INT, "
    "FirePreventionDistrict INT, SupervisorDistrict INT, Neighborhood STRING, Location STRING, RowID STRING, "
    "Delay DOUBLE"
)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the call export (CSV with a header) under the declared schema and its patterns.

    Values that do not parse (a letter priority code, an impossible date)
    become NULL and the row is kept.
    """
    return files.csv_typed(spark, path, CALL_SCHEMA_DDL, date_format=DATE_PATTERN,
                           timestamp_format=TIMESTAMP_PATTERN)


def ingest_csv_export(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read the CSV call export under the declared schema and save it as Parquet."""
    sinks.parquet_sink(read_csv_export(spark, path), out)
    return spark.read.parquet(out)


def typed_calls(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Typed calls: parsed from the raw export, or read from a saved typed table (``typed_dir``).

    On the saved table the year filters are date ranges on a stored date
    column, so they reach the Parquet scan and skip row groups.
    """
    if typed_dir:
        return spark.read.parquet(typed_dir)
    return parse_calls(raw_calls(spark, tables_dir))


def in_year(spark: SparkSession, tables_dir: str, year: int, typed_dir: str | None = None) -> DataFrame:
    return typed_calls(spark, tables_dir, typed_dir).where(year_range("CallDate", year))


# ---------------------------------------------------------------- ingest

def calls_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse the call export, save it as Parquet and return the saved table."""
    path = out or work_dir(spark, "calls_typed")
    sinks.parquet_sink(typed_calls(spark, tables_dir), path)
    return spark.read.parquet(path)


def calls_distinct_rows(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """One row per distinct typed row (all 28 columns) with the number of copies received."""
    return count_copies(typed_calls(spark, tables_dir, typed_dir), CALL_COLUMNS, "copies")


def calls_available_epoch(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """The unit's available time as epoch seconds (wall clock read as UTC) and as ISO text."""
    calls = typed_calls(spark, tables_dir, typed_dir)
    return calls.select(
        "RowID",
        epoch_seconds_utc(F.col("AvailableDtTm")).alias("available_epoch"),
        iso_text(F.col("AvailableDtTm")).alias("available_text"),
    )


# ---------------------------------------------------------------- the six questions

def calls_types(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, typed_dir: str | None = None) -> DataFrame:
    """Distinct call types of one year."""
    return in_year(spark, tables_dir, year, typed_dir).select("CallType").distinct()


def calls_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, typed_dir: str | None = None) -> DataFrame:
    """Dispatch rows per month of one year, busiest first."""
    rows = in_year(spark, tables_dir, year, typed_dir)
    counts = rows.groupBy(F.month("CallDate").cast("int").alias("CallDateMonth")).agg(
        F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("CallDateMonth").asc())


def calls_top_neighborhood(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                           cities: tuple[str, ...] = CITY_PROPER, typed_dir: str | None = None) -> DataFrame:
    """Neighbourhood(s) with the most dispatch rows of a year in the city proper, ties kept."""
    rows = in_year(spark, tables_dir, year, typed_dir).where(F.col("City").isin(*cities))
    counts = rows.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("count"))
    return top_with_ties(counts, "count")


def calls_delay_by_neighborhood(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, typed_dir: str | None = None) -> DataFrame:
    """Total response delay per neighbourhood of one year, largest first."""
    rows = in_year(spark, tables_dir, year, typed_dir)
    sums = rows.groupBy("Neighborhood").agg(F.sum("Delay").alias("sumDelay"))
    return sums.orderBy(F.col("sumDelay").desc_nulls_last(), F.col("Neighborhood").asc_nulls_first())


def calls_top_week(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, typed_dir: str | None = None) -> DataFrame:
    """ISO week(s) of one calendar year with the most dispatch rows, with the count."""
    rows = in_year(spark, tables_dir, year, typed_dir)
    counts = rows.groupBy(F.weekofyear("CallDate").cast("int").alias("CallDateWeekOfYear")).agg(
        F.count(F.lit(1)).alias("count"))
    return top_with_ties(counts, "count")


def calls_correlation(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Pearson r of neighbourhood ordinal and of zip code against call volume, in one row.

    Both inputs are small grouped tables; they are stacked with a tag and
    reduced by one aggregate, so no join of one-row frames is needed.
    """
    calls = typed_calls(spark, tables_dir, typed_dir)
    by_hood = calls.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("n"))
    hood = number_distinct(by_hood, "Neighborhood", "ordinal").select(
        F.lit("hood").alias("kind"), F.col("ordinal").cast("double").alias("x"), F.col("n").cast("double").alias("y"))
    zips = calls.groupBy("Zipcode").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("zip").alias("kind"), F.coalesce(F.col("Zipcode"), F.lit(0)).cast("double").alias("x"),
        F.col("n").cast("double").alias("y"))
    both = hood.unionByName(zips)

    def r(kind: str):
        return pearson(F.when(F.col("kind") == kind, F.col("x")), F.when(F.col("kind") == kind, F.col("y")))

    return both.agg(r("hood").alias("corr_neighborhood"), r("zip").alias("corr_zipcode"))


SIX_ANSWERS = {
    "calls_types": calls_types,
    "calls_by_month": calls_by_month,
    "calls_top_neighborhood": calls_top_neighborhood,
    "calls_delay_by_neighborhood": calls_delay_by_neighborhood,
    "calls_top_week": calls_top_week,
    "calls_correlation": calls_correlation,
}


def calls_save_answers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Answer the six call questions, save each as a Parquet table and count each read back.

    The export is parsed once, into ``<out>/typed``, from which all six are answered.
    """
    base = out or work_dir(spark, "calls_answers")
    calls_ingest(spark, tables_dir, f"{base}/typed")
    parts = []
    for name, job in SIX_ANSWERS.items():
        sinks.parquet_sink(job(spark, tables_dir, typed_dir=f"{base}/typed"), f"{base}/{name}")
        back = spark.read.parquet(f"{base}/{name}")
        parts.append(back.agg(F.lit(name).alias("answer"), F.count(F.lit(1)).alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- archive

def save_monthly_archive(spark: SparkSession, tables_dir: str, out: str, year_pattern: str = "yyyy",
                         month_pattern: str = "M") -> DataFrame:
    """Write the typed calls with one folder for each month, named by the formatted call date, and read them back.

    The archive at ``out`` is replaced as a whole.  Calls without a date have a folder of their own.
    The folder names come back as text, as formatted.
    """
    calls = typed_calls(spark, tables_dir)
    dated = calls.withColumns({"CallDateYear": format_date("CallDate", year_pattern), "CallDateMonth": format_date("CallDate", month_pattern)})
    sinks.partitioned_parquet_sink(dated, out, ["CallDateYear", "CallDateMonth"])
    return spark.read.schema(dated.schema).parquet(out)


def calls_monthly_archive(spark: SparkSession, tables_dir: str, year_pattern: str = "yyyy", month_pattern: str = "M",
                          out: str | None = None) -> DataFrame:
    """Archive the calls by month; confirm each folder with the rows and dates read back from it."""
    archive = save_monthly_archive(spark, tables_dir, out or work_dir(spark, "calls_archive"), year_pattern, month_pattern)
    return archive.groupBy("CallDateYear", "CallDateMonth").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("CallDate").alias("first_date"), F.max("CallDate").alias("last_date"))


# ---------------------------------------------------------------- more call reports

def calls_response_sla(spark: SparkSession, tables_dir: str, target: float = 5, typed_dir: str | None = None) -> DataFrame:
    """Share of each battalion's dispatches of a year that arrived within ``target`` minutes.

    A dispatch whose row came again counts once.  Where its delay was corrected the largest counts,
    since the export doesn't say which row is the latest.
    """
    rows = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull() & F.col("Delay").isNotNull())
    settled = rows.groupBy("Battalion", F.year("CallDate").alias("CallYear"), "RowID").agg(F.max("Delay").alias("Delay"))
    counted = settled.groupBy("Battalion", "CallYear").agg(
        F.count(F.lit(1)).alias("dispatches"), F.count_if(F.col("Delay") <= target).alias("within_target"))
    return counted.withColumn("share", F.col("within_target") / F.col("dispatches"))


def calls_annual_report(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Yearly incidents, calls, dispatches and median delay by station area, by battalion and in total.

    Repeated rows are folded before each row is counted on its three levels.  On every level a dispatch
    counts once, with its largest delay.
    """
    rows = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull()).withColumn("CallYear", F.year("CallDate"))
    none = [F.lit(None).cast("string").alias("Battalion"), F.lit(None).cast("int").alias("StationArea")]
    levels = F.array(F.struct(F.lit("station").alias("level"), "Battalion", "StationArea"),
                     F.struct(F.lit("battalion").alias("level"), "Battalion", none[1]), F.struct(F.lit("total").alias("level"), *none))
    keys = ["CallYear", "level", "Battalion", "StationArea"]
    largest = F.max("Delay").alias("Delay")

    def once_a_group(number: str) -> DataFrame:
        """One row for each group and value of ``number``; all rows of a value are in one partition before they are put on the levels."""
        folded = rows.groupBy("CallYear", "Battalion", "StationArea", number).agg(largest).repartition(number)
        return folded.select("CallYear", F.inline(levels), number, "Delay").groupBy(*keys, number).agg(largest)

    dispatches = materialize(once_a_group("RowID"), "annual_dispatches")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [x.drop("Delay") for x in (dispatches, once_a_group("IncidentNumber"), once_a_group("CallNumber"))])
    counts = every.groupBy(*keys).agg(F.count("IncidentNumber").alias("incidents"), F.count("CallNumber").alias("calls"),
                                      F.count("RowID").alias("dispatches"))
    medians = grouped_exact_median(dispatches, keys, "Delay", "median_delay")
    joined = counts.join(medians, null_safe_condition(counts, medians, keys), "left")
    return joined.select(*[counts[k] for k in keys], "incidents", "calls", "dispatches", "median_delay")


def calls_surge_days(spark: SparkSession, tables_dir: str, window: int = 28, typed_dir: str | None = None) -> DataFrame:
    """Days on which a battalion had more incidents than on any of the ``window`` days before.

    Days are judged once the battalion has been on record for a whole window.
    """
    rows = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull())
    days = rows.groupBy("Battalion", "CallDate").agg(F.count_distinct("IncidentNumber").alias("incidents"))
    # One row for each battalion and day: the ordered step is small, however many calls there are.
    own = Window.partitionBy("Battalion")
    before = own.orderBy(F.unix_date("CallDate")).rangeBetween(-window, -1)
    judged = days.select("*", F.coalesce(F.max("incidents").over(before), F.lit(0)).alias("previous_peak"),
                         (F.coalesce(F.sum("incidents").over(before), F.lit(0)) / window).alias("previous_mean"),
                         F.min("CallDate").over(own).alias("first"))
    return judged.where((F.col("incidents") > F.col("previous_peak")) & (F.datediff("CallDate", "first") >= window)).drop("first")


# Location text such as ``(37.770000, -122.445572)``.
LOCATION = r"^\s*\(\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\)\s*$"


def calls_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and calls in each cell of a grid of hundredths of a degree.

    Each is counted once a cell, however many units were sent.  Rows without a readable location are left out.
    """
    placed = raw_calls(spark, tables_dir).select(
        floor_hundredths(F.regexp_extract("Location", LOCATION, 1)).alias("lat_cell"),
        floor_hundredths(F.regexp_extract("Location", LOCATION, 2)).alias("lon_cell"), "IncidentNumber", "CallNumber")
    return placed.where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()).groupBy("lat_cell", "lon_cell").agg(
        F.count_distinct("IncidentNumber").alias("incidents"), F.count_distinct("CallNumber").alias("calls"))


def calls_neighborhood_ordinal(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Each neighbourhood's ordinal (ascending, NULL first) and its call count."""
    counts = typed_calls(spark, tables_dir, typed_dir).groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("calls"))
    return number_distinct(counts, "Neighborhood", "ordinal").select("Neighborhood", "ordinal", "calls")


def calls_delay_stats_by_type(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Per call type: rows, delays, mean, exact median and population deviation of delay.

    Delays are continuous, so the median uses the distributed exact median,
    which never holds one call type's values in a single task.
    """
    calls = typed_calls(spark, tables_dir, typed_dir).select("CallType", "Delay")
    stats = calls.groupBy("CallType").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Delay").alias("delays"),
        F.avg("Delay").alias("mean_delay"),
        F.stddev_pop("Delay").alias("stddev_delay"),
    )
    medians = grouped_exact_median(calls, ["CallType"], "Delay", "median_delay")
    joined = stats.join(medians, stats["CallType"].eqNullSafe(medians["CallType"]), "left")
    return joined.select(stats["CallType"], "rows", "delays", "mean_delay", "median_delay", "stddev_delay")


def calls_priority_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calls per (original priority text, final priority) pair."""
    pairs = raw_calls(spark, tables_dir).select("OriginalPriority", "FinalPriority", "CallNumber").distinct()
    return pairs.groupBy("OriginalPriority", "FinalPriority").agg(F.count(F.lit(1)).alias("calls"))


def calls_unit_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit type: distinct dispatches (RowID), distinct calls and distinct first dispatches."""
    raw = raw_calls(spark, tables_dir)
    return raw.groupBy("UnitType").agg(
        F.count_distinct("RowID").alias("dispatches"),
        F.count_distinct("CallNumber").alias("calls"),
        F.count_distinct(F.when(F.col("UnitSequenceInCallDispatch") == 1, F.col("RowID"))).alias("first_dispatches"),
    )


def calls_zip_counts_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch rows per zip code with a dense rank from the busiest."""
    counts = raw_calls(spark, tables_dir).groupBy("Zipcode").agg(F.count(F.lit(1)).alias("count"))
    return dense_rank_desc(counts, "count", "rank").select("Zipcode", "count", "rank")


def calls_multi_alarm_incidents(spark: SparkSession, tables_dir: str, min_alarms: int = 2, typed_dir: str | None = None) -> DataFrame:
    """Incidents whose largest alarm level reached ``min_alarms``, with calls, units and first date."""
    calls = typed_calls(spark, tables_dir, typed_dir)
    return (calls.groupBy("IncidentNumber").agg(
        F.max("NumAlarms").alias("max_alarms"),
        F.count_distinct("CallNumber").alias("calls"),
        F.count_distinct("UnitID").alias("units"),
        F.min("CallDate").alias("first_call_date"),
    ).where(F.col("max_alarms") >= min_alarms))


def calls_year_type_counts(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Distinct calls and dispatch rows per year and call type."""
    calls = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull())
    per_call = calls.groupBy(F.year("CallDate").alias("CallYear"), "CallType", "CallNumber").agg(
        F.count(F.lit(1)).alias("_rows"))
    return per_call.groupBy("CallYear", "CallType").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("_rows").alias("dispatch_rows"))


def calls_approx_distinct_incidents(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Estimated distinct incidents per year from a mergeable HyperLogLog sketch."""
    calls = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull())
    return calls.groupBy(F.year("CallDate").alias("CallYear")).agg(
        approx_distinct(F.col("IncidentNumber")).alias("approx_incidents"))


def calls_approx_delay_percentiles(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th delay percentiles per call type (rank error 1/10,000)."""
    calls = typed_calls(spark, tables_dir, typed_dir).where(F.col("Delay").isNotNull())
    q = calls.groupBy("CallType").agg(
        F.count(F.lit(1)).alias("delays"),
        approx_quantiles(F.col("Delay"), [0.5, 0.9, 0.99]).alias("_q"),
    )
    return q.select("CallType", "delays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- delay model

FEATURE_TEXT = ("CallType", "UnitType", "Neighborhood")


def calls_delay_features(calls: DataFrame) -> DataFrame:
    """Model inputs: call type, unit type, neighbourhood, priority and hour of day."""
    return calls.select(
        "RowID", "Delay",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in FEATURE_TEXT],
        F.coalesce(F.col("Priority"), F.lit(0)).cast("double").alias("priority"),
        F.coalesce(F.hour("AvailableDtTm"), F.lit(-1)).cast("double").alias("hour"),
    )


@dataclass(frozen=True)
class DelayModel:
    """A fitted pipeline for log(1 + delay), and the factor that turns its results into mean delays."""

    pipeline: PipelineModel
    factor: float


def fit_delay_model(train: DataFrame, max_iter: int = 50, reg: float = 0.1) -> DelayModel:
    """Fit a regularised linear regression of log(1 + delay) on one-hot call features and the hour.

    Delays have a long tail, so the model works on the log scale, where a few
    extreme waits do not dominate the fit.  The hour enters as a categorical
    feature so the model can learn a non-linear daily profile.  Turned back into
    minutes, a mean on the log scale is less than the mean delay; the factor by
    which it falls short on the training rows makes up for that.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    texts = [*FEATURE_TEXT, "hour_text"]
    numbered, coded = [f"{c}_ix" for c in texts], [f"{c}_oh" for c in texts]
    indexer = StringIndexer(inputCols=texts, outputCols=numbered, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=numbered, outputCols=coded, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*coded, "priority"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_delay", predictionCol="predicted_log_delay",
                             maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    rows = _model_input(train)
    fitted = Pipeline(stages=[indexer, encoder, assembler, model]).fit(rows)
    factor = fitted.transform(rows).agg(F.avg(1 + F.col("Delay")) / F.avg(F.exp("predicted_log_delay"))).first()[0]
    return DelayModel(fitted, factor)


def _model_input(features: DataFrame) -> DataFrame:
    return (features.withColumn("hour_text", F.col("hour").cast("string"))
            .withColumn("log_delay", F.log1p("Delay")))


def score_delays(model: DelayModel, features: DataFrame) -> DataFrame:
    """Predictions for every row of ``features``: log scale and minutes."""
    scored = model.pipeline.transform(_model_input(features))
    return scored.withColumn("predicted_delay", F.greatest(model.factor * F.exp("predicted_log_delay") - 1, F.lit(0.0)))


def calls_delay_regression(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                           seed: int = 7) -> DataFrame:
    """Train a delay model on calls with a known delay and score every call.

    Rows with a delay are split by a hash of ``RowID`` into training and
    held-out parts (the ``held_out`` column marks the latter), so the split is
    stable across runs and repeated rows fall on the same side.
    """
    features = calls_delay_features(typed_calls(spark, tables_dir))
    bucket = F.abs(F.xxhash64(F.col("RowID"), F.lit(seed))) % 1000
    # Stored, since fitting reads the features several times.
    features = materialize(features.withColumn("held_out", bucket < int(test_fraction * 1000)), "delay_features")
    train = features.where(F.col("Delay").isNotNull() & ~F.col("held_out"))
    model = fit_delay_model(train)
    scored = score_delays(model, features)
    return scored.select("RowID", *FEATURE_TEXT, "priority", "hour", "Delay", "predicted_delay",
                         "predicted_log_delay", "held_out")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TYPED_CALLS_SQL = """
SELECT CAST(CallNumber AS BIGINT) AS CallNumber, UnitID, CAST(IncidentNumber AS BIGINT) AS IncidentNumber, CallType,
       CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) AS CallDate,
       CAST(try_strptime(WatchDate, '%m/%d/%Y') AS DATE) AS WatchDate,
       CallFinalDisposition,
       try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS AvailableDtTm,
       Address, City, Zipcode, Battalion, StationArea, Box,
       TRY_CAST(OriginalPriority AS INTEGER) AS OriginalPriority,
       Priority, FinalPriority, ALSUnit, CallTypeGroup, NumAlarms, UnitType, UnitSequenceInCallDispatch,
       FirePreventionDistrict, SupervisorDistrict, Neighborhood, Location, RowID, Delay
FROM fire_calls
"""

CALLS_INGEST_SQL = TYPED_CALLS_SQL

CALLS_MONTHLY_ARCHIVE_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT strftime(CallDate, '%Y') AS CallDateYear, strftime(CallDate, '%-m') AS CallDateMonth, count(*) AS row_count,
       min(CallDate) AS first_date, max(CallDate) AS last_date
FROM c GROUP BY 1, 2
"""

CALLS_ANNUAL_REPORT_SQL = f"""
WITH c AS (SELECT *, CAST(year(CallDate) AS INTEGER) AS CallYear FROM ({TYPED_CALLS_SQL}) WHERE CallDate IS NOT NULL),
l AS (SELECT CallYear, 'station' AS level, Battalion, StationArea, IncidentNumber, CallNumber, RowID, Delay FROM c
      UNION ALL SELECT CallYear, 'battalion', Battalion, NULL, IncidentNumber, CallNumber, RowID, Delay FROM c
      UNION ALL SELECT CallYear, 'total', NULL, NULL, IncidentNumber, CallNumber, RowID, Delay FROM c),
d AS (SELECT CallYear, level, Battalion, StationArea, RowID, max(Delay) AS Delay FROM l GROUP BY ALL),
m AS (SELECT CallYear, level, Battalion, StationArea, count(*) AS dispatches, median(Delay) AS median_delay FROM d GROUP BY ALL),
n AS (SELECT CallYear, level, Battalion, StationArea, count(DISTINCT IncidentNumber) AS incidents, count(DISTINCT CallNumber) AS calls
      FROM l GROUP BY ALL)
SELECT n.*, dispatches, median_delay FROM n JOIN m ON n.CallYear = m.CallYear AND n.level = m.level
  AND n.Battalion IS NOT DISTINCT FROM m.Battalion AND n.StationArea IS NOT DISTINCT FROM m.StationArea
"""

CALLS_SURGE_DAYS_SQL = f"""
WITH d AS (SELECT Battalion, CallDate, count(DISTINCT IncidentNumber) AS incidents
           FROM ({TYPED_CALLS_SQL}) WHERE CallDate IS NOT NULL GROUP BY ALL),
p AS (SELECT a.Battalion, a.CallDate, a.incidents, coalesce(max(b.incidents), 0) AS previous_peak, coalesce(sum(b.incidents), 0) / 28 AS previous_mean
      FROM d a LEFT JOIN d b ON a.Battalion IS NOT DISTINCT FROM b.Battalion AND b.CallDate BETWEEN a.CallDate - 28 AND a.CallDate - 1
      GROUP BY ALL)
SELECT p.* FROM p JOIN (SELECT Battalion, min(CallDate) AS first FROM d GROUP BY 1) f ON p.Battalion IS NOT DISTINCT FROM f.Battalion
WHERE incidents > previous_peak AND CallDate - first >= 28
"""

CALLS_RESPONSE_SLA_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL}),
d AS (SELECT Battalion, year(CallDate) AS CallYear, RowID, max(Delay) AS Delay
      FROM c WHERE CallDate IS NOT NULL AND Delay IS NOT NULL GROUP BY ALL)
SELECT Battalion, CAST(CallYear AS INTEGER) AS CallYear, count(*) AS dispatches, count(*) FILTER (Delay <= 5) AS within_target,
       count(*) FILTER (Delay <= 5) / count(*) AS share
FROM d GROUP BY ALL
"""

CALLS_HOTSPOTS_SQL = r"""
WITH p AS (SELECT regexp_extract(Location, '^\s*\(\s*([+-]?\d+(?:\.\d+)?)\s*,\s*([+-]?\d+(?:\.\d+)?)\s*\)\s*$', ['lat', 'lon']) AS place,
                  IncidentNumber, CallNumber FROM fire_calls)
SELECT CAST(floor(CAST(place.lat AS DECIMAL(38, 20)) * 100) AS INTEGER) AS lat_cell,
       CAST(floor(CAST(place.lon AS DECIMAL(38, 20)) * 100) AS INTEGER) AS lon_cell,
       count(DISTINCT IncidentNumber) AS incidents, count(DISTINCT CallNumber) AS calls
FROM p WHERE place.lat <> '' GROUP BY 1, 2
"""

CALLS_TYPES_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT DISTINCT CallType FROM c WHERE year(CallDate) = 2018
"""

CALLS_BY_MONTH_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT CAST(month(CallDate) AS INTEGER) AS CallDateMonth, count(*) AS count
FROM c WHERE year(CallDate) = 2018 GROUP BY 1 ORDER BY count DESC, CallDateMonth
"""

CALLS_TOP_NEIGHBORHOOD_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL}),
g AS (SELECT Neighborhood, count(*) AS count FROM c
      WHERE year(CallDate) = 2018 AND City IN ('SF', 'SFO', 'SAN FRANCISCO', 'San Francisco') GROUP BY 1)
SELECT * FROM g WHERE count = (SELECT max(count) FROM g)
"""

CALLS_DELAY_BY_NEIGHBORHOOD_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT Neighborhood, sum(Delay) AS sumDelay FROM c WHERE year(CallDate) = 2018 GROUP BY 1
ORDER BY sumDelay DESC NULLS LAST, Neighborhood ASC NULLS FIRST
"""

CALLS_TOP_WEEK_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL}),
g AS (SELECT CAST(weekofyear(CallDate) AS INTEGER) AS CallDateWeekOfYear, count(*) AS count
      FROM c WHERE year(CallDate) = 2018 GROUP BY 1)
SELECT * FROM g WHERE count = (SELECT max(count) FROM g)
"""

CALLS_CORRELATION_SQL = """
WITH h AS (SELECT Neighborhood, count(*) AS n FROM fire_calls GROUP BY 1),
ho AS (SELECT dense_rank() OVER (ORDER BY Neighborhood ASC NULLS FIRST) AS x, n AS y FROM h),
z AS (SELECT coalesce(Zipcode, 0) AS x, count(*) AS y FROM fire_calls GROUP BY Zipcode)
SELECT
  (SELECT CASE WHEN count(*) < 2 OR stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
          ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END FROM ho) AS corr_neighborhood,
  (SELECT CASE WHEN count(*) < 2 OR stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
          ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END FROM z) AS corr_zipcode
"""

CALLS_NEIGHBORHOOD_ORDINAL_SQL = """
WITH h AS (SELECT Neighborhood, count(*) AS calls FROM fire_calls GROUP BY 1)
SELECT Neighborhood, CAST(dense_rank() OVER (ORDER BY Neighborhood ASC NULLS FIRST) AS INTEGER) AS ordinal, calls
FROM h
"""

CALLS_DELAY_STATS_BY_TYPE_SQL = """
SELECT CallType, count(*) AS rows, count(Delay) AS delays, avg(Delay) AS mean_delay,
       median(Delay) AS median_delay, stddev_pop(Delay) AS stddev_delay
FROM fire_calls GROUP BY 1
"""

CALLS_PRIORITY_CHANGES_SQL = """
SELECT OriginalPriority, FinalPriority, count(DISTINCT CallNumber) AS calls FROM fire_calls GROUP BY 1, 2
"""

CALLS_UNIT_WORKLOAD_SQL = """
SELECT UnitType, count(DISTINCT RowID) AS dispatches, count(DISTINCT CallNumber) AS calls,
       count(DISTINCT RowID) FILTER (WHERE UnitSequenceInCallDispatch = 1) AS first_dispatches
FROM fire_calls GROUP BY 1
"""

CALLS_DISTINCT_ROWS_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT *, count(*) AS copies FROM c GROUP BY ALL
"""

CALLS_ZIP_COUNTS_RANKED_SQL = """
WITH z AS (SELECT Zipcode, count(*) AS count FROM fire_calls GROUP BY 1)
SELECT Zipcode, count, CAST(dense_rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM z
"""

CALLS_MULTI_ALARM_INCIDENTS_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT IncidentNumber, max(NumAlarms) AS max_alarms, count(DISTINCT CallNumber) AS calls,
       count(DISTINCT UnitID) AS units, min(CallDate) AS first_call_date
FROM c GROUP BY 1 HAVING max(NumAlarms) >= 2
"""

CALLS_YEAR_TYPE_COUNTS_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT CAST(year(CallDate) AS INTEGER) AS CallYear, CallType, count(DISTINCT CallNumber) AS calls,
       count(*) AS dispatch_rows
FROM c WHERE CallDate IS NOT NULL GROUP BY 1, 2
"""

CALLS_AVAILABLE_EPOCH_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT RowID, CAST(epoch(AvailableDtTm) AS BIGINT) AS available_epoch,
       strftime(AvailableDtTm, '%Y-%m-%d %H:%M:%S') AS available_text
FROM c
"""

CALLS_SAVE_ANSWERS_SQL = f"""
SELECT 'calls_types' AS answer, count(*) AS rows FROM ({CALLS_TYPES_SQL}) a
UNION ALL SELECT 'calls_by_month', count(*) FROM ({CALLS_BY_MONTH_SQL}) b
UNION ALL SELECT 'calls_top_neighborhood', count(*) FROM ({CALLS_TOP_NEIGHBORHOOD_SQL}) c
UNION ALL SELECT 'calls_delay_by_neighborhood', count(*) FROM ({CALLS_DELAY_BY_NEIGHBORHOOD_SQL}) d
UNION ALL SELECT 'calls_top_week', count(*) FROM ({CALLS_TOP_WEEK_SQL}) e
UNION ALL SELECT 'calls_correlation', count(*) FROM ({CALLS_CORRELATION_SQL}) f
"""


def calls_watch_date_check(spark: SparkSession, tables_dir: str, typed_dir: str | None = None) -> DataFrame:
    """Rows whose watch date is neither the call date nor the day before it.

    The watch date should equal the call date, or the previous day for calls
    before the 08:00 shift change; other values point to a broken export.
    """
    typed = typed_calls(spark, tables_dir, typed_dir).where(F.col("CallDate").isNotNull() & F.col("WatchDate").isNotNull())
    lag = F.datediff("CallDate", "WatchDate")
    return typed.where(~lag.isin(0, 1)).select("RowID", "CallDate", "WatchDate", lag.alias("days_apart"))


CALLS_WATCH_DATE_CHECK_SQL = f"""
WITH c AS ({TYPED_CALLS_SQL})
SELECT RowID, CallDate, WatchDate, CAST(CallDate - WatchDate AS INTEGER) AS days_apart
FROM c WHERE CallDate IS NOT NULL AND WatchDate IS NOT NULL AND (CallDate - WatchDate) NOT IN (0, 1)
"""
