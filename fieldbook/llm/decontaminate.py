"""Benchmark decontamination: find benchmark passages in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A window is ``width`` consecutive words of a benchmark item; a shorter
item is one window.  A document word inside any occurrence of a window is hit.

The scan probes a document only at every ``step``-th word: a window of L words
always covers a probe position followed by L - step + 1 of its own words, so the
shorter grams that start at probe positions are looked up in a broadcast hash
set of benchmark grams.  Every lookup that matches is then verified on the
window's full word sequence.  The benchmark is broadcast while its windows stay
under ``broadcast_windows``; a larger one is joined by shuffle.  All steps are
built-in DataFrame functions.

Defined cases: NULL or word-free documents have no words and no hits; NULL or
word-free items have no windows; repeated items count by their id once; rows of
``documents`` that repeat a doc_id share the hits found under that id; extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import UPPER, table
from fieldbook.operators.materialize import materialize

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same classes before A-Z is lower-cased.
RAW_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    lowered = F.translate(text, UPPER, UPPER.lower())
    return F.filter(F.split(lowered, NOT_WORD), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """One row per distinct window: its words, its length and the ids of the items holding it."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    spans = items.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return spans.groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))


def _step(length: int) -> int:
    return (length + 1) // 2


def find_hits(documents: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """Every verified occurrence: doc_id, start (0-based word), length and the items holding the window."""
    windows = benchmark_windows(benchmark, width)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most ``width`` rows
    if not sizes:
        return documents.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                                F.array(F.lit(0).cast("bigint")).alias("items")).where(F.lit(False))
    # Each window offers the grams that a probe can meet: one for each offset below the step.
    grams = None
    for length in sizes:
        step = _step(length)
        size = length - step + 1
        offsets = F.explode(F.sequence(F.lit(0), F.lit(step - 1))).alias("shift")
        some = windows.where(F.col("length") == length).select("window", "length", "items", offsets).withColumn(
            "gram", F.concat_ws(" ", F.slice("window", F.col("shift") + 1, size)))
        grams = some if grams is None else grams.unionByName(some)
    grams = grams.groupBy("length", "gram").agg(F.collect_list(F.struct("shift", "window", "items")).alias("found"))

    def probes(length: int) -> Column:
        step, size = _step(length), length - _step(length) + 1
        return F.when(F.size("w") >= length, F.transform(
            F.sequence(F.lit(0), F.size("w") - size, F.lit(step)),
            lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), F.concat_ws(" ", F.slice("w", i + 1, size)).alias("gram")),
        )).otherwise(F.array().cast("array<struct<at:int,length:int,gram:string>>"))

    scanned = documents.select("doc_id", words(F.col("text")).alias("w"))
    probed = scanned.select("doc_id", "w", F.explode(F.concat(*[probes(n) for n in sizes])).alias("p")).select(
        "doc_id", "w", "p.at", "p.length", "p.gram")
    small = sum(sizes.values()) <= broadcast_windows
    met = probed.join(F.broadcast(grams) if small else grams, ["length", "gram"])
    spans = met.select("doc_id", "w", "at", "length", F.explode("found").alias("f")).withColumn("start", F.col("at") - F.col("f.shift"))
    verified = (F.col("start") >= 0) & (F.slice("w", F.greatest("start", F.lit(0)) + 1, F.col("length")) == F.col("f.window"))
    return spans.where(verified).select("doc_id", "start", "length", F.col("f.items").alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_windows: int = 2_000_000) -> DataFrame:
    """Per document: doc_id, n_words, n_hit and the sorted list ``item_ids`` (as text) of items found in it."""
    hits = materialize(find_hits(documents, benchmark, width, broadcast_windows), "benchmark-hits")  # read twice below
    covered = hits.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    counted = covered.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.col("item").cast("string"))).alias("item_ids"))
    found = counted.join(named, "doc_id", "left")
    sizes = documents.select("doc_id", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), RAW_NOT_WORD), lambda w: w != "")).cast("bigint").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    return documents.join(find_hits(documents, benchmark, width).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
