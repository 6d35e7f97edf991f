"""Removing lines that repeat across documents, batch by batch.

The keys of all lines seen so far are kept as levelled sorted runs: every batch
writes one new run, and ``fanout`` runs of a level are merged into one run of
the next level, so the number of runs grows with the logarithm of the batches
and each key is rewritten a few times only.  A batch is processed in three
steps, all built-in DataFrame functions:

1. its distinct keys with the smallest doc_id that holds each (combined before
   the shuffle, so a line found everywhere costs one row for each task);
2. a merge anti-join of these keys with the runs leaves the keys that are new;
   they become the batch's run together with their owners;
3. a line stays if the run names its own document as the owner of its key.
   This join is on key and doc_id, so frequent lines spread over all tasks.

Batches must arrive in ascending order of doc_id; the document with the
smallest doc_id then keeps a repeated line.

A line's key is the line without surrounding white space, A-Z in lower case.
Keys shorter than ``shortest`` code points never count as repeated.  Keys are
compared by two independent 64-bit hashes.

Defined cases: NULL and empty texts are one empty line, and NULL stays NULL;
rows that repeat a doc_id count as one document and keep their own lines; a
document that loses every line stays with an empty text; extra columns pass
through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import ascii_lower, table
from fieldbook.operators.materialize import Workspace

SPACE = " \t\n\x0b\x0c\r"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """The levelled sorted runs of line keys of one corpus."""

    def __init__(self, spark: SparkSession, fanout: int = 4, shortest: int = 10):
        self.work = Workspace(spark, "line-runs")
        self.fanout = fanout
        self.shortest = shortest
        self.levels: list[list[str]] = []
        self.written = 0

    def _name(self, kind: str) -> str:
        self.written += 1
        return f"{kind}-{self.written}"

    def _add_run(self, run: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)

    def compact(self) -> None:
        """Merge every full level into one run of the next."""
        for level in range(len(self.levels)):
            runs = self.levels[level]
            if len(runs) >= self.fanout:
                merged = self._name("run")
                self.work.save(self._union(runs).repartition(*KEY).sortWithinPartitions(*KEY), merged)
                self.levels[level] = []
                self._add_run(merged, level + 1)
                self.work.drop(*runs)

    def _union(self, runs: list[str]) -> DataFrame:
        out = self.work.read(runs[0]).select(*KEY)
        for run in runs[1:]:
            out = out.unionByName(self.work.read(run).select(*KEY))
        return out

    def batches(self, documents: DataFrame, batches: int) -> list[DataFrame]:
        """Keys of all lines (doc_id, at, h1, h2) by batch, in ascending order of doc_id; every text is split once."""
        cuts = batch_cuts(documents, batches)
        lines = documents.where("doc_id is not null").select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select(
            "doc_id", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= self.shortest).select(
            "doc_id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
            sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in cuts), F.lit(0)).alias("batch"))
        lines = self.work.save(lines, "lines")
        return [lines.where(F.col("batch") == i).drop("batch") for i in range(len(cuts) + 1)]

    def repeated_lines(self, lines: DataFrame) -> DataFrame:
        """Add the keys of one batch's lines to the runs; return (doc_id, at): the lines that it must lose."""
        owners = lines.groupBy(*KEY).agg(F.min("doc_id").alias("owner"))
        older = [run for level in self.levels for run in level]
        if older:
            owners = owners.join(self._union(older).hint("merge"), KEY, "left_anti")
        run = self._name("run")
        owned = self.work.save(owners.sortWithinPartitions(*KEY), run)
        self._add_run(run, 0)
        kept = owned.select(*KEY, F.col("owner").alias("doc_id"))
        lost = self.work.save(lines.join(kept, [*KEY, "doc_id"], "left_anti").select("doc_id", "at"), self._name("lost"))
        self.compact()
        return lost


def batch_cuts(documents: DataFrame, batches: int) -> list[int]:
    """Values of doc_id that cut the documents into ``batches`` ranges of about equal size."""
    shares = [i / batches for i in range(1, batches)]
    return sorted(set((documents.agg(F.percentile_approx("doc_id", shares)).first()[0] or []) if shares else []))


def remove_repeated_lines(documents: DataFrame, batches: int | None = None, fanout: int = 4, shortest: int = 10) -> DataFrame:
    """Return (doc_id, row, kept, n_lines, n_dropped): ``row`` holds the document's columns, ``kept`` its remaining text.

    Without ``batches`` there are twice ``fanout``, so that levels fill and later
    batches are compared with merged runs.
    """
    runs = LineRuns(documents.sparkSession, fanout, shortest)
    lost = None
    for lines in runs.batches(documents, batches or 2 * fanout):
        some = runs.repeated_lines(lines)
        lost = some if lost is None else lost.unionByName(some)
    runs.work.drop("lines")
    losers = lost.groupBy("doc_id").agg(F.collect_set("at").alias("lost"))
    rows = documents.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    lines = _lines(F.col("row.text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lost"))
    kept = F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    return rows.join(losers, "doc_id", "left").select(
        "doc_id", "row", kept.alias("kept"), F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(F.array_intersect(F.sequence(F.lit(0), F.size(lines) - 1), "lost")), F.lit(0)).cast("bigint").alias("n_dropped"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines lost to earlier documents, and the fingerprint of what remains, for every document."""
    found = remove_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
