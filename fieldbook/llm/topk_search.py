"""Exact top-k inner-product search by aggregation without random access.

Every component of the vectors is a list sorted by value.  A query reads all
lists from the end that its own component favours, to the same depth.  What has
been read bounds each row's score: unread components are at most the last value
read, and at least the worst value of their list.  A query stops once few rows
can still reach its k best lower bounds; only the final scores of those rows are
resolved, by reading on.  Queries that can't stop early read their lists to the
end.  The bounds of a block of queries over a block of rows are matrix products.

Rows and queries are dealt into blocks of bounded size, each pair of blocks is
one group, and the best k of each block are merged by one ranking per query.

Defined cases: vectors that are NULL or hold NULL or non-finite components take
no part; shorter vectors are padded with zeros; ties go to the smaller vec_id; a
query with fewer than k other rows gets them all; rows with the query's own id
are never its results; a repeated id asks once; extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import table

LONG = 1 << 63


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``v``: floor(scale * x) of each component; unusable vectors are left out."""
    x = F.transform("embedding", lambda e: e.cast("double"))
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(math.inf)))
    return embeddings.where(F.col("embedding").isNotNull()).where(usable).select("vec_id", F.transform(x, lambda e: F.floor(e * scale)).alias("v"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def block_top(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int,
              depths: tuple[float, ...] = (0.9,), few: int = 16) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows that hold its k best of this block, with their scores.

    ``own`` is true where a row is the query itself.  Several rows beyond k may be
    returned, and all that tie.  ``few`` times k rows may stay in doubt when a query
    stops reading.
    """
    most = int(max(1, np.abs(queries).max(initial=0))) * int(max(1, np.abs(rows).max(initial=0))) * queries.shape[1]
    kind = np.float32 if most < 1 << 22 else np.float64 if most < 1 << 51 else object
    q, x = queries.astype(kind), rows.astype(kind)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    lists = np.sort(x, axis=0)
    out: list = [None] * len(q)
    left = np.arange(len(q))
    for depth in depths:
        read = int(len(x) * depth)
        if not len(left) or read < 1 or len(x) <= few * k:
            break
        high, low = lists[len(x) - read], lists[read - 1]
        least = up[left] @ np.where(x >= high, x, lists[0]).T + down[left] @ np.where(x <= low, x, lists[-1]).T
        least[own[left]] = -most - 1
        bar = np.partition(least, -k, axis=1)[:, -k]
        most_of = up[left] @ np.maximum(x, high).T + down[left] @ np.minimum(x, low).T
        doubt = (most_of >= bar[:, None]) & ~own[left]
        ready = doubt.sum(axis=1) <= few * k
        for i, open_rows in zip(left[ready], doubt[ready]):
            at = np.flatnonzero(open_rows)
            out[i] = at, x[at] @ q[i]
        left = left[~ready]
    for part in range(0, len(left), 256):
        some = left[part:part + 256]
        scores = q[some] @ x.T
        scores[own[some]] = -most - 1
        bar = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(some), -most)
        for i, own_scores, b in zip(some, scores, bar):
            at = np.flatnonzero((own_scores >= b) & (own_scores >= -most))
            out[i] = at, own_scores[at]
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 4096, block_queries: int = 2048) -> DataFrame:
    """query_id, rank, vec_id and score: the k rows of ``vectors`` (vec_id, v) with the highest inner product with each query."""
    queries = queries.dropDuplicates(["vec_id"])
    rows, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    asked = queries.count()
    row_blocks, query_blocks, width = max(1, -(-rows // block_rows)), max(1, -(-asked // block_queries)), width or 0

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asking = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found = block_top(_matrix(right["v"], width), _matrix(left["v"], width), asking[:, None] == ids[None, :], k)
        parts = []
        for query, (at, scores) in zip(asking, found):
            whole = np.array([min(max(int(s), -LONG), LONG - 1) for s in scores], dtype=np.int64) if scores.dtype == object else scores.astype(np.int64)
            best = np.lexsort((ids[at], -whole.astype(np.float64) if scores.dtype != object else [-int(s) for s in whole]))[:k]
            parts.append((np.full(len(best), query), ids[at][best], whole[best]))
        return pd.DataFrame({n: np.concatenate([p[i] for p in parts]) for i, n in enumerate(("query_id", "vec_id", "score"))})

    pairs = dealt(vectors, "r", row_blocks, "q", query_blocks).groupBy("r", "q").cogroup(
        dealt(queries, "q", query_blocks, "r", row_blocks).groupBy("r", "q"))
    best = pairs.applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
