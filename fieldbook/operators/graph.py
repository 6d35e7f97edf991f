"""Iterative graph computations over edge tables.

Both operators work on an *aggregated* edge table (one row per distinct
directed pair, with a weight), so repeated facts cost nothing per iteration.
Each iteration is a join and an aggregation planned by Spark; the iteration
state is written to the shared folder and read back, so lineage stays short
and a lost executor recomputes at most one iteration.  The driver only reads
one small scalar per iteration (frontier size or rank change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.materialize import IterationStore, materialize


def weighted_edges(facts: DataFrame, src: str, dst: str) -> DataFrame:
    """One row per (src, dst) pair with ``w`` = number of fact rows (map-side combined)."""
    return facts.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def reachable(edges: DataFrame, start: str, max_hops: int | None = None) -> DataFrame:
    """Breadth-first search from ``start``: every reachable node with its fewest hops.

    ``edges`` has ``src`` and ``dst`` columns.  Each round joins the current
    frontier to the edges and removes nodes already reached (an anti-join), so
    every node enters the frontier once.
    """
    spark = edges.sparkSession
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    pairs = materialize(pairs, "reach_edges")
    reached = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (frontier.join(pairs, frontier["node"] == pairs["src"])
                .select(F.col("dst").alias("node")).distinct()
                .join(reached, "node", "left_anti")
                .select("node", F.lit(hops).alias("hops")))
        step = materialize(step, "reach_step")
        if step.isEmpty():
            break
        # The reached set is a union of stored rounds: its plan grows by one
        # scan per round and nothing is rewritten.
        reached = reached.unionByName(step)
        frontier = step
    return reached


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 2e-5, max_iter: int = 500,
             steps_per_job: int = 6) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling rank spread evenly over all nodes.

    ``edges`` has ``src``, ``dst`` and a positive weight ``w``; nodes are all
    endpoints.  The ranks r solve

        r(v) = (1 - d) / N + d * (sum_a r(a) * w(a, v) / W(a) + D / N)

    with D the rank held by nodes without outgoing edges.  The dangling term
    only rescales the solution, so the iteration runs without it,

        x'(v) = (1 - d) / N + d * sum_a x(a) * w(a, v) / W(a),

    and the result is normalised once at the end: r = x / sum(x).  Every
    ``steps_per_job`` steps run as one job whose result is written and read
    back, so plans and lineage stay short.  The L1 change of one further step
    (the residual) then bounds the error of the stored state; iteration stops
    when that bound is below ``rel_tol`` for every node.  Between checks the
    ratio of successive residuals estimates the convergence rate, and the state
    jumps ahead along the last step (vector extrapolation), which cuts the
    number of steps several-fold on typical graphs.  If ``max_iter`` steps don't
    reach that bound, an error is raised.
    """
    spark = edges.sparkSession
    e = materialize(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()), "pagerank_weights")
    out_weight = e.groupBy("src").agg(F.sum("w").alias("_out_w"))
    norm = (e.join(out_weight, "src")
            .select("src", "dst", (F.col("w") / F.col("_out_w")).alias("p")))
    norm = materialize(norm, "pagerank_edges")
    nodes = materialize(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct(),
                        "pagerank_nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    teleport = (1.0 - damping) / n
    # Every x*(v) is at least the teleport share, and for any estimate x the
    # error is at most |advance(x) - x| / (1 - d) (the iteration contracts by d).
    tol = rel_tol * teleport * (1.0 - damping)
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))

    def advance(state: DataFrame) -> DataFrame:
        """One step: spread each node's rank over its out-edges and add the teleport share.

        Joins are left to the planner: adaptive execution turns them into
        broadcasts while the rank vector is small and keeps shuffle joins when
        the graph is large.
        """
        received = norm.join(state, state["node"] == norm["src"]).select(F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c"))
        return (received.unionByName(nodes.select("node", F.lit(0.0).alias("c"))).groupBy("node")
                .agg((F.lit(damping) * F.sum("c") + F.lit(teleport)).alias("x")))

    store = IterationStore(spark, "pagerank_iteration")
    step = 0
    previous_change = None
    while step < max_iter:
        # Several steps are planned as one job; each step reads the state once,
        # so the plan grows linearly with the steps.
        for _ in range(steps_per_job):
            x = advance(x)
        x = store.write(x)
        store.drop_older()
        following = advance(x)
        step += steps_per_job + 1
        change = (following.withColumnRenamed("x", "_next").join(x, "node")
                  .agg(F.sum(F.abs(F.col("_next") - F.col("x")))).first()[0])
        if change < tol:
            break
        rate = None
        if previous_change:
            rate = (change / previous_change) ** (1.0 / (steps_per_job + 1))
        if rate is not None and 0.0 < rate < 1.0:
            # The error shrinks by about ``rate`` per step along one direction:
            # jump ahead along the last step.  The jump is only a better start;
            # the stopping test above still certifies the result.
            jump = rate / (1.0 - rate)
            x = store.write(
                following.withColumnRenamed("x", "_next").join(x, "node").select(
                    "node", (F.col("_next") + F.lit(jump) * (F.col("_next") - F.col("x"))).alias("x")))
            store.drop_older()
            previous_change = None
        else:
            x = following
            previous_change = change
    else:
        raise RuntimeError(f"ranks are not within {rel_tol} after {max_iter} steps; allow more with max_iter")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
