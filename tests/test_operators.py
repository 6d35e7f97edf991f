import random
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbook.operators.dedup import count_copies
from fieldbook.operators.graph import pagerank, reachable
from fieldbook.operators.materialize import Workspace
from fieldbook.operators.ranking import dense_rank_desc, ordinal_encode, top_with_ties
from fieldbook.operators.sketches import approx_distinct, approx_quantiles
from fieldbook.operators.stats import grouped_exact_median, pearson


def test_grouped_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.uniform(-50, 50)) for _ in range(3000)]
    rows += [("even", v) for v in (1.0, 2.0, 2.0, 10.0)]
    rows += [("one", 7.5), (None, 4.0), (None, 6.0), ("nulls", None), ("dupes", 3.0), ("dupes", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: (r.n, r.median) for r in grouped_exact_median(df, ["k"], "v", "median", "n").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k][0] == len(vals)
        assert abs(got[k][1] - statistics.median(vals)) < 1e-9, k


def test_pearson_constant_and_single_pair_are_null(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 2.0, 5.0), ("b", 1.0, 2.0), ("c", 1.0, 1.0),
                                ("c", 2.0, 3.0), ("c", 3.0, 2.0), ("c", None, 9.0)], "g string, x double, y double")
    got = {r.g: r.r for r in df.groupBy("g").agg(pearson(F.col("x"), F.col("y")).alias("r")).collect()}
    assert got["a"] is None and got["b"] is None
    assert abs(got["c"] - np.corrcoef([1, 2, 3], [1, 3, 2])[0, 1]) < 1e-12


def test_rankings(spark):
    df = spark.createDataFrame([("b", 3), ("a", 5), (None, 5), ("c", 1), ("d", 3)], "k string, n long")
    ranks = {r.k: r.rank for r in dense_rank_desc(df, "n", "rank").collect()}
    assert ranks == {"a": 1, None: 1, "b": 2, "d": 2, "c": 3}
    ordinals = {r.k: r.o for r in ordinal_encode(df, "k", "o").collect()}
    assert ordinals == {None: 1, "a": 2, "b": 3, "c": 4, "d": 5}
    assert sorted(r.k or "" for r in top_with_ties(df, "n").collect()) == ["", "a"]


def test_count_copies_treats_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "x")], "a int, b string")
    got = sorted(((r.a, r.b, r.copies) for r in count_copies(df).collect()), key=repr)
    assert got == sorted([(1, None, 2), (1, "x", 1), (2, "x", 1)], key=repr)


def test_reachable_hops(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("E", "A"), ("D", None)],
                                  "src string, dst string")
    got = {r.node: r.hops for r in reachable(edges, "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 1, "D": 2}


def test_pagerank_matches_dense_solution(spark):
    edges = [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 1), ("C", "D", 1), ("E", "A", 5)]
    df = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[ix[s], ix[t]] += c
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / w[i].sum() if w[i].sum() > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    r = r / r.sum()
    for node, i in ix.items():
        assert abs(got[node] - r[i]) / r[i] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-9


def test_sketches_are_exact_for_small_sets_and_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 10 ** 6), rnd.gauss(0, 1)) for g in range(5) for _ in range(2000)]
    rows += [(9, i % 37, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id long, v double")
    out = df.groupBy("g").agg(approx_distinct(F.col("id")).alias("d"),
                              approx_quantiles(F.col("v"), [0.5, 0.9]).alias("q")).collect()
    for r in out:
        ids = [x[1] for x in rows if x[0] == r.g]
        exact = len(set(ids))
        if exact <= 100:
            assert r.d == exact
        assert abs(r.d - exact) <= 0.05 * exact
        vals = sorted(x[2] for x in rows if x[0] == r.g)
        for q, got in zip((0.5, 0.9), r.q):
            rank = vals.index(got) + 1
            assert abs(rank - int(np.ceil(q * len(vals)))) <= max(1, 0.01 * len(vals))


groups = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
values = st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(groups, values), min_size=1, max_size=300), parts=st.integers(1, 7))
def test_grouped_exact_median_on_random_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
    got = {r.k: (r.n, r.m) for r in grouped_exact_median(df, ["k"], "v", "m", "n").collect()}
    expected = {}
    for k, v in rows:
        if v is not None:
            expected.setdefault(k, []).append(v)
    assert set(got) == set(expected)
    for k, vals in expected.items():
        assert got[k][0] == len(vals)
        assert got[k][1] == pytest.approx(statistics.median(vals), rel=1e-12, abs=1e-12)


def test_workspace_keeps_tables_and_settings(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, work = spark.conf.get(setting), Workspace(spark, "workspace-test")
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    saved = work.save(counts, "counts")
    assert sorted(saved.collect()) == sorted(counts.collect())
    assert spark.conf.get(setting) == before
    with pytest.raises(ValueError):
        work.save(counts, "counts")
    work.close()
    assert work.names == []


def test_saving_sends_small_batches_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, work = spark.conf.get(setting), Workspace(spark, "workspace-test")
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [r["size"] for r in work.save(rows.mapInPandas(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) == 30_000_000
    assert max(found) < 5_000_000
    assert spark.conf.get(setting) == before
    work.close()
