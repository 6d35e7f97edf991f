"""Runs of repeated phrases against a search of every pair of places."""

import hashlib
import random

import numpy as np

from fieldbook.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_words(rng):
    words = [rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.randint(0, rng.choice((8, 40, 300))))]
    for _ in range(rng.randint(0, 3)):
        if len(words) > 10:
            period, start = rng.randint(1, len(words) // 5), rng.randrange(len(words))
            for i in range(start + period, min(len(words), start + rng.randint(1, 8 * period))):
                words[i] = words[i - period]
    return words


def test_every_run_is_found_once_with_its_smallest_period():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, dtype=np.int64)).tolist()] == plain_runs(words)


def test_long_periods():
    words = np.random.default_rng(2).integers(0, 50, 9000)
    text = np.concatenate([words[:77], np.tile(words, 5), words[:10] + 1])
    assert periodic_runs.find_runs(text).tolist() == [[77, 45_000, 9000]]


def test_transform_convolves_exactly():
    rng = np.random.default_rng(3)
    a, b = (np.pad(rng.integers(0, 10_000, (2, 8)), ((0, 0), (0, 8))) for _ in range(2))
    t = periodic_runs.Transform(16)
    got = t.backward(t.forward(a) * t.forward(b) % periodic_runs.PRIME)
    assert got.tolist() == [[*np.convolve(x[:8], y[:8]).tolist(), 0] for x, y in zip(a, b)]


def test_report_of_documents(spark):
    rng = random.Random(4)
    texts = [" \t\n".join(map(str, made_up_words(rng))) for _ in range(80)] + [None, "", " \n", "é\x1cx " * 7, "go " * 300_000]
    rows = [(9007199254740993 + i, t, "x") for i, t in enumerate(texts)] + [(None, "a b " * 5, "x")] * 2
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    reports = periodic_runs.run_report(frame).collect()
    assert len(reports) == len(rows) and [r.n_runs for r in reports if r.doc_id is None] == [1, 1]
    got = {r.doc_id: r for r in reports}
    for doc, text, _ in rows[:84]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs, report = plain_runs(words), got[doc]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        assert (report.n_runs, report.start, report.length, report.period) == (len(runs), *best)
        assert report.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert report.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert report.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert (got[rows[84][0]].length, got[rows[84][0]].period) == (300_000, 1)
    assert periodic_runs.run_report(frame.limit(0)).count() == 0
