"""Finding passages that repeat one phrase over and over, and collapsing them.

A run is a stretch of words with smallest period q (words q apart are identical) that is at
least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods long and that no neighbouring word
extends.  Comparing every pair of places would take quadratic time, so texts are searched in
blocks of 1, 2, 4, ... words.  A run whose period is 2 to 4 times the block length holds at
least ``LEAST_BLOCKS`` neighbouring blocks that come again one period later.  For each block,
the sum of squared differences to every place of the following window is a convolution,
computed exactly by a number-theoretic transform; zeros are the places where the block
comes again.  Blocks with a word that doesn't come again in time are left out beforehand.  Chains
of blocks with a common distance are then extended word by word to whole runs.

Time grows with n log^2 n for a text of n words; many short texts are searched at once.
Periods may have up to 2^27 words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TIMES, LEAST_BLOCKS = 6, 4, 5
PRIME, GENERATOR = 2013265921, 31  # 15 * 2^27 + 1; products of two residues fit 64 bits
AT_ONCE = 1 << 19  # numbers transformed, and words searched, at a time


def _powers(root: int, n: int) -> np.ndarray:
    out = np.ones(1, dtype=np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(root, len(out), PRIME) % PRIME])
    return out[:n]


class Transform:
    """Number-theoretic transform of rows of ``size`` residues (a power of two)."""

    def __init__(self, size: int):
        self.size = size
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        self.roots = _powers(root, max(size // 2, 1))
        self.inverse_roots = _powers(pow(root, -1, PRIME), max(size // 2, 1))

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """Transforms of the rows, in bit-reversed order."""
        half = self.size // 2
        while half:
            pairs = rows.reshape(-1, 2, half)
            left, right = pairs[:, 0], pairs[:, 1]
            factors = self.roots[::self.size // (2 * half)]
            rows = np.stack([(left + right) % PRIME, (left - right) % PRIME * factors % PRIME], axis=1)
            half //= 2
        return rows.reshape(-1, self.size)

    def backward(self, rows: np.ndarray) -> np.ndarray:
        """Rows from their transforms in bit-reversed order."""
        half = 1
        while half < self.size:
            pairs = rows.reshape(-1, 2, half)
            left, right = pairs[:, 0], pairs[:, 1] * self.inverse_roots[::self.size // (2 * half)] % PRIME
            rows = np.stack([(left + right) % PRIME, (left - right) % PRIME], axis=1)
            half *= 2
        return rows.reshape(-1, self.size) * pow(self.size, -1, PRIME) % PRIME


def _repeats(words: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Block numbers and distances at which a block of ``size`` words seems to come again.

    Distances run from ``nearest`` to below 4 * size.  Words are reduced to residues small
    enough for exact sums, so different words may look alike: callers compare the words themselves.
    """
    transform, window = Transform(4 * size), 5 * size - 1 - nearest
    residues = int(np.sqrt((PRIME - 1) // size))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(AT_ONCE // (4 * size), 1)
    for part in range(0, len(blocks), step):
        some = blocks[part:part + step]
        own = words[some[:, None] * size + np.arange(size)] % residues
        later = words[some[:, None] * size + nearest + np.arange(window)] % residues
        padded = np.zeros((2, len(some), 4 * size), dtype=np.int64)
        padded[0, :, :size], padded[1, :, :window] = own[:, ::-1], later
        product = transform.forward(padded[0]) * transform.forward(padded[1]) % PRIME
        common = transform.backward(product)[:, size - 1:window]
        squares = np.cumsum(np.pad(later * later, ((0, 0), (1, 0))), axis=1)
        differences = (own * own).sum(axis=1)[:, None] + squares[:, size:] - squares[:, :-size] - 2 * common
        row, shift = np.nonzero(differences == 0)
        found.append((some[row], shift + nearest))
    return tuple(np.concatenate(f) for f in zip(*found))


def _streaks(keys: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every maximal row of at least ``least`` consecutive numbers in sorted ``keys``."""
    if not len(keys):
        return keys, keys
    breaks = np.flatnonzero(np.diff(keys) != 1)
    first, last = keys[np.append(0, breaks + 1)], keys[np.append(breaks, len(keys) - 1)]
    long = last - first + 1 >= least
    return first[long], last[long]


def _extended(words: np.ndarray, start: int, end: int, period: int, step: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches around or within ``start`` to ``end`` whose words come again after ``period``."""
    while start > 0:
        low = max(start - step, 0)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start = low
    while end + period < len(words):
        high = min(end + step, len(words) - period)
        differ = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end = high
    differ = np.flatnonzero(words[start:end] != words[start + period:end + period]) + start
    for low, high in zip([start, *(differ + 1).tolist()], [*differ.tolist(), end]):
        yield low, high


def find_runs(words: np.ndarray) -> np.ndarray:
    """start, length and period of every run in an array of word numbers (0 or more), by start and period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, dtype=np.int64)  # distance to the same word's next place
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs = np.zeros((0, 3), dtype=np.int64)
    size, farthest = 1, again
    while 2 * size * LEAST_TIMES <= max(n, 2 * LEAST_TIMES):
        nearest = 2 * size if size > 1 else 1
        first, last = _streaks(np.flatnonzero(farthest < 4 * size), LEAST_BLOCKS)
        if len(first):
            blocks = np.concatenate([np.arange(a, b + 1) for a, b in zip(first.tolist(), last.tolist())])
            padded = np.concatenate([words, np.zeros(5 * size, dtype=words.dtype)])
            block, distance = _repeats(padded, blocks, size, nearest)
            stride = n // size + 2
            first, last = _streaks(np.sort(distance * stride + block), LEAST_BLOCKS)
            start, period = first % stride * size, first // stride
            end = np.minimum((last % stride + 1) * size, n - period)
            inside = start < end
            if len(runs):  # a longer period of a run that is already known
                known = np.searchsorted(runs[:, 0], start, side="right")
                reach = np.append(0, np.maximum.accumulate(runs[:, 0] + runs[:, 1]))
                inside &= reach[known] < end + period
            fresh = {}
            for s, e, q in sorted(zip(start[inside].tolist(), end[inside].tolist(), period[inside].tolist()), key=lambda c: c[2]):
                for low, high in _extended(words, s, e, q, max(size, 64)):
                    length = high - low + q
                    if length >= max(LEAST_WORDS, LEAST_TIMES * q):
                        fresh.setdefault((low, length), q)
            if fresh:
                runs = np.concatenate([runs, np.array([(*k, q) for k, q in fresh.items()], dtype=np.int64)])
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        size *= 2
        even = len(farthest) // 2 * 2
        farthest = farthest[:even].reshape(-1, 2).max(axis=1)
    return runs


def _search(texts: list[bytes | None]) -> tuple[list[int], list[np.ndarray], list[bytes]]:
    """Number of words, runs and collapsed text of each text."""
    split = [(t or b"").split() for t in texts]
    numbers: defaultdict = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for own in split for w in (*own, None)), dtype=np.int64, count=sum(len(s) + 1 for s in split))
    ends = np.cumsum([len(s) + 1 for s in split])
    words[ends - 1] = len(numbers) + np.arange(len(split))  # a word of its own after each text keeps runs apart
    runs = find_runs(words)
    bounds = np.searchsorted(runs[:, 0], ends)
    found, kept, low, begin = [], [], 0, 0
    for own, high, end in zip(split, bounds.tolist(), ends.tolist()):
        mine = runs[low:high] - [begin, 0, 0]
        if len(mine):
            keep = np.ones(len(own), dtype=bool)
            for start, length, period in mine.tolist():
                keep[start + period:start + length] = False
            own = [own[i] for i in np.flatnonzero(keep)]
        found.append(mine)
        kept.append(b" ".join(own))
        low, begin = high, end
    return [len(s) for s in split], found, kept


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text of every row.

    Words are separated by ASCII white space.  ``runs`` is an array of (start, length, period) in
    words, ordered by start and period.  ``collapsed`` holds, joined by single spaces, the
    words outside all runs and those of each run's first period that no other run repeats.

    Defined cases: NULL and empty texts have no words, no runs and an empty collapsed text; repeated rows
    and NULL doc_ids are kept as they are; extra columns are ignored; an empty table gives no rows.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, low = batch.column(1), 0
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
            while low < len(batch):
                before = sizes[low - 1] if low else 0
                high = max(int(np.searchsorted(sizes, before + 8 * AT_ONCE)), low + 1)
                words, runs, kept = _search(texts[low:high].view(pa.binary()).to_pylist())
                flat = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], fields=list(run)))
                yield pa.record_batch([batch.column(0)[low:high], pa.array(words, pa.int64()), lists, pa.array(kept, pa.binary()).view(pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])
                low = high

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and checksums of all runs and of the collapsed text."""

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    # Longest first; ties go to the smaller start, then to the smaller period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(documents).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.floor(F.lit(1000) * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
