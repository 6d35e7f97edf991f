"""Packing tokenised documents into training sequences with little padding.

This is the cutting-stock problem: sequences are the stock, documents the items.
A document longer than a sequence is cut into whole sequences and a rest.  The
histogram of piece lengths, in steps of ``grain`` tokens, goes to a linear
program over packing patterns.  Its columns are generated: a knapsack over the
current prices proposes the next pattern, until the plan is within ``tolerance``
of the fewest sequences possible.  The rounded patterns are then dealt to the pieces by their
rank within their length class, on the executors.  The driver sees one count for
each length class, however many documents there are.

Defined cases: a NULL or empty text is the end token alone; repeated rows are
packed each; an empty table gives no pieces; extra columns are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldbook.llm.common import table
from fieldbook.llm.word_tokens import word_tokenizer
from fieldbook.operators.materialize import Workspace

Pattern = tuple[int, dict[int, int]]  # how often it is used, and how many pieces of each size it takes


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """doc_id, start, length, ids (little-endian 32-bit) and doc_tokens of the pieces of every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"])):
                ids += end
                total = len(ids) // 4
                rows += [(doc, at, min(size, total - at), ids[4 * at:4 * (at + size)], total) for at in range(0, total, size)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint")


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pieces worth most that fit into ``room``."""
    worth, taken = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(sizes, kind="stable")
    ordered, priced = sizes[order], prices[order]
    fits = np.searchsorted(ordered, np.arange(room + 1), side="right")
    for c in range(1, room + 1):
        worth[c] = worth[c - 1]
        if fits[c]:
            value = priced[:fits[c]] + worth[c - ordered[:fits[c]]]
            best = int(value.argmax())
            if value[best] > worth[c] + 1e-12:
                worth[c], taken[c] = value[best], order[best]
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if taken[c] < 0:
            c -= 1
        else:
            pattern[taken[c]] += 1
            c -= sizes[taken[c]]
    return float(worth[room]), pattern


def plan_patterns(counts: dict[int, int], room: int, tolerance: float = 2e-3, most_steps: int = 20_000) -> list[Pattern]:
    """Patterns that take exactly ``counts[s]`` pieces of each size s, with few sequences."""
    sizes = np.array(sorted(s for s, n in counts.items() if n))
    if not len(sizes):
        return []
    needed = np.array([counts[int(s)] for s in sizes], dtype=float)
    basis = np.diag((room // sizes).astype(float))
    inverse, used, least = np.diag(1 / np.diag(basis)), needed / np.diag(basis), 0.0
    for step in range(most_steps):
        worth, pattern = _best_pattern(sizes, inverse.sum(axis=0), room)
        least = max(least, used.sum() / max(worth, 1))  # no plan needs fewer sequences
        if used.sum() <= least * (1 + tolerance):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
            used = np.maximum(inverse @ needed, 0)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    left = {int(s): int(n) for s, n in zip(sizes, needed)}
    plan: list[Pattern] = []
    for often, column in zip(np.floor(used + 1e-6).astype(int), basis.T):
        takes = {int(s): int(n) for s, n in zip(sizes, column) if n}
        often = min([int(often), *(left[s] // n for s, n in takes.items())])
        if often > 0:
            plan.append((often, takes))
            for s, n in takes.items():
                left[s] -= n * often
    # What rounding leaves over is packed largest first; equal sequences are counted, not listed.
    while any(left.values()):
        free, takes = room, {}
        for s in sorted(left, reverse=True):
            if n := min(left[s], free // s):
                takes[s] = n
                free -= n * s
        often = min(left[s] // n for s, n in takes.items())
        plan.append((often, takes))
        for s, n in takes.items():
            left[s] -= n * often
    return plan


def pack(pieces: DataFrame, size: int = 2048, grain: int = 16) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``."""
    room = size // grain
    own = pieces.schema.fields
    work = Workspace(pieces.sparkSession, "packing")

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            units = -(-batch["length"] // grain)
            nth = units.groupby(units).cumcount() + seen[units]
            seen += np.bincount(units, minlength=room + 1)
            yield batch.assign(_part=part, _units=units, _nth=nth)

    ranks = StructType([*own, StructField("_part", LongType()), StructField("_units", LongType()), StructField("_nth", LongType())])
    ranked = work.save(pieces.mapInPandas(numbered, ranks), "pieces")
    parts = ranked.groupBy("_units", "_part").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in parts.groupBy("_units").agg(F.sum("_n")).collect()}  # at most ``room`` rows
    before = F.sum("_n").over(Window.partitionBy("_units").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    first = parts.select("_units", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    # For each size, the ranks at which the next pattern takes over.
    shares, taken, sequence = defaultdict(list), defaultdict(int), 0
    for often, takes in plan_patterns(counts, room):
        slot = 0
        for unit, n in takes.items():
            shares[unit].append((taken[unit], n, sequence, slot))
            taken[unit] += n * often
            slot += n
        sequence += often
    shares = {unit: np.array(rows, dtype=np.int64) for unit, rows in shares.items()}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros((len(batch), 2), dtype=np.int64)
            units, rank = batch["_units"].to_numpy(), (batch["_before"] + batch["_nth"]).to_numpy()
            for unit in np.unique(units):
                at, rows = np.flatnonzero(units == unit), shares[unit]
                start, n, base, slot = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1].T
                out[at, 0], out[at, 1] = base + (rank[at] - start) // n, slot + (rank[at] - start) % n
            yield batch[[f.name for f in own]].assign(sequence_id=out[:, 0], _slot=out[:, 1])

    dealt = ranked.join(first, ["_units", "_part"]).mapInPandas(
        placed, StructType([*own, StructField("sequence_id", LongType()), StructField("_slot", LongType())]))
    ahead = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("_slot")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document; each piece with its place and the checksum of its ids."""
    return packed_pieces(table(spark, tables_dir, "documents"), tokenizer_dir)


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and checksum of each piece of ``documents``; the tokenizer folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(documents, file).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    # Packing the saved pieces, not the tokeniser's output, keeps each task at one Python process.
    work = Workspace(documents.sparkSession, "pieces")
    packed = pack(work.save(pieces, "tokenized"))
    work.close()
    return packed
