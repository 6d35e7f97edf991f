"""Near-duplicate documents by weighted MinHash (BagMinHash).

A document is the multiset of its word shingles (``WIDTH`` words); two documents
are near duplicates when the weighted Jaccard similarity of their multisets is at
least ``similarity``.

1. Each text gets a signature.  A shingle's weight, its count, is divided into
   levels of doubling width, and every level has its own Poisson process, seeded
   by shingle and level.  A process emits points in ascending order, each with a
   place within the level and a slot of the signature; points at places beyond
   the weight are skipped.  A slot keeps its smallest point.  Two signatures agree
   in a slot with a probability that equals the weighted Jaccard similarity.
2. Texts with the same words are folded into one representative.
3. Signatures are cut into bands.  All representatives that agree in a band are
   compared, by their exact multisets, with the leader of that band's bucket: the one
   with the most company in all its buckets, which lies in the middle of a large
   group.  Links join documents into classes.
4. Buckets that then still hold several classes may hide links that the leader
   doesn't have.  The pairs of small buckets are compared.  In larger ones, two
   documents can only be near duplicates if they share one of their rarest shingles,
   early enough in both; only such pairs of different classes are compared.  Members
   of one class are never paired, so a large group costs as much as it has members.

Defined cases: NULL and empty texts stand alone; texts without a word are copies
only if they are equal; texts of fewer words than a shingle are one shingle;
repeated rows of a doc_id are one document; rows without a doc_id have no class;
extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import table
from fieldbook.operators.materialize import Workspace

WIDTH = 5
BANDS, ROWS = 32, 6
SLOTS = BANDS * ROWS
CELLS = 1 << 19  # of the table by which shingles are ordered
_WORD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD).split()


class Shingler:
    """Hashes of word shingles; hashes of known words are kept."""

    def __init__(self, most_words: int = 150_000):
        self.known: dict[bytes, int] = {}
        self.most_words = most_words

    def shingles(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > self.most_words:
            self.known.clear()
        for word in [w for w in set(words) if w not in self.known]:
            self.known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        codes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(WIDTH, len(words))
        out = np.zeros(len(words) - width + 1 if width else 0, dtype=np.uint64)
        for i in range(width):
            out = _mix(out * _ODD[0] + codes[i:len(codes) - width + 1 + i])
        return out


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of ``SLOTS`` numbers for each bag (distinct shingles, counts); no bag may be empty."""
    out = np.full((len(bags), SLOTS), np.inf)
    weights = np.array([counts.sum() for _, counts in bags], dtype=float)
    owner = np.repeat(np.arange(len(bags)), [len(s) for s, _ in bags])
    items, counts = np.concatenate([s for s, _ in bags]), np.concatenate([c for _, c in bags])
    levels = np.frexp(counts - 0.5)[1].clip(0) + 1  # level 0 is [0, 1), level j is [2^(j-1), 2^j)
    at = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width, seed = np.maximum(low, 1), _mix(items[at] + _ODD[0] * (level + 1).astype(np.uint64))
    owner, room = owner[at], counts[at] - low
    horizon = SLOTS * (np.log(SLOTS) + 3) / weights
    while True:
        todo = np.isinf(out).any(axis=1)
        if not todo.any():
            return out
        live = np.flatnonzero(todo[owner])
        last, step, block = np.zeros(len(live)), 0, 1
        while len(live):
            number = np.arange(step + 1, step + block + 1, dtype=np.uint64)
            draw = _mix(seed[live][:, None] + number * _ODD[0])
            gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width[live][:, None]
            gap[:, 0] += last
            value = np.cumsum(gap, axis=1)
            other = _mix(draw + _ODD[1])
            slot = ((other & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
            place = (other >> np.uint64(32)).astype(float) / 2.0**32 * width[live][:, None]
            good = (value <= horizon[owner[live]][:, None]) & (place < room[live][:, None])
            np.minimum.at(out.reshape(-1), (owner[live][:, None] * SLOTS + slot)[good], value[good])
            going = value[:, -1] <= horizon[owner[live]]
            live, last = live[going], value[going, -1]
            step, block = step + block, min(max(1, 2 * step), 256)
        horizon = np.where(np.isinf(out).any(axis=1), 2 * horizon, horizon)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(ROWS):
        keys = _mix(keys * _ODD[0] + bits[:, :, i])
    return keys.view(np.int64)


def similarity_of(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted lists of shingle hashes, repeats included."""
    (x, n), (y, m) = (np.unique(np.frombuffer(s, dtype=np.uint32), return_counts=True) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / max(int(n.sum() + m.sum()) - both, 1)


def _described(batches: Iterator[pd.DataFrame], most: int = 50_000) -> Iterator[pd.DataFrame]:
    """Signatures and shingles of all texts; those of about ``most`` words are in memory at a time."""
    shingler = Shingler()

    def finished(rows: list) -> pd.DataFrame:
        bags = [np.unique(r[2], return_counts=True) for r in rows if len(r[2])]
        keys = iter(band_keys(signatures(bags)) if bags else [])
        return pd.DataFrame([(doc, mark, next(keys) if len(s) else [], np.sort(s.astype(np.uint32)).tobytes()) for doc, mark, s in rows],
                            columns=["doc", "mark", "bands", "shingles"])

    rows, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"]):
            words = text_words(text)
            same = b" ".join(words) if words else b"\0" + text.encode("utf-8", "replace") if text else b"\1%d" % doc
            rows.append((doc, hashlib.blake2b(same, digest_size=16).digest(), shingler.shingles(words)))
            size += len(words)
            if size >= most:
                yield finished(rows)
                rows, size = [], 0
    if rows:
        yield finished(rows)


def _connected(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(doc, class) of every linked document; the class is the smallest doc of its component.

    Each pass ties the larger neighbours of a document, then the smaller ones, to
    the smallest; it ends when a pass changes nothing.
    """
    edges = work.save(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), f"{name}-0")
    mark, step = None, 0
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.groupBy("u").agg(F.min("v").alias("class")).select(F.col("u").alias("doc"), "class")
        mark, step = seen, step + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = work.save(large, f"{name}-{step}-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.save(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), f"{name}-{step}")


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose multisets are similar enough."""
    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [similarity_of(x, y) >= similarity for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[good, ["a", "b"]]

    left = shingles.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInPandas(tested, "a bigint, b bigint")


def _elements(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A document's shingles and their cells in the table of counts; second, third, ... occurrences are elements of their own."""
    items = np.frombuffer(data, dtype=np.uint32).astype(np.int64)
    found = items + (np.arange(len(items)) - np.searchsorted(items, items) << 32)
    return found, (_mix(found.view(np.uint64)) % np.uint64(CELLS)).astype(np.int64)


def shingle_counts(documents: DataFrame, work: Workspace) -> np.ndarray:
    """How often the shingles of each of ``CELLS`` cells occur; tasks add up before the shuffle."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for data in batch["shingles"]:
                np.add.at(total, _elements(data)[1], 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    sums = documents.select("shingles").mapInPandas(counted, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found, counts = work.save(sums, "counts").toPandas(), np.zeros(CELLS, dtype=np.int64)  # CELLS rows at most
    counts[found["cell"]] = found["n"]
    return counts


def early_shingles(documents: DataFrame, counts: np.ndarray, similarity: float, most: int = 200_000) -> DataFrame:
    """The shingles, rarest first, of which a similar document must hold one: doc, class, size, element and its place ``at``."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def finished(rows: list) -> pd.DataFrame:
        lengths = [len(r[3]) for r in rows]
        ahead = {name: np.repeat([r[i] for r in rows], lengths) for i, name in enumerate(("doc", "class", "size"))}
        return pd.DataFrame(ahead | {"element": np.concatenate([r[3] for r in rows]), "at": np.concatenate([r[4] for r in rows])})

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for doc, kind, data in zip(batch["doc"], batch["class"], batch["shingles"]):
                found, cells = _elements(data)
                n, size = shared.value[cells], len(found)
                first = np.lexsort((found, n))[:size - math.ceil(size * similarity - 1e-6) + 1]
                at = np.flatnonzero(n[first] > 1)  # a shingle that no other document holds takes a place but leads to no pair
                rows.append((doc, kind, size, found[first[at]], at + 1))
                held += len(at)
                if held >= most:
                    yield finished(rows)
                    rows, held = [], 0
        if rows:
            yield finished(rows)

    return documents.select("doc", "class", "shingles").mapInPandas(chosen, "doc bigint, class bigint, size bigint, element bigint, at bigint")


def pairs_by_rare_shingles(documents: DataFrame, work: Workspace, similarity: float) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar enough, from (doc, class, shingles).

    With every document's shingles in one order, rarest first, take the first one
    that two documents share.  What follows it in the shorter rest bounds their
    overlap, so similar documents share a shingle near both beginnings.  The bound
    depends on sizes and places only.  So these are compared first, once for all
    documents that agree in them, then the classes found there, then documents.
    """
    early = work.save(early_shingles(documents, shingle_counts(documents, work), similarity), "early")
    spot, keys = ["element", "size", "at"], ["element", "class", "size", "at"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("element", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "element"])

    spots = early.groupBy(*spot).agg(F.min("class").alias("low"), F.max("class").alias("high"))
    overlap = 1 + F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    enough = overlap + 1e-6 >= (F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity))
    # Each pair of classes is wanted once, the smaller one as a.
    fitting = side(spots, "a").join(side(spots, "b"), "element").where(enough & (F.col("low_a") < F.col("high_b"))).drop("low_a", "high_a", "low_b", "high_b")
    places = early.select(*keys).distinct()
    for name in "ab":
        fitting = fitting.join(side(places, name), ["element", f"size_{name}", f"at_{name}"])
    fitting = fitting.where("class_a < class_b")
    for name in "ab":
        members = side(early.select(*keys, "doc"), name).withColumnRenamed(f"doc_{name}", name)
        fitting = fitting.join(members, ["element", *[f"{k}_{name}" for k in keys[1:]]])
    return fitting.select("a", "b").distinct()


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8, salts: int = 64, few: int = 8) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of the class) of every document.

    ``few`` only decides how a bucket's remaining pairs are found: up to so many
    documents are paired directly.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    described = work.save(documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        _described, "doc bigint, mark binary, bands array<bigint>, shingles binary"), "described")

    # Copies: a group is dealt over ``salts`` parts, so that none of any size is read by one task.
    salt = F.pmod(F.xxhash64("doc"), F.lit(salts)).alias("salt")
    parts = described.groupBy("mark", salt).agg(F.min("doc").alias("first"))
    first = parts.groupBy("mark").agg(F.min("first").alias("first"), F.collect_list("salt").alias("salt")).select("mark", "first", F.explode("salt").alias("salt"))
    copies = work.save(described.select("doc", "mark", salt).join(first, ["mark", "salt"]).groupBy("doc").agg(F.min("first").alias("first")), "copies")

    own = copies.where("doc = first").select("doc")
    entries = described.join(own, "doc", "left_semi").select("doc", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = work.save(entries.join(shared, "bucket"), "entries")
    company = entries.groupBy("doc").agg(F.sum("n").alias("company"))
    shingles = work.save(described.join(company, "doc", "left_semi").select("doc", "shingles"), "shingles")
    work.drop("described")

    leaders = entries.join(company, "doc").groupBy("bucket").agg(F.max_by("doc", F.struct("company", -F.col("doc"))).alias("leader"))
    led = work.save(entries.join(leaders, "bucket").where("doc <> leader").select("bucket", "doc", "leader"), "led")
    links = work.save(_verified(led.select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct(), shingles, similarity), "links")
    classes = work.save(_connected(links, work, "connected"), "classes")

    left = led.join(classes, "doc", "left").select("bucket", "doc", F.coalesce("class", "doc").alias("class"))
    mixed = left.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    left = work.save(left.join(mixed.select("bucket", "n"), "bucket"), "left")
    small = left.where(F.col("n") <= few)
    near = small.select("bucket", F.col("doc").alias("a"), F.col("class").alias("class_a")).join(
        small.select("bucket", F.col("doc").alias("b"), F.col("class").alias("class_b")), "bucket").where("class_a < class_b").select("a", "b")
    crowded = left.where(F.col("n") > few).select("doc", "class").distinct().join(shingles, "doc")
    pairs = near.unionByName(pairs_by_rare_shingles(crowded, work, similarity)).distinct()
    further = work.save(_verified(pairs, shingles, similarity), "further")
    if not further.isEmpty():
        classes = _connected(further.unionByName(classes.select(F.col("class").alias("a"), F.col("doc").alias("b"))), work, "joined")

    moved = classes.select(F.col("doc").alias("first"), "class")
    found = work.save(copies.join(moved, "first", "left").select(F.col("doc").alias("doc_id"), F.coalesce("class", "first").alias("class_id")), "found")
    work.drop(*[name for name in work.names if name != "found"])
    return found


def keep_one_of_each(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The document with the smallest doc_id of each class, with all its columns; rows without a doc_id stay."""
    dropped = near_duplicate_classes(documents, similarity).where("doc_id <> class_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in documents.columns])


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))
