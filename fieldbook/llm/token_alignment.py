"""Aligning the tokens of two tokenizers, and counting over the corpus which tokens meet.

A text is tokenised by a byte-level BPE (side A) and by a sentence-piece BPE (side B).  A token of A and
a token of B are linked wherever their byte ranges overlap; places where both sides end a
token cut a text into groups.  How often each pair of ids is linked anywhere in the corpus
tells which A token usually stands for a B token, and how typical a document is.

The pairs don't fit into memory, so they are counted by spilling:

1. Tasks tokenise stretches of documents.  The (pair, document) records of a stretch are sorted, B id
   first, divided into ``PARTS`` by the B id, and written as compressed runs.
2. For each part, tasks merge the pairs of up to ``FAN_IN`` runs with a heap and add up their
   counts, level by level, until one list is left.  All pairs of a B id are neighbours in it, which
   gives the id's highest count.
3. The list of a part meets the part's runs again, and each run's documents get their sums.

No task holds more than ``FAN_IN`` runs of one part, however frequent a token is.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import table
from fieldbook.llm.word_tokens import byte_characters
from fieldbook.operators.materialize import Workspace

PARTS, FAN_IN = 32, 256
STRETCH = 8 << 20  # bytes of text whose records form a run for each part
ID_BITS = 18  # room for an id of either side; 27 bits remain for a document's place in its stretch
SPACE = "▁"  # how side B writes a space
_SPACED = re.compile(r"\s\s|\s\Z")
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")

# Latin letters, and the marks that may follow them; side A always separates the two.
_LETTERS = re.compile(r"( ?[^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")

Ids = tuple[bytes, bytes]  # a text's ids of both sides as 32-bit numbers


class PairTokenizer(dict):
    """Token ids of both sides for words, which are kept for texts to come.

    A word is given without the space before it, or with the line break before it.  Neither tokenizer joins
    bytes across the start of such a word, so a text's ids are those of its words in turn.
    None stands for words whose tokens don't spell them.
    """

    def __init__(self, byte_level: str, pieces: bytes, most_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.a, self.b, self.most_words = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces), most_words
        self.a.encode_special_tokens = True
        self.spell, self.marks = self.a.model.tokenize, {"": []}
        self.characters = dict(enumerate(byte_characters()))
        value = {c: b for b, c in self.characters.items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[number] = bytes(value[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.a_length, self.b_length = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << ID_BITS:
            raise ValueError(f"token ids must be below {1 << ID_BITS}")
        # A text can be tokenised by words unless a piece spans the start of one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in names)

    def _a_ids(self, text: str) -> list[int]:
        parts = _LETTERS.fullmatch(text)
        if not parts or max(text) >= "\u0250" or not parts[1].strip().isalpha():
            return self.a.encode(text, add_special_tokens=False).ids
        if parts[2] not in self.marks:
            self.marks[parts[2]] = self.a.encode(parts[2], add_special_tokens=False).ids
        letters = parts[1].encode().decode("latin-1").translate(self.characters)
        return [t.id for t in self.spell(letters)] + self.marks[parts[2]]

    def _checked(self, text: str, a: list[int], b: list[int]) -> Ids | None:
        spelled = (b"".join([side[t] for t in ids]) for side, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (array("I", a).tobytes(), array("I", b).tobytes()) if all(s == text.encode() for s in spelled) else None

    def whole(self, text: str) -> Ids | None:
        """Ids of a text, tokenised in one piece."""
        return self._checked(f" {text}", self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)) if text else None

    def _words(self, text: str) -> list[str]:
        """Words of a text; none if it can't be tokenised by words."""
        if not text or not self.by_word or text[0].isspace():
            return []
        if _SPACED.search(text):
            return [w[1:] if w[0] == " " else w for w in _CUT.split(f" {text}")]
        return text.replace("\n", " \n").split(" ")

    def ids(self, texts: list[str]) -> list[Ids | None]:
        """Ids of each text, or None where it is empty or its tokens don't spell it."""
        if len(self) > self.most_words:
            self.clear()
        split = [self._words(t) for t in texts]
        new = list(set().union(*split) - self.keys())
        for word, b in zip(new, self.b.encode(new, num_threads=1)):
            # Side B adds a space, which a word after a line break doesn't have.
            spaced, b = (word, b[1:]) if word[:1] == "\n" else (f" {word}", b)
            self[word] = self._checked(spaced, self._a_ids(spaced), b)
        out = []
        for text, words in zip(texts, split):
            found = [self[w] for w in words]
            a, b = zip(*found) if found and None not in found else ((), ())
            out.append((b"".join(a), b"".join(b)) if a else self.whole(text))
        return out


@lru_cache(maxsize=1)
def pair_tokenizer(byte_level: str, pieces: bytes) -> PairTokenizer:
    """The tokenizers of this process, so that the tasks it runs share the words they know."""
    return PairTokenizer(byte_level, pieces)


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs as numbers, which order them by part, then by B id, then by A id."""
    return ((b % PARTS << ID_BITS) + b // PARTS << ID_BITS) + a


class Alignment:
    """Aligned tokens of several texts, given the ids of both sides and the lengths of all tokens in bytes.

    Both sides of a text spell the same bytes, so the texts can be aligned in one row.  Every stretch between two
    neighbouring token ends, of whichever side, is one link.
    """

    def __init__(self, ids: list[Ids | None], a_length: np.ndarray, b_length: np.ndarray):
        self.vocabulary = max(len(a_length), len(b_length))
        a, b = (np.frombuffer(b"".join([i[side] for i in ids if i]), "<u4").astype(np.int64) for side in (0, 1))
        a_end, b_end = np.cumsum(a_length[a]), np.cumsum(b_length[b])
        ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        again = np.diff(ends, prepend=0) == 0  # both sides end a token here, so here ends a group
        groups, ends = ends[again], ends[~again]
        self.links = pair_codes(a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)])
        # Tokens in the order in which they are written: each group's A tokens, then its B tokens.
        a_group, b_group = np.searchsorted(groups, a_end), np.searchsorted(groups, b_end)
        a_before, b_before = np.searchsorted(a_end, groups, side="right"), np.append(0, np.searchsorted(b_end, groups, side="right"))
        self.written = np.empty(len(a) + len(b), np.int64)
        self.written[np.arange(len(a)) + b_before[a_group]] = 3 * a + np.where(np.diff(a_group, append=-1), 1, 0)
        self.written[np.arange(len(b)) + a_before[b_group]] = 3 * b + np.where(np.diff(b_group, append=-1), 2, 0)
        n_a, n_b = (np.array([len(i[side]) // 4 if i else 0 for i in ids], np.int64) for side in (0, 1))
        last = np.append(0, a_end)[np.cumsum(n_a)]  # where each text ends
        self.tokens = np.cumsum(n_a + n_b)
        self.numbers = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(np.searchsorted(groups, last, side="right"), prepend=0),
                        "n_links": np.diff(np.searchsorted(ends, last, side="right"), prepend=0)}

    def groups(self) -> Iterator[str]:
        """Each text's groups, written like ``a1,a2|b1;a3|b2,b3``."""
        low, names = 0, written_ids(self.vocabulary)
        for high in self.tokens.tolist():
            yield "".join(map(names.__getitem__, self.written[low:high].tolist()))[:-1]
            low = high


@lru_cache(maxsize=1)
def written_ids(vocabulary: int) -> list[str]:
    return [f"{number}{mark}" for number in range(vocabulary) for mark in ",|;"]


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers of 0 or more."""
    width = np.min_scalar_type(int(numbers.max(initial=0)))
    return width.char.encode() + zstandard.compress(numbers.astype(width).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), dtype=np.dtype(data[:1].decode())).astype(np.int64)


def spill(links: np.ndarray, size: np.ndarray) -> Iterator[dict]:
    """The runs of a stretch of documents, given the links of all and their number in each document.

    ``pairs`` and ``counts`` hold a run's pairs in order and how often each is linked;
    ``records`` the number of documents of each pair, ``places`` and ``times`` those documents and their links.
    """
    place_bits = 63 - 2 * ID_BITS - 5
    keys = links << place_bits | np.repeat(np.arange(len(size)), size)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(first, append=len(keys)), keys[first]
    codes, places = keys >> place_bits, keys & (1 << place_bits) - 1
    bounds = np.searchsorted(codes, np.arange(PARTS + 1) << 2 * ID_BITS)
    for part, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        if low < high:
            start = np.flatnonzero(np.diff(codes[low:high], prepend=-1))
            yield {"part": part, "pairs": pack(np.diff(codes[low:high][start], prepend=0)),
                   "counts": pack(np.add.reduceat(times[low:high], start)), "records": pack(np.diff(start, append=high - low)),
                   "places": pack(places[low:high]), "times": pack(times[low:high])}


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and counts of several runs in one: a heap yields the pairs in order, and equal ones are added up."""
    if len(runs) == 1:
        return runs[0]
    pairs, counts, last = [], [], -1
    for pair, times in heapq.merge(*(zip(p.tolist(), c.tolist()) for p, c in runs)):
        if pair == last:
            counts[-1] += times
        else:
            pairs.append(pair)
            counts.append(times)
            last = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def spilled(documents: DataFrame, byte_level_file: str, pieces_file: str, describe: Callable[[str], str]) -> DataFrame:
    """Rows of two kinds: documents (``part`` is NULL) with what is known of them alone, and runs."""
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        models = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    own = ["n_a", "n_b", "n_groups", "n_links"]
    of_runs = ["pairs", "counts", "records", "places", "times"]
    schema = pa.schema([("run", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in own),
                        ("groups", pa.string()), *((c, pa.binary()) for c in of_runs)])

    def rows(columns: dict, n: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, run = pair_tokenizer(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes, low = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy()), 0

            def reach(start: int, room: int) -> int:
                return max(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + room)), start + 1)

            while low < len(batch):
                high, at, aligned, groups = min(reach(low, STRETCH), len(batch)), low, [], []
                while at < high:
                    until = min(reach(at, STRETCH // 8), high)
                    ids = words.ids([t or "" for t in batch.column(1)[at:until].to_pylist()])
                    own, at = Alignment(ids, words.a_length, words.b_length), until
                    aligned.append((own.links, own.numbers))
                    groups += [describe(g) if i else "" for i, g in zip(ids, own.groups())]
                links, numbers = zip(*aligned)
                numbers = {c: np.concatenate([n[c] for n in numbers]) for c in own.numbers}
                yield rows({"run": np.full(high - low, run), "place": np.arange(high - low), "doc_id": batch.column(0)[low:high],
                            "groups": groups, **numbers}, high - low)
                runs = list(spill(np.concatenate(links), numbers["n_links"]))
                yield rows({"run": np.full(len(runs), run), **{c: [r[c] for r in runs] for c in ("part", *of_runs)}}, len(runs))
                low, run = high, run + 1

    types = ", ".join([*(f"{c} bigint" for c in own), "groups string", *(f"{c} binary" for c in of_runs)])
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenise, f"run bigint, part int, place bigint, doc_id bigint, {types}")


def total_counts(runs: DataFrame, n_runs: int, work: Workspace) -> DataFrame:
    """For each part, one list of pairs with their counts over all runs."""

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = merge_counts([(np.cumsum(unpack(p)), unpack(c)) for p, c in zip(rows["pairs"], rows["counts"])])
        return pd.DataFrame({"part": [key[0]], "run": [key[1]], "pairs": [pack(np.diff(pairs, prepend=0))], "counts": [pack(counts)]})

    merged, level = runs.select("part", "run", "pairs", "counts"), 0
    while n_runs > 1 or not level:
        n_runs, level = -(-n_runs // FAN_IN), level + 1
        group = F.pmod(F.xxhash64("run"), F.lit(max(n_runs, 1)))
        merged = work.save(merged.withColumn("run", group).groupBy("part", "run")
                           .applyInPandas(merge, "part int, run bigint, pairs binary, counts binary"), f"counts{level}")
    return merged


def document_sums(runs: DataFrame, totals: DataFrame, n_runs: int) -> DataFrame:
    """``n_best`` and ``count_sum`` of the document at each ``run`` and ``place``."""
    groups = max(-(-n_runs // FAN_IN), 1)

    def add(rows: pd.DataFrame, total: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(total):
            pairs, counts = np.cumsum(unpack(total["pairs"][0])), unpack(total["counts"][0])
            start = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))  # where the next B id begins
            highest = np.repeat(np.maximum.reduceat(counts, start), np.diff(start, append=len(pairs)))
        for run, *packed in rows[["run", "pairs", "records", "places", "times"]].itertuples(index=False):
            own, records, places, times = map(unpack, packed)
            at = np.repeat(np.searchsorted(pairs, np.cumsum(own)), records)
            best, added = np.zeros(places.max() + 1, np.int64), np.zeros(places.max() + 1, np.int64)
            np.add.at(best, places, times * (counts[at] == highest[at]))
            np.add.at(added, places, times * counts[at])
            out.append((run, best.tobytes(), added.tobytes()))
        return pd.DataFrame(out, columns=["run", "best", "added"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, max(map(len, rows["best"])) // 8), np.int64)
        for row, column in zip(sums, ("best", "added")):
            for data in rows[column]:
                row[:len(data) // 8] += np.frombuffer(data, np.int64)
        return pd.DataFrame({"run": rows["run"][0], "place": np.arange(sums.shape[1]), "n_best": sums[0], "count_sum": sums[1]})

    dealt = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("group"), "run", "pairs", "records", "places", "times")
    copies = totals.select("part", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("group"), "pairs", "counts")
    parts = dealt.groupBy("part", "group").cogroup(copies.groupBy("part", "group")).applyInPandas(add, "run bigint, best binary, added binary")
    return parts.groupBy("run").applyInPandas(join, "run bigint, place bigint, n_best bigint, count_sum bigint")


def align_documents(documents: DataFrame, byte_level_file: str, pieces_file: str, describe: Callable[[str], str] = str) -> DataFrame:
    """Token counts, groups, links and corpus-wide link counts of every row.

    Columns: doc_id, n_a, n_b, n_groups, n_links; n_best, the links that are the most frequent ones of their B
    id; count_sum, the sum of the links' counts; and groups: ``describe`` of ids like ``a1,a2|b1;a3|b2,b3``.

    Defined cases: NULL and empty texts, and texts that the tokens of either side don't spell exactly (such as those
    holding the character that side B writes for a space), have no tokens: zeros and an empty ``groups``.  Repeated
    rows count each; NULL doc_ids are kept; extra columns are ignored; an empty table gives no rows.
    """
    work = Workspace(documents.sparkSession, "token_alignment")
    stored = work.save(spilled(documents, byte_level_file, pieces_file, describe), "runs")
    runs, own = stored.where("part IS NOT NULL"), stored.where("part IS NULL")
    n_runs = runs.select("run").distinct().count()
    sums = document_sums(runs, total_counts(runs, n_runs, work), n_runs)
    added = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return own.join(sums, ["run", "place"], "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *added, "groups")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document; its groups are given by their checksum.  The folder of tokenizers defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"), lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")
