"""Hidden Markov language model: Baum-Welch training and exact text likelihood.

Latent states emit words.  Every word that the training texts hold at least
``least`` times has its own probability in each state, however many such words
there are.  Rarer words share classes by their last letters, and a class emits
its words in proportion to their counts.

1. The words of all training texts are counted: within each task, then by a
   shuffle on the word.
2. Texts are stored once as class numbers.  Each task holds the most frequent
   words; the others are joined with the vocabulary.  No frequent word takes part
   in that join.
3. Each Baum-Welch pass runs over all training texts, as sequences of at most
   ``stretch`` tokens.  Tasks return expected counts by word and state, many
   words to a row, which are summed after a shuffle.  Probabilities of the words
   that tasks don't hold stay in a table, which is joined with the texts for the
   next pass.  States start from clusters of a bounded sample of texts.
4. The scaled forward recursion gives the exact likelihood of each whole text.

Tokens are words between ASCII white space, A-Z in lower case, and one end token
for each text.  A word that no training text holds counts as the unseen word of
its class.

Defined cases: a NULL or empty text is the end token alone; repeated rows count
and are scored each; without training texts all words are unseen; extra columns
are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import id_bucket, table
from fieldbook.llm.sampling import bounded_sample
from fieldbook.operators.materialize import Workspace

END = b""  # no word is empty
RARE = 1 << 20  # added to the class of each word that tasks don't hold


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


@dataclass
class Classes:
    """Classes of the words that tasks hold: one for each with ``least`` occurrences, then ``shared`` by ending, then the end token."""

    frequent: dict[bytes, int]  # by falling count
    counts: np.ndarray
    least: int = 5
    shared: int = 2048

    def __post_init__(self):
        self.own = int((self.counts >= self.least).sum())
        self.total = self.own + self.shared + 1

    def of(self, word: bytes) -> int:
        number = self.frequent.get(word, self.own)
        return self.total - 1 if word == END else number if number < self.own else self.own + zlib.crc32(word[-3:]) % self.shared

    def by_number(self) -> np.ndarray:
        return np.array([self.of(w) for w in self.frequent], dtype=np.int32)


@dataclass
class HiddenMarkov:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by class, by state


def _time_major(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sequences laid end to end and sorted by falling length: tokens in order of time, and sequences alive at each time."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    return np.concatenate([starts[:n] + t for t, n in enumerate(alive)]), alive


def likelihood(codes: list[np.ndarray], model: HiddenMarkov) -> np.ndarray:
    """log10 probability of each sequence of classes by the scaled forward recursion."""
    order = sorted(range(len(codes)), key=lambda i: -len(codes[i]))
    lengths = np.array([len(codes[i]) for i in order])
    flat = np.concatenate([codes[i] for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    total, state = np.zeros(len(codes)), np.tile(model.start, (len(codes), 1))
    for t, n in enumerate(alive):
        state = (state[:n] @ model.move if t else state) * model.emit[flat[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(codes))
    out[order] = total
    return out


def expected_counts(codes: list[np.ndarray], model: HiddenMarkov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences (one forward and one backward pass)."""
    codes = sorted(codes, key=len, reverse=True)
    at, alive = _time_major(np.array([len(c) for c in codes]))
    flat = np.concatenate(codes)[at]
    seen, ends, states = model.emit[flat], np.cumsum(alive), len(model.start)
    begins = ends - alive
    forward, scale = np.empty_like(seen), np.empty(len(seen))
    for t, (a, b) in enumerate(zip(begins, ends)):
        now = seen[a:b] * (forward[begins[t - 1]:begins[t - 1] + b - a] @ model.move if t else model.start)
        scale[a:b] = now @ np.ones(states)
        np.divide(now, scale[a:b, None], out=forward[a:b])
    backward, moves = np.ones_like(seen), np.zeros_like(model.move)
    seen /= scale[:, None]
    for t in range(len(alive) - 1, 0, -1):
        a, b, before = begins[t], ends[t], begins[t - 1]
        later = seen[a:b] * backward[a:b]
        moves += forward[before:before + b - a].T @ later
        np.matmul(later, model.move.T, out=backward[before:before + b - a])
    share = np.multiply(forward, backward, out=backward)
    cells = flat[:, None] * np.int64(states) + np.arange(states)
    emitted = np.bincount(cells.ravel(), share.ravel(), model.emit.size).reshape(-1, states)
    return share[:alive[0]].sum(axis=0), moves * model.move, emitted


@dataclass
class Smoothing:
    """Emissions from expected counts: each row gets one more occurrence, dealt by the states' sizes, and 20 are dealt by usual shares."""

    sizes: np.ndarray  # expected tokens by state
    rows: int  # classes and words with an emission

    @property
    def one(self) -> np.ndarray:
        return (self.sizes + 1) / (self.sizes + 1).sum()

    @property
    def whole(self) -> np.ndarray:
        return self.sizes + self.rows * self.one + 20

    def emissions(self, emitted: np.ndarray, usual: np.ndarray) -> np.ndarray:
        return (emitted + self.one + 20 * usual[:, None]) / self.whole


def updated(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray, usual: np.ndarray, smoothing: Smoothing) -> HiddenMarkov:
    """The model of expected counts; ``usual`` is the share of each class."""
    return HiddenMarkov((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True), smoothing.emissions(emitted, usual))


def first_model(codes: list[np.ndarray], usual: np.ndarray, states: int, columns: int = 10_240) -> HiddenMarkov:
    """Start states from clusters of texts by their classes, which are folded into ``columns`` to compare texts."""
    rows = np.stack([np.bincount(c % columns, minlength=columns) for c in codes]).astype(np.float32) if codes else np.zeros((1, columns), np.float32)
    x = np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))
    middle = x[[0]]
    while len(middle) < states:  # the text farthest from all clusters begins the next
        middle = np.vstack([middle, x[(x @ middle.T).max(axis=1).argmin()]])
    for _ in range(15):
        near = (x @ middle.T).argmax(axis=1)
        middle = np.stack([x[near == k].sum(axis=0) if (near == k).any() else middle[k] for k in range(states)])
        middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)
    emitted = np.zeros((len(usual), states))
    for code, k in zip(codes, near):
        np.add.at(emitted[:, k], code, 1)
    stay = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(stay, 0.98)
    return updated(np.bincount(near, minlength=states), 1000 * stay, emitted, usual, Smoothing(emitted.sum(axis=0), len(usual)))


def _grouped(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Join batches until they hold ``most`` tokens or so."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["codes"].str.len().sum()) // 4
        if size >= most:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def count_words(documents: DataFrame, most_words: int = 500_000) -> DataFrame:
    """word and n over all texts, end tokens included; tasks add up before the shuffle."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > most_words:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
            seen[END] += len(batch)
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return documents.select(F.col("text").cast("binary")).mapInPandas(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(vocabulary: DataFrame, most: int = 100_000, least: int = 5) -> Classes:
    """At most ``most`` of the words with the highest counts, most frequent first."""
    level = F.floor(F.log2("n") * 16).cast("int")
    sizes = sorted(((r[0], r[1]) for r in vocabulary.groupBy(level).count().collect()), reverse=True)  # under 1,024 rows
    lowest, held = 1 << 30, 0
    for at, size in sizes:
        if held + size > most:
            break
        lowest, held = at, held + size
    rows = vocabulary.where((level >= lowest) & (F.length("word") > 0)).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Classes({bytes(w): i for i, w in enumerate(rows["word"])}, rows["n"].to_numpy(dtype=np.float64), least)


def encode_texts(documents: DataFrame, learns: Column, classes: Classes, ends: int) -> DataFrame:
    """Texts as class numbers, with what the counts of frequent words add and the list of rare words."""
    shared = documents.sparkSession.sparkContext.broadcast((classes, classes.by_number(), np.log10(classes.counts + 1)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, by_number, logs = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [tokens(text) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(words) for words in texts], dtype=np.int64)
            words, of = list(chain.from_iterable(texts)), np.repeat(np.arange(len(texts)), sizes)
            number = np.fromiter(map(classes.frequent.get, words, repeat(-1)), np.int64, len(words))
            known = number >= 0
            rare = list(compress(words, (~known).tolist()))
            code = np.empty(len(words), dtype=np.int32)
            code[known] = by_number[number[known]]
            code[~known] = RARE + classes.own + np.fromiter((zlib.crc32(w[-3:]) for w in rare), np.int64, len(rare)) % classes.shared
            code = np.insert(code, np.cumsum(sizes), classes.total - 1)
            found = np.bincount(of[known], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), batch.column("learns"), pa.array(sizes + 1), pa.array(found + (ends > 0)),
                pa.array(np.bincount(of[known], logs[number[known]], len(texts)) + np.log10(ends + 1)),
                pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(_offsets(4 * (sizes + 1))), pa.py_buffer(code)]),
                pa.ListArray.from_arrays(pa.array(_offsets(sizes - found)), pa.array(rare, pa.binary()))],
                ["row", "doc_id", "learns", "n_tokens", "known", "log_counts", "codes", "rare"])
            row += len(texts)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), learns.alias("learns")).mapInArrow(
        encoded, "row bigint, doc_id bigint, learns boolean, n_tokens bigint, known bigint, log_counts double, codes binary, rare array<binary>")


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _emission(states: int) -> np.dtype:
    return np.dtype([("number", "<i8"), ("by_state", "<f4", (states,))])


def packed_emissions(words: DataFrame, states: int, by_state: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """number, and as bytes number and the probabilities that ``by_state`` gives for the word."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            emissions = np.empty(len(batch), dtype=_emission(states))
            emissions["number"], emissions["by_state"] = batch["number"], by_state(batch)
            yield pd.DataFrame({"number": batch["number"], "emit": [e.tobytes() for e in emissions]})

    return words.mapInPandas(packed, "number bigint, emit binary")


def with_emissions(texts: DataFrame, rare: DataFrame, emissions: DataFrame) -> DataFrame:
    """``texts`` with the emissions of their own words that tasks don't hold, and their places among the text's rare words."""
    # Dealing out plain rows is cheaper than dealing out lists of one or two, which a grouping alone would do.
    found = (rare.join(emissions.hint("shuffle_hash"), "number").select("row", "at", "emit").repartition("row")
             .groupBy("row").agg(F.collect_list(F.struct("at", "emit")).alias("own")))
    return texts.join(found, "row", "left").select(*texts.columns, F.col("own.at").alias("own_at"), F.col("own.emit").alias("own_emit"))


def with_own_rows(batch: pd.DataFrame, model: HiddenMarkov) -> tuple[list[np.ndarray], HiddenMarkov, np.ndarray]:
    """The batch's texts, the model with a further row for each word that came with them, and these words' numbers."""
    ends = np.cumsum(batch["codes"].str.len().to_numpy() // 4)
    flat = np.frombuffer(b"".join(batch["codes"]), dtype=np.int32)
    places = np.flatnonzero(flat >= RARE)
    flat = flat & (RARE - 1)
    first = np.searchsorted(places, np.concatenate([[0], ends[:-1]]))
    own = [(a + f, e) for a, e, f in zip(batch["own_at"], batch["own_emit"], first) if a is not None]
    emissions = np.frombuffer(b"".join(chain.from_iterable(e for _, e in own)), dtype=_emission(len(model.start)))
    numbers, one, back = np.unique(emissions["number"], return_index=True, return_inverse=True)
    if own:
        flat[places[np.concatenate([a for a, _ in own])]] = len(model.emit) + back
    return np.split(flat, ends[:-1]), replace(model, emit=np.vstack([model.emit, emissions["by_state"][one]])), numbers


def _summed(at: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by state, added up for each value of ``at``."""
    keys, back = np.unique(np.concatenate(at), return_inverse=True)
    rows = np.concatenate(counts)
    return keys, np.stack([np.bincount(back, rows[:, k], len(keys)) for k in range(rows.shape[1])], axis=1)


def baum_welch(texts: DataFrame, model: HiddenMarkov, stretch: int = 256, blocks: int = 256) -> DataFrame:
    """Expected counts by state of one pass over ``texts``.

    ``at`` is a class, then the states moved from, then the start; -1 - number for a word that tasks don't hold.
    Nearly every task has counts for every class, so they are shuffled in ``blocks`` and not one by one.
    A task adds up the counts of the other words too, and passes them on whenever they outgrow twice the classes.
    """
    states, classes = len(model.start), len(model.emit)
    names = [f"s{k}" for k in range(states)]

    def in_blocks(at: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        order = np.argsort(at % blocks, kind="stable")
        used, first = np.unique(at[order] % blocks, return_index=True)
        return pd.DataFrame({"block": used, "at": [a.tobytes() for a in np.split(at[order], first[1:])][:len(used)],
                             "counts": [c.tobytes() for c in np.split(counts[order], first[1:])][:len(used)]})

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((classes + states + 1, states))
        words, sums = np.zeros(0, np.int64), np.zeros((0, states))
        for batch in _grouped(batches, 400_000):
            codes, own, numbers = with_own_rows(batch, model)
            further = np.zeros((len(numbers), states))
            pieces = [c[i:i + stretch] for c in codes for i in range(0, len(c), stretch)]
            for part in range(0, len(pieces), 800):  # a pass holds five numbers for each token and state
                start, moves, emitted = expected_counts(pieces[part:part + 800], own)
                total[:classes] += emitted[:classes]
                total[classes:] += np.vstack([moves, start])
                further += emitted[classes:]
            words, sums = _summed([words, numbers], [sums, further])
            if len(words) > 2 * classes:
                yield in_blocks(-1 - words, sums)
                words, sums = words[:0], sums[:0]
        yield in_blocks(-1 - words, sums)
        used = np.flatnonzero(total.any(axis=1))
        yield in_blocks(used, total[used])

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, counts, distinct = [np.zeros(0, np.int64)], [np.zeros((0, states))], 0
        for batch in batches:
            at.append(np.frombuffer(b"".join(batch["at"]), dtype=np.int64))
            counts.append(np.frombuffer(b"".join(batch["counts"])).reshape(-1, states))
            if sum(map(len, at)) > 2 * distinct + 500_000:
                at, counts = ([x] for x in _summed(at, counts))
                distinct = len(at[0])
        keys, sums = _summed(at, counts)
        yield pd.DataFrame({"at": keys} | {n: sums[:, k] for k, n in enumerate(names)})

    rows = texts.select("codes", "own_at", "own_emit").mapInPandas(expected, "block int, at binary, counts binary")
    return rows.repartition("block").mapInPandas(added, "at bigint, " + ", ".join(f"{n} double" for n in names))


def score_documents(documents: DataFrame, learns: Column, states: int = 8, passes: int = 3, sample_rows: int = 1000,
                    held_words: int = 100_000, least: int = 5, parts: int = 4) -> DataFrame:
    """Train on the documents for which ``learns`` holds and score all.

    Words with ``least`` occurrences have their own emissions; ``held_words`` only
    bounds how many of them each task holds, the others being joined.  Every pass
    covers all texts, one of ``parts`` after the other, so that only a part's
    words and expected counts take room on the disks at a time.

    Returns doc_id, learns, n_tokens, n_known, train_tokens, train_words, log_counts
    (sum of log10(count + 1) over the tokens) and score (log10 probability).
    """
    work = Workspace(documents.sparkSession, "markov-lm")
    vocabulary = work.save(count_words(documents.where(learns)).withColumn("number", F.monotonically_increasing_id()), "vocabulary")
    end_row, sums = vocabulary.where(F.length("word") == 0).first(), vocabulary.agg(F.sum("n"), F.count("*")).first()
    ends, train_tokens, train_words = end_row["n"] if end_row else 0, sums[0] or 0, sums[1]
    classes = frequent_words(vocabulary, held_words, least)
    texts = work.save(encode_texts(documents, learns, classes, ends), "texts")
    rare = work.save(texts.select("row", "learns", F.posexplode("rare").alias("at", "word")).join(vocabulary.hint("shuffle_hash"), "word").drop("word"), "rare")

    shared = documents.sparkSession.sparkContext.broadcast(classes)

    def massed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        total = np.zeros((known.total + 1, 2))  # the last row is for words with emissions that tasks don't hold
        for batch in batches:
            n = batch["n"].to_numpy()
            at = np.array([known.of(bytes(w)) for w in batch["word"]], dtype=np.int64)
            at[(at >= known.own) & (at < known.total - 1) & (n >= known.least)] = known.total
            total += np.stack([np.bincount(at, n + 1, len(total)), np.bincount(at, minlength=len(total))], axis=1)
        yield pd.DataFrame({"at": np.arange(len(total)), "mass": total[:, 0], "words": total[:, 1]})

    got = vocabulary.mapInPandas(massed, "at int, mass double, words double").groupBy("at").agg(F.sum("mass").alias("mass"), F.sum("words").alias("words")).toPandas()
    mass, words = np.zeros(classes.total + 1), np.zeros(classes.total + 1)
    mass[got["at"]], words[got["at"]] = got["mass"], got["words"]
    mass[classes.own:-2] += 1  # for the unseen word
    mass[-2] = ends + 1
    everything, rows, mass = mass.sum(), classes.total + int(words[-1]), mass[:-1]
    usual = mass / everything

    learning = texts.where("learns").select("row", "codes")
    sample = [np.frombuffer(c, dtype=np.int32) % RARE for c in bounded_sample(learning, "row", sample_rows).toPandas().sort_values("row")["codes"]]
    model = first_model(sample, usual, states)
    own = rare.where(F.col("n") >= least)
    emissions = work.save(packed_emissions(vocabulary.where(F.col("n") >= least).select("number", "n"), states,
                                           lambda words: np.repeat(words[["n"]].to_numpy() / everything, states, axis=1)), "emissions-0")
    names = [f"s{k}" for k in range(states)]
    # Each task of a pass sends counts for most classes, however few texts it has: 40 tokens for each class make up for that.
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, -(-train_tokens // (40 * classes.total * parts)))
    for turn in range(passes):
        done = [f"counts-{turn}-{part}" for part in range(parts)]
        for part, name in enumerate(done):
            mine = F.col("row") % parts == part
            found = with_emissions(learning.where(mine), own.where(mine & F.col("learns")).select("row", "at", "number"), emissions)
            work.save(baum_welch(found.coalesce(tasks), model), name)
        counts = work.save(reduce(DataFrame.unionByName, map(work.read, done)).groupBy("at").agg(*[F.sum(n).alias(n) for n in names]), f"counts-{turn}")
        work.drop(*done, *([f"counts-{turn - 1}"] if turn else []))
        held = counts.where("at >= 0").toPandas()  # one row for each class and state
        total = np.zeros((classes.total + states + 1, states))
        total[held["at"]] = held[names].to_numpy()
        further = counts.where("at < 0")
        sizes = total[:classes.total].sum(axis=0) + np.array([x or 0 for x in further.agg(*[F.sum(n) for n in names]).first()])
        smoothing = Smoothing(sizes, rows)
        model = updated(total[-1], total[-states - 1:-1], total[:classes.total], usual, smoothing)

        def by_state(words: pd.DataFrame, smoothing: Smoothing = smoothing, last: bool = turn == passes - 1) -> np.ndarray:
            counts = words[names].to_numpy()
            n = np.round(counts.sum(axis=1)) + 1  # a word's expected counts add up to its count
            return smoothing.emissions(counts, n / everything) / (n[:, None] if last else 1)

        emissions = work.save(packed_emissions(further.select((-1 - F.col("at")).alias("number"), *names), states, by_state), f"emissions-{turn + 1}")
        work.drop(f"emissions-{turn}")
    final = replace(model, emit=model.emit / mass[:, None])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _grouped(batches, 2_000_000):
            codes, own, _ = with_own_rows(batch, final)
            yield pd.DataFrame({"row": batch["row"], "likelihood": likelihood(codes, own)})

    value = reduce(DataFrame.unionByName, [
        work.save(with_emissions(texts.where(mine).select("row", "codes"), own.where(mine).select("row", "at", "number"), emissions).mapInPandas(
            scored, "row bigint, likelihood double"), f"likelihood-{part}")
        for part in range(parts) for mine in [F.col("row") % parts == part]])
    logs = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return texts.drop("codes", "rare").join(value, "row").join(logs, "row", "left").select(
        "doc_id", "learns", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), F.lit(train_words).cast("bigint").alias("train_words"),
        log_counts.alias("log_counts"), (F.col("likelihood") + log_counts).alias("score"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under the Markov model and under single-word counts, learned without the held-out seventh."""
    found = score_documents(table(spark, tables_dir, "documents"), id_bucket(F.col("doc_id"), 7) != 2)
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("train_words") + 1)
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")
