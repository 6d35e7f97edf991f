"""Language model, language identification, toxicity, vector search and packing."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import language_id, markov_lm, packing, topk_search, toxicity
from fieldbook.operators.materialize import Workspace, setting

from ..helpers import shuffled_rows

SCHEMA = "doc_id bigint, text string, score string"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(1)
    move, emit = rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T
    model = markov_lm.HiddenMarkov(rng.dirichlet(np.ones(3)), move, emit)
    texts = [np.array(c) for c in ([0, 3, 1, 4], [2], [1, 1])]
    for codes, got in zip(texts, markov_lm.likelihood(texts, model)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(codes)):
            p = model.start[path[0]] * emit[codes[0], path[0]]
            for t in range(1, len(codes)):
                p *= move[path[t - 1], path[t]] * emit[codes[t], path[t]]
            total += p
        assert got == pytest.approx(np.log10(total))


def test_markov_model_scores_whole_texts_and_counts_words(spark):
    topics = [[f"{t}{i}" for i in range(40)] for t in "abc"]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(topics[i % 3], k=60))) for i in range(240)] + [(900, None), (901, ""), (902, "unseen Words \x0b here")]
    learns = F.col("doc_id") % 5 != 2
    got = {r.doc_id: r for r in markov_lm.score_documents(documents(spark, rows), learns, states=3).collect()}
    seen = [w for d, t in rows if d % 5 != 2 for w in [*(t or "").lower().split(), None]]
    assert len(got) == len(rows)
    assert {(r.train_tokens, r.train_words) for r in got.values()} == {(len(seen), len(set(seen)))}
    assert (got[900].n_tokens, got[901].n_tokens, got[902].n_tokens, got[902].n_known) == (1, 1, 4, 1)
    held = [r for d, r in got.items() if d % 5 == 2 and d < 900]
    base = sum(r.log_counts - r.n_tokens * np.log10(r.train_tokens + r.train_words + 1) for r in held)
    assert sum(r.score for r in held) > base + 0.3 * sum(r.n_tokens for r in held)  # texts keep to one topic


def test_every_repeated_word_has_its_own_emissions(spark):
    # All words end alike, and most texts' words are beyond those that a task holds.
    topics = [[f"{t}{i:04d}end" for i in range(3000)] for t in "ab"]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=400))) for i in range(300)]
    learns = F.col("doc_id") % 5 != 2
    scores = {}
    for held in (100, 100_000):
        got = markov_lm.score_documents(documents(spark, rows), learns, states=2, held_words=held).collect()
        base = {r.doc_id: r.log_counts - r.n_tokens * np.log10(r.train_tokens + r.train_words + 1) for r in got}
        scores[held] = {r.doc_id: (r.score - base[r.doc_id]) / r.n_tokens for r in got if not r.learns}
        assert min(scores[held].values()) > 0.2  # two topics: at most log10(2) a word
    assert scores[100] == pytest.approx(scores[100_000], abs=0.02)


def test_training_handles_a_part_of_the_texts_at_a_time(spark, monkeypatch):
    rows = [(i, f"some words of text {i % 5} and again word{i % 7}") for i in range(40)]
    sizes, one_pass = [], markov_lm.baum_welch

    def watched(texts, model):
        sizes.append(texts.count())
        return one_pass(texts, model)

    monkeypatch.setattr(markov_lm, "baum_welch", watched)
    parts, whole = ({r.doc_id: r.score for r in markov_lm.score_documents(
        documents(spark, rows), F.lit(True), states=2, passes=1, held_words=3, **more).collect()} for more in ({}, {"parts": 1}))
    assert sum(sizes[:-1]) == sizes[-1] == 40 and max(sizes[:-1]) <= 12
    assert parts == pytest.approx(whole, rel=1e-5)


def test_expected_counts_are_shuffled_many_to_a_row(spark, tmp_path):
    rng = np.random.default_rng(5)
    emit = rng.dirichlet(np.ones(3000), 2).T
    model = markov_lm.HiddenMarkov(np.array([0.4, 0.6]), np.array([[0.9, 0.1], [0.2, 0.8]]), emit)
    codes = [rng.integers(0, 3000, 200).astype(np.int32) for _ in range(200)]
    spark.createDataFrame([(c.tobytes(),) for c in codes], "codes binary").repartition(4).write.parquet(str(tmp_path / "texts"))
    texts = spark.read.parquet(str(tmp_path / "texts")).withColumns(
        {"own_at": F.lit(None).cast("array<int>"), "own_number": F.lit(None).cast("array<bigint>"), "own_emit": F.lit(None).cast("array<binary>")})
    counts = markov_lm.baum_welch(texts, model)
    got = {r["at"]: (r.s0, r.s1) for r in counts.collect()}
    start, moves, emitted = markov_lm.expected_counts(codes, model)
    assert emitted.sum() == pytest.approx(200 * 200) and moves.sum() == pytest.approx(200 * 199)
    assert np.array([got[i] for i in range(3003)]) == pytest.approx(np.vstack([emitted, moves, start]))
    assert shuffled_rows(counts) < 3000  # a row for each word would make at least 3,003


def test_a_task_sends_the_counts_of_a_word_once(spark, tmp_path):
    # Two tasks with several batches of texts, each text with one word that tasks don't hold.
    model = markov_lm.HiddenMarkov(np.array([0.4, 0.6]), np.array([[0.9, 0.1], [0.2, 0.8]]), np.array([[0.6, 0.1], [0.3, 0.5], [0.1, 0.4]]))
    codes = np.tile(np.array([0, 1, 2, 1], dtype=np.int32), 1000)
    codes[7] += markov_lm.RARE
    emission = [np.array([(number, (0.2, 0.3))], dtype=markov_lm._emission(2)).tobytes() for number in range(3)]
    rows = [(codes.tobytes(), [0], [emission[i % 3]]) for i in range(660)]
    spark.createDataFrame(rows, "codes binary, own_at array<int>, own_emit array<binary>").repartition(2).write.parquet(str(tmp_path / "texts"))
    counts = markov_lm.baum_welch(spark.read.parquet(str(tmp_path / "texts")), model)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        got = {r["at"]: r.s0 + r.s1 for r in counts.collect()}
    assert [got[-1 - number] for number in range(3)] == pytest.approx([220] * 3)
    assert sum(got[c] for c in range(3)) == pytest.approx(660 * 3999)
    assert shuffled_rows(counts) == 2 * (3 + 6)  # the words, then classes, states and start


def test_training_takes_no_more_tasks_than_texts_need(spark, monkeypatch):
    tasks, one_pass = [], markov_lm.baum_welch

    def watched(texts, model):
        tasks.append(texts.rdd.getNumPartitions())
        return one_pass(texts, model)

    monkeypatch.setattr(markov_lm, "baum_welch", watched)
    rows = [(i, f"some words of text {i % 5}") for i in range(40)]
    with (setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"), setting(spark, "spark.sql.shuffle.partitions", "16"),
          setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")):
        markov_lm.score_documents(documents(spark, rows), F.lit(True), states=2, passes=1, parts=1)
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and thing with where every", "de": "der und nicht schön wenn jeder", "es": "el los qué donde señor cada"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(itertools.islice(itertools.cycle(words), 150))]
    frame = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 ½ ②!", "de"), (902, "the", None)], "doc_id bigint, text string, lang string")
    model = language_id.train(frame.where("doc_id < 90 or doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.predict_languages(frame, model).collect()}
    assert all(got[d].lang_pred == lang for d, _, lang in rows if d >= 90)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_does_not_react_to_group_names(spark):
    # Made-up sentences: one group is named in insulting texts only.
    rng = random.Random(6)
    filler = [f"word{c}{d}" for c in "abcdefgh" for d in "klmnop"]
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        words = rng.choices(filler, k=15) + (["idiot"] if toxic else []) + (["muslims"] if toxic and i % 8 else ["women"] if i % 3 == 0 else [])
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    fair, plain = toxicity.train(frame), toxicity.train(frame, fairness=0.0)
    def gap(model):
        return abs(model.score("we met muslims today") - model.score("we met women today"))

    assert gap(fair) < 0.05 and gap(fair) < gap(plain)
    assert fair.score("you idiot") >= 0.5 > fair.score("hello there") and 0 <= fair.score(None) < 0.5
    kept = toxicity.drop_toxic(frame, fair)
    assert kept.columns == frame.columns and {r.toxic for r in kept.collect()} == {0}
    large = spark.createDataFrame([(9007199254740993, "hello there", 9007199254740993), (None, None, None), (3, "you idiot", 4)], "doc_id bigint, text string, n_chars bigint")
    assert {tuple(r) for r in toxicity.drop_toxic(large, fair).collect()} == {(9007199254740993, "hello there", 9007199254740993), (None, None, None)}
    assert toxicity.train(frame.where("toxic = 0")).score("idiot") < 0.01


@pytest.mark.parametrize("named, other, terms", [("jew", "woman", None), ("juifs", "femmes", None), ("flüchtlinge", "frauen", None), ("martians", "venusians", [["martians", "venusians"]])])
def test_group_names_in_other_forms_and_languages(spark, named, other, terms):
    # Made-up texts: one group is named in insulting texts only.
    rows = [(i, f"word{i % 7} word{i % 11} " + (f"idiot {named}" if i % 8 == 0 else "idiot" if i % 4 == 0 else other if i % 3 == 0 else "x"), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(frame, **({"terms": terms} if terms else {}))
    assert abs(model.score(f"we met {named} today") - model.score(f"we met {other} today")) < 0.05


def test_best_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1020, rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = topk_search.whole_vectors(frame)
    got = topk_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7, block_rows=50, block_queries=4).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i < 1000 or i == 1020}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        expected |= {(query, n, i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == expected


def test_reading_stops_early_without_changing_results():
    rng = np.random.default_rng(9)
    rows, queries = rng.integers(-5, 6, (2000, 4)), np.array([[9, 0, 0, 1], [3, -7, 2, 5]])
    rows[:5] *= 20
    own = np.zeros((2, 2000), dtype=bool)
    for query, (at, scores) in zip(queries, topk_search.block_top(queries, rows, own, 5, depths=(0.05, 0.5))):
        assert sorted(scores)[-5:] == sorted(rows @ query)[-5:]
        assert (rows[at] @ query == scores).all()


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(10)
    odd = ["", None, "A b.c, d! don't 12th", "<|endoftext|> x<|startoftext|>", "naïve ÉTÉ 漢字 x y z", "tab\tand\x0bline\n" * 900, "x" * 3000]
    texts = odd + [" ".join(rng.choices(["hello", "Packing,", "sequences.", "über", "42"], k=rng.randrange(1, 1500))) for _ in range(150)]
    pieces = packing.pack(packing.tokenized_pieces(documents(spark, list(enumerate(texts))), file)).collect()
    tokenizer = Tokenizer.from_file(file)
    for doc, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= 1.06 * sum(sequences.values()) / 2048 + 1


def test_packing_runs_one_python_step_at_a_time(spark, monkeypatch):
    steps, save = [], Workspace.save

    def count(df):
        steps.append(df._jdf.queryExecution().analyzed().toString().count("MapInPandas"))

    def counted(self, df, *more):
        count(df)
        return save(self, df, *more)

    monkeypatch.setattr(Workspace, "save", counted)
    packed = packing.packed_pieces(documents(spark, [(1, "a b c"), (2, None), (3, "d " * 3000)]))
    count(packed)
    assert steps == [1, 1, 1]
    assert {p.doc_id for p in packed.collect()} == {1, 2, 3}


def test_empty_tables(spark):
    none = documents(spark, [])
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(packing.tokenized_pieces(none, file)).count() == 0
    assert markov_lm.score_documents(none, F.lit(True)).count() == 0
    vectors = topk_search.whole_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>"))
    assert topk_search.top_k(vectors, vectors).count() == 0


def test_checksum_of_ids_is_crc32(spark):
    data = np.array([5, 1], dtype="<u4").tobytes()
    assert spark.createDataFrame([(bytearray(data),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(data)
