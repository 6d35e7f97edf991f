"""Token files: exact round trip, random access in place, odd rows."""

import os
import sys
import zlib

import numpy as np
import pytest

from fieldbook.llm import token_files
from fieldbook.llm.word_tokens import WordTokenizer, word_tokenizer
from fieldbook.operators.materialize import Workspace


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file)


def plain_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_known_words_give_the_tokenizers_ids(tokenizer, tokenizer_file):
    texts = ["It's a TEST, don't!! x² ½ 12ab", "É Straßé İstanbul ῼ <|endoftext|> <|ENDOFTEXT|>", "a b\x1cc \x85 d", "", "***", "naïve,, naïve", "é_ ½. word_^ o'clock. ß-"]
    words = word_tokenizer(open(tokenizer_file, encoding="utf-8").read())
    for text, ids in zip(texts * 2, words.encode(texts * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(tokenizer, text)[:-1]


def test_a_new_word_takes_few_calls(tokenizer, tokenizer_file):
    words, calls = WordTokenizer(open(tokenizer_file, encoding="utf-8").read()), []
    text = " ".join(f"{a}{b}new{c}" for a in "bcdfgh" for b in "aeiou" for c in ("", "ing"))
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event.endswith("call") else None)
    found = list(words.encode([text]))
    sys.setprofile(None)
    assert np.frombuffer(found[0], "<u4").tolist() == plain_ids(tokenizer, text)[:-1]
    assert len(calls) < 12 * len(text.split())


def test_a_process_keeps_the_words_in_use_only(tokenizer, tokenizer_file):
    words = WordTokenizer(open(tokenizer_file, encoding="utf-8").read(), most_words=100)
    texts = [f"usual word{i} other{i}" for i in range(200)]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(tokenizer, text)[:-1]
    assert len(words) + len(words.older) <= 110 and b"usual" in words and b"word0" not in words.older


def test_documents_come_back_from_the_files(spark, tokenizer, tokenizer_file):
    long_text = "many words " * 700_000  # longer than a batch of sequences
    rows = [(7, "A first text."), (3, None), (12, ""), (5, long_text), (None, "No id"), (9007199254740993, "large id"), (-4, "x")]
    docs = spark.createDataFrame([(d, t, "extra") for d, t in rows], "doc_id bigint, text string, part string")
    work = Workspace(spark, "files_test")
    files = work.save(token_files.write_token_files(docs, f"{work.root}/out", tokenizer_file), "list")
    got = {r.doc_id: r for r in token_files.read_documents(files).collect()}
    start = 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain_ids(tokenizer, text)
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert len(got) == len(rows) and sum(r.n_tokens for r in files.collect()) == start


def test_sequences_are_views_of_the_file(tmp_path):
    path, rng = tmp_path / "one.arrow", np.random.default_rng(0)
    texts = [rng.integers(0, 50_000, n) for n in (1, 8, 15, 4000, 3, 64)]
    with open(path, "wb") as sink:
        writer = token_files.TokenFileWriter(sink, 8, np.uint16)
        for doc, ids in enumerate(texts):
            writer.add(doc, ids)
        writer.close()
    file, whole = token_files.TokenFile(str(path)), np.concatenate(texts)
    assert len(file) == -(-len(whole) // 8)
    low = file.source.read_buffer(file.source.size()).address
    for number in (0, 255, 256, 300, len(file) - 1):
        ids, mask = file.sequence(number)
        assert ids[mask.to_numpy(zero_copy_only=False)].tolist() == whole[8 * number:8 * number + 8].tolist()
        assert len(ids) == len(mask) == 8
        for address in (ids.__array_interface__["data"][0], mask.buffers()[1].address):
            assert low <= address < low + file.source.size()  # no copy
    assert [(d, n) for d, _, n, _ in file.documents()] == [(d, len(t)) for d, t in enumerate(texts)]


def test_repeated_rows_and_empty_tables(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "same")] * 40 + [(1, "other")], "doc_id bigint, text string")
    work = Workspace(spark, "files_test")
    for n, rows in enumerate((docs, docs.limit(0))):
        files = work.save(token_files.write_token_files(rows, f"{work.root}/{n}", tokenizer_file), f"list{n}")
        got = sorted((r.start, r.n_tokens) for r in token_files.read_documents(files).collect())
        assert len(got) == rows.count()
        assert all(a + n == b for (a, n), (b, _) in zip(got, got[1:]))
