"""Alignment of two tokenizers against a plain version that compares all tokens and counts in memory."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from fieldbook.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return token_alignment.PairTokenizer(a.read(), b.read())


def ranges(tokens, spelled):
    ends = np.cumsum([0, *(len(spelled[t]) for t in tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain(tokenizer, text):
    """Groups and links of a text, or None."""
    a = tokenizer.a.encode(f" {text}", add_special_tokens=False).ids
    b = tokenizer.b.encode(text or "")
    whole = [b"".join(tokenizer.a_bytes[t] for t in a), b"".join(tokenizer.b_bytes[t] for t in b)]
    if not text or whole != [f" {text}".encode()] * 2:
        return None
    own_a, own_b = ranges(a, tokenizer.a_bytes), ranges(b, tokenizer.b_bytes)
    links = [(x, y) for x, (s, e) in zip(a, own_a) for y, (u, v) in zip(b, own_b) if s < v and u < e]
    cuts = sorted({e for _, e in own_a} & {e for _, e in own_b})
    groups = [f"{','.join(str(x) for x, (_, e) in zip(a, own_a) if low < e <= high)}|{','.join(str(y) for y, (_, e) in zip(b, own_b) if low < e <= high)}"
              for low, high in zip([0, *cuts], cuts)]
    return len(a), len(b), groups, links


def made_up_texts(n):
    rng = random.Random(5)
    parts = ["word", "the", "Cat,", "naïve", "日本語", "x▁y", "<s>", "<|endoftext|>", "<0x41>", "á", "don't", "12.5", "\x1c", " ", "🙂", "ﬁ", "\0", "É"]
    spaces = [" "] * 12 + ["\n"] * 3 + ["  ", "\n\n", "\t", " \n", "\r\n", "   "]
    texts = ["".join(rng.choice(parts[:10 if i % 2 else 5]) + rng.choice(spaces) for _ in range(rng.randint(1, 12))) for i in range(n)]
    return texts + [rng.choice(spaces) + t.strip() for t in texts[:n // 4]] + [p + "." for p in parts] + [None, "", " ", "\n", "▁"]


def test_texts_are_aligned_by_words_as_in_one_piece(tokenizer):
    assert tokenizer.by_word
    texts = made_up_texts(1500)
    ids = tokenizer.ids([t or "" for t in texts])
    aligned = token_alignment.Alignment(ids, tokenizer.a_length, tokenizer.b_length)
    links, numbers = aligned.links.tolist(), zip(*(n.tolist() for n in aligned.numbers.values()))
    for text, own, counts, groups in zip(texts, ids, numbers, aligned.groups()):
        expected = plain(tokenizer, text)
        assert (own is None) == (expected is None), text
        n_a, n_b, wanted, pairs = expected or (0, 0, [], [])
        assert counts == (n_a, n_b, len(wanted), len(pairs)), text
        assert groups == ";".join(wanted)
        assert links[:len(pairs)] == [int(token_alignment.pair_codes(*p)) for p in pairs]
        del links[:len(pairs)]
    assert not links and sum(i is not None for i in ids) > 1000


@pytest.mark.parametrize("fan_in, stretch", [(256, 8 << 20), (3, 400)])
def test_counts_over_the_whole_corpus(spark, files, tokenizer, monkeypatch, fan_in, stretch):
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)  # the smaller value takes several levels
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    texts = made_up_texts(300) + ["the same text"] * 3 + ["word the " * 600]
    rows = [(9007199254740993 + i if i % 50 else None, t, i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, part long")
    got = token_alignment.align_documents(frame, *files).collect()
    expected = [(doc, plain(tokenizer, text)) for doc, text, _ in rows]
    counts = Counter(p for _, e in expected if e for p in e[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for doc, e in expected:
        n_a, n_b, groups, links = e or (0, 0, [], [])
        want[doc, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups)] += 1
    assert Counter(tuple(r) for r in got) == want


def test_empty_table(spark, files):
    frame = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert [tuple(r) for r in token_alignment.align_documents(frame, *files).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert token_alignment.align_documents(frame.limit(0), *files).count() == 0
