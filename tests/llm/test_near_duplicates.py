"""Near-duplicate classes against all pairs compared one by one."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fieldbook.llm import near_duplicates as nd
from fieldbook.operators.materialize import Workspace

SCHEMA = "doc_id bigint, text string, class string"


def made_up(seed, words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(words)]


def bag(text):
    words = text.lower().split()
    width = min(5, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else Counter()


def brute_force(rows):
    """Class of each document from all pairs."""
    label = {doc: doc for doc, _ in rows}
    bags = {doc: bag(text) for doc, text in rows}
    for a in bags:
        for b in bags:
            both = sum((bags[a] & bags[b]).values())
            if a < b and both and both / sum((bags[a] | bags[b]).values()) >= 0.8:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return label


def test_agreement_of_signatures_is_the_weighted_similarity():
    rng = np.random.default_rng(3)
    items = nd._mix(np.arange(1, 401, dtype=np.uint64))
    a, b = rng.integers(1, 12, 400), rng.integers(1, 12, 400)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    agree = []
    for turn in range(30):
        moved = nd._mix(items + np.uint64(turn))
        one, other = nd.signatures([(moved, a), (moved, b)])
        agree.append((one == other).mean())
    assert abs(np.mean(agree) - expected) < 0.03


def test_signature_does_not_depend_on_other_texts():
    bags = [np.unique(nd.Shingler().shingles([w.encode() for w in made_up(i, n)]), return_counts=True) for i, n in enumerate((3, 40, 3000))]
    together = nd.signatures(bags)
    for own, row in zip(bags, together):
        assert (nd.signatures([own])[0] == row).all()


def test_classes_equal_brute_force(spark):
    rows, number = [], 0
    for group in range(12):
        base = made_up(group, 150)
        for copy in range(group):  # each copy changes up to three words
            words = list(base)
            for at in random.Random(1000 * group + copy).sample(range(150), copy % 4):
                words[at] = f"x{group}-{copy}".replace("-", "")
            rows.append((number, " ".join(words)))
            number += 1
    random.Random(5).shuffle(rows)
    got = nd.near_duplicate_classes(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    assert {r.doc_id: r.class_id for r in got.collect()} == brute_force(rows)


@pytest.mark.parametrize("few", [2, 1000])
def test_a_large_group_of_loosely_related_copies_equals_brute_force(spark, few):
    """Links away from the middle: pairs that share an edit are near duplicates although neither is near the leader."""
    base, rng, rows = made_up(77, 150), random.Random(8), []
    for number in range(160):
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(9)):
            words[at:at + 1] = rng.choice([[], [f"new{number}"], [f"new{number % 7}"]])
        if number % 5 == 0:  # a shared passage and a few words of one's own
            words[20:60] = [f"p{number // 20}x{i}" for i in range(40)]
            words[5] = f"own{number}"
        rows.append((number, " ".join(words)))
    got = nd.near_duplicate_classes(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), few=few)
    assert {r.doc_id: r.class_id for r in got.collect()} == brute_force(rows)


def test_texts_that_share_a_long_passage_are_compared_by_few_shingles(spark):
    """Every text is a class of its own here; only three of them have a near duplicate."""
    passage, texts = made_up(50, 100), {}
    for number in range(60):
        texts[number] = passage + made_up(100 + number, 50)
    texts |= {100 + n: texts[n][:-1] + ["changed"] for n in range(3)}
    rows = [(n, n, np.sort(nd.Shingler().shingles([w.encode() for w in words]).astype(np.uint32)).tobytes()) for n, words in texts.items()]
    work = Workspace(spark, "pairs-test")
    pairs = nd.pairs_by_rare_shingles(spark.createDataFrame(rows, "doc bigint, class bigint, shingles binary"), work, 0.8)
    assert sorted(map(tuple, pairs.collect())) == [(n, 100 + n) for n in range(3)]
    assert sum(work.read(name).count() for name in work.names) < sum(map(len, texts.values())) / 2


@pytest.fixture(scope="module")
def odd_rows(spark):
    long = " ".join(made_up(9, 30_000))
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "?!"), (6, "?!"), (7, "one two"), (8, "One, two."), (9, long), (10, long + " end"),
            (11, "a b c d e f g"), (11, "a b c d e f g"), (None, "a b c d e f g")]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_odd_rows(odd_rows):
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(odd_rows).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11}


def test_one_of_each_class_stays_with_its_columns(odd_rows):
    kept = nd.keep_one_of_each(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 9, 11, 11]


def test_empty_table(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_of_many_texts_take_little_memory():
    texts = pd.DataFrame({"doc_id": range(1600), "text": [" ".join(made_up(i, 250)) for i in range(1600)]})
    tracemalloc.start()
    rows = sum(len(out) for out in nd._described(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1600 and peak < 50_000_000
