"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to three characters) that
both contain: the blended-spectrum presence kernel |x & z| / sqrt(|x| |z|).
``landmarks`` texts span the Nyström approximation, and a kernel ridge
regression is fitted for each language against the rest.  The fitted expansion
over the landmarks is linear in the n-grams, so it folds into one matrix of
n-grams by languages, and a batch of texts is scored by a single sparse matrix
product.  Texts are read whole.

Defined cases: a NULL text, or one without a letter, is ``und`` with score 0, as
is every text when no labelled row exists; languages that are NULL are not
learned from; repeated rows are judged each; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import id_bucket, table
from fieldbook.llm.sampling import bounded_sample

CLASSES = 64
GRAMS = CLASSES + CLASSES**2 + CLASSES**3
_ASCII = np.array([ord(chr(c).lower()) - 96 if chr(c).isalpha() else 0 for c in range(128)], dtype=np.int32)


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; signs such as ½ and ② are none."""
    return any(map(str.isalpha, text))


def gram_numbers(text: str, seen: np.ndarray | None = None) -> np.ndarray:
    """Sorted numbers of the distinct n-grams of a text.

    A to Z have a class each, other letters share the remaining ones by their
    code point, and everything else in ASCII is a separator.  ``seen`` may pass a
    reusable array of ``GRAMS`` false values.
    """
    seen = np.zeros(GRAMS, dtype=bool) if seen is None else seen
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    one = np.where(code < 128, _ASCII[np.minimum(code, 127)], 27 + code % 37).astype(np.int32)
    seen[one] = True
    if len(one) > 1:
        two = one[:-1] * CLASSES + one[1:]
        seen[two + CLASSES] = True
        if len(one) > 2:
            seen[two[:-1] * CLASSES + one[2:] + (CLASSES + CLASSES**2)] = True
    found = np.flatnonzero(seen).astype(np.int32)
    seen[found] = False
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if self.languages and t is not None and has_letter(t)]
        seen = np.zeros(GRAMS, dtype=bool)
        for part in range(0, len(known), 256):
            some = known[part:part + 256]
            rows = [gram_numbers(texts[i], seen) for i in some]
            sizes = np.array([len(r) for r in rows])
            sums = np.add.reduceat(self.weights[np.concatenate(rows)], np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0)
            values = sums / np.sqrt(sizes)[:, None] + self.bias
            share = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
            share /= share.sum(axis=1, keepdims=True)
            for i, best, p in zip(some, share.argmax(axis=1), share.max(axis=1)):
                names[i], scores[i] = self.languages[best], min(float(p), 1.0)
        return names, scores


def fit(rows: list[np.ndarray], labels: list[str], landmarks: int = 200, ridge: float = 0.1) -> LanguageModel:
    """Fit on the n-gram numbers of labelled texts, given in an order that mixes the languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), dtype=np.float32), np.zeros(0))
    marks = rows[:landmarks]
    held = np.zeros((GRAMS, len(marks)), dtype=np.float32)
    for i, row in enumerate(marks):
        held[row, i] = 1 / np.sqrt(len(row))
    kernel = np.stack([held[row].sum(axis=0) / np.sqrt(len(row)) for row in rows]).astype(np.float64)
    values, vectors = np.linalg.eigh((kernel[:len(marks)] + kernel[:len(marks)].T) / 2)
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = kernel @ whiten
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    middle, level = x.mean(axis=0), target.mean(axis=0)
    solved = np.linalg.solve((x - middle).T @ (x - middle) + ridge * np.eye(x.shape[1]), (x - middle).T @ (target - level))
    return LanguageModel(languages, (held @ (whiten @ solved)).astype(np.float32), level - middle @ solved)


def train(labelled: DataFrame, per_language: int = 500, landmarks: int = 200) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``labelled`` (doc_id, text, lang)."""
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": [gram_numbers(t).tobytes() for t in batch["text"]]})

    chosen = bounded_sample(usable, "doc_id", per_language, within="lang")
    got = chosen.mapInPandas(numbered, "doc_id bigint, lang string, grams binary").toPandas()  # bounded by ``per_language``
    # Deal the languages in turn, so that each has landmarks.
    got = got.sort_values(["lang", "doc_id"]).assign(turn=lambda d: d.groupby("lang").cumcount()).sort_values(["turn", "lang"])
    return fit([np.frombuffer(g, dtype=np.int32) for g in got["grams"]], list(got["lang"]), landmarks)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # GRAMS x languages numbers

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return documents.select("doc_id", "text").mapInPandas(predicted, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from those outside the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    model = train(documents.where(id_bucket(F.col("doc_id"), 4) != 2))
    return predict_languages(documents, model).select(
        "doc_id", (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
