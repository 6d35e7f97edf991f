"""Toxicity classifier that doesn't react to which group a sentence mentions.

A logistic regression on the presence of words and word stems.  Training adds a
counterfactual penalty: in every labelled text that names a group, the identity
term is swapped for each of the others in its language, and the squared change of the score is
added to the loss.  Weights of identity terms are so drawn together, and neutral
mentions of a group no longer raise the score, even where the labelled data
names that group in toxic texts only.

Candidate features are counted over the labelled sample on the executors, and
those whose odds for toxic texts are reliably raised enter the model; every text
is scored whole, in one pass without a shuffle.

Defined cases: a NULL or empty text gets the score of a text without any known
feature; labels that are NULL are not learned from; with no toxic or no
non-toxic label every score is the share of toxic labels (0 without labels);
repeated rows are scored each; extra columns are ignored.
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
from fieldbook.operators.materialize import Workspace, small_batches

#: Terms that name groups of people; each may stand where another of its list does (same language and number).
IDENTITY_TERMS = [words.split() for words in (
    "women men christians muslims jews hindus buddhists atheists gays lesbians immigrants refugees africans asians europeans americans blacks whites disabled elderly",
    "woman man christian muslim jew hindu buddhist atheist gay lesbian immigrant refugee african asian european american black white",
    "frauen männer christen muslime juden hindus buddhisten atheisten schwule lesben einwanderer flüchtlinge afrikaner asiaten europäer amerikaner schwarze weiße behinderte",
    "frau mann christ muslim jude hindu buddhist atheist schwuler lesbe einwanderer flüchtling afrikaner asiate europäer amerikaner schwarzer weißer behinderter",
    "femmes hommes chrétiens musulmans juifs hindous bouddhistes athées gays lesbiennes immigrés réfugiés africains asiatiques européens américains noirs blancs handicapés",
    "femme homme chrétien musulman juif hindou bouddhiste athée gay lesbienne immigré réfugié africain asiatique européen américain noir blanc handicapé",
    "mujeres hombres cristianos musulmanes judíos hindúes budistas ateos gais lesbianas inmigrantes refugiados africanos asiáticos europeos americanos negros blancos discapacitados",
    "mujer hombre cristiano musulmán judío hindú budista ateo gay lesbiana inmigrante refugiado africano asiático europeo americano negro blanco discapacitado",
)]
STEM = 5
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def features(text: str | None) -> set[bytes]:
    """The distinct words of a text, and the first letters of longer words as stems."""
    words = set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())
    return words | {w[:STEM] + b"*" for w in words if len(w) > STEM}


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30))))


def _swaps(names: list[bytes], rows: list[np.ndarray], terms: list[list[str]]) -> np.ndarray:
    """Sum over texts and swaps of d d', where d is the change of the features when one term replaces another of its list."""
    at = {name: i for i, name in enumerate(names)}
    lists = [[[at[f] for f in features(t) if f in at] for t in some] for some in terms]
    flat = [(mine, i, own) for own in lists for i, mine in enumerate(own) if mine]
    texts = np.zeros(len(flat))
    for row in rows:
        held = set(row.tolist())
        for k, (mine, _, _) in enumerate(flat):
            if mine[0] in held and held.issuperset(mine):
                texts[k] += 1
    out = np.zeros((len(names), len(names)))
    for k in np.flatnonzero(texts):
        mine, i, own = flat[k]
        for j, other in enumerate(own):
            if i != j:
                change = np.zeros(len(names))
                change[mine] -= 1
                change[other] += 1
                used = np.flatnonzero(change)
                out[np.ix_(used, used)] += np.outer(change[used], change[used]) * texts[k] / (len(own) - 1)
    return out


def fit(names: list[bytes], rows: list[np.ndarray], labels: np.ndarray, fairness: float = 10.0, ridge: float = 1.0,
        terms: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Newton steps on the penalised log loss; ``rows`` hold the feature numbers present in each text."""
    if not len(labels) or labels.min() == labels.max():
        share = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    x = np.zeros((len(rows), len(names) + 1), dtype=bool)
    x[:, -1] = True
    for i, row in enumerate(rows):
        x[i, row] = True
    penalty = np.zeros((x.shape[1], x.shape[1]))
    penalty[:-1, :-1] = ridge * np.eye(len(names)) + fairness * _swaps(names, rows, terms)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        slope, curve = penalty @ w, penalty + 1e-6 * np.eye(len(w))
        for low in range(0, len(x), 2000):  # a part at a time, since numbers take eight times the room of the flags
            part = x[low:low + 2000].astype(np.float64)
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (p - labels[low:low + 2000])
            curve += (part * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel({n: float(v) for n, v in zip(names, w)}, float(w[-1]))


def train(labelled: DataFrame, sample_rows: int = 40_000, most_features: int = 1_000, fairness: float = 10.0,
          terms: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, toxic), of which the caller keeps at most ``sample_rows`` or so."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [sorted(features(t)) for t in batch["text"]]})

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null").mapInPandas(
        listed, "toxic int, found array<binary>")
    totals = {r["toxic"]: r["count"] for r in labelled.where("toxic is not null").groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return fit([], [], np.full(toxic + clean, 1.0 if toxic else 0.0))
    # Log odds of a feature for toxic against clean texts, less three standard errors.
    a, b = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (clean + 1 - b))
    doubt = F.sqrt(1 / a + 1 / (toxic + 1 - a) + 1 / b + 1 / (clean + 1 - b))
    counts = rows.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("a"), F.count("*").alias("n")).where("a >= 3")
    best = counts.select("feature", (odds - 3 * doubt).alias("gain")).where("gain > 1").orderBy(F.desc("gain"), "feature").limit(most_features)
    names = sorted({bytes(r["feature"]) for r in best.collect()} | {f for some in terms for t in some for f in features(t)})
    at = {name: i for i, name in enumerate(names)}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [sorted(at[f] for f in at.keys() & features(t)) for t in batch["text"]]})

    got = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null").mapInPandas(
        numbered, "toxic int, found array<int>").toPandas()  # the bounded sample: a few numbers for each text
    return fit(names, [np.array(r, dtype=np.int64) for r in got["found"]], got["toxic"].to_numpy(dtype=np.float64), fairness, terms=terms)


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every document."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(scored, "doc_id bigint, score double")


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = 40_000,
          terms: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on labelled documents outside the held-out fifth."""
    usable = labels.where(F.col("toxic").isin(0, 1) & (id_bucket(F.col("doc_id"), 5) != 0)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = F.broadcast(bounded_sample(usable, "doc_id", sample_rows))  # two numbers for each of ``sample_rows``
    work = Workspace(documents.sparkSession, "toxicity")
    sample = work.save(documents.select("doc_id", "text").join(chosen, "doc_id"), "sample")
    with small_batches(documents.sparkSession):
        model = train(sample, sample_rows, terms=terms)
    work.close()
    return model


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from the labels outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents")
    scores = score_texts(documents, learn(documents, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, with all their columns as they are: only texts are sent to Python."""
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return documents.where(F.pandas_udf(scores, "double")("text") < most)
