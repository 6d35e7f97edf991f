"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn sum, octet range, number of digits) give the
base spans, which always stay.  Beyond them, high-recall generators propose
overlapping spans: every run of one or more neighbouring digit groups that could
be a card, phone or IP number, and spelled-out e-mail addresses.  Gradient boosted trees
judge each proposal by its format and context, and a threshold for each kind,
calibrated on held-out proposals for precision, selects further redactions.
So a phone number that directly follows a card number is found although the
strict pattern reads both as one overlong number.

The trees learn from the corpus itself: proposals that satisfy the strict rule
of their kind are positive, also with their country prefix removed.  Each such
phone and card number is shown again in forms that the strict rules don't read:
phones as people write them at home after a word such as "call", cards with
dots.  Other proposals that don't overlap a positive one are negative, except
numbers after a word that announces a phone or card: those may well be one.

Defined cases: NULL is the empty text and has no spans; repeated rows are
scanned each; extra columns are ignored; with no positive or no negative
proposal to learn from, only base spans are returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import table
from fieldbook.llm.sampling import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Digits with the signs that may stand between or before them.
_ZONE = re.compile(r"[+(]*[0-9][0-9\x20().+-]*")
_GROUP = re.compile(r"[0-9]+")
_AT, _DOT = r"(?:\x20?[(\[{]at[)\]}]\x20?|\x20at\x20)", r"(?:\.|\x20?[(\[{]dot[)\]}]\x20?|\x20dot\x20)"
_SPELLED = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,4}}", re.IGNORECASE)
_SPELLED_SIGN = re.compile(r"[(\[{](?:at|dot)[)\]}]|\x20dot\x20", re.IGNORECASE)
_CUES = re.compile(r"(mail|contact|write)|(\bip\b|host|server|address)|(card|visa|credit|payment)|(tel|phone|call|mobile|fax)", re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and int(p) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= sum(c.isdigit() for c in text) <= 15


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            yield start, EMAIL, floor
        at = text.find("@", floor)


def base_spans(text: str) -> list[Span]:
    """The spans of the strict patterns, by start and kind."""
    out = list(_emails(text))
    for kind, pattern, holds in ((IP, _IP, is_ip), (CARD, _CARD, is_card), (PHONE, _PHONE, is_phone)):
        out += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(out)


def proposals(text: str) -> list[Span]:
    """Overlapping spans that could be personal data."""
    out = [(m.start(), EMAIL, m.end()) for m in _SPELLED.finditer(text)] if "at" in text or "AT" in text else []
    for zone in _ZONE.finditer(text):
        if zone.end() - zone.start() < 7:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, zone.start(), zone.end())]
        for i, (start, _) in enumerate(groups):
            before = text[start - 1] if start else " "
            if before.isalnum() or before in "_@":
                continue
            while start > zone.start() and text[start - 1] in "+(":
                start -= 1
            digits = 0
            for j in range(i, min(i + 6, len(groups))):
                digits += groups[j][1] - groups[j][0]
                end = groups[j][1]
                after = text[end] if end < len(text) else " "
                if digits > 19:
                    break
                if after.isalnum() or after in "_@":
                    continue
                if j == i + 3 and text.count(".", start, end) == 3:
                    out.append((start, IP, end))
                if digits >= 13 and text[start] not in "+(" and j - i < 5:
                    out.append((start, CARD, end))
                if 9 <= digits <= 15:
                    out.append((start, PHONE, end))
    return out


def holds(text: str, kind: int) -> bool:
    """Whether a span's own text satisfies the strict rule of its kind."""
    if kind == EMAIL:
        return bool(_SPELLED_SIGN.search(text))
    pattern, check = {IP: (_IP, is_ip), CARD: (_CARD, is_card), PHONE: (_PHONE, is_phone)}[kind]
    return bool(pattern.fullmatch(text) and check(text))


def cues(text: str, start: int) -> set[int]:
    """Kinds of data that the words just before ``start`` announce."""
    return {m.lastindex - 1 for m in _CUES.finditer(text[max(0, start - 24):start])}


def describe(text: str, span: Span) -> list[int]:
    """Format and context features of a proposal."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
    groups = [len(g) for g in _GROUP.findall(own)] or [0]
    digits = "".join(_GROUP.findall(own))
    cue = cues(text, start)
    return [kind, len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups), own.count("+"), int(own[:1] == "+"),
            own.count("("), own.count(")"), own.count("."), own.count("-"), own.count(" "), int(len(digits) < 20 and luhn(digits or "1")),
            int(kind == IP and is_ip(own)), int(before[-1:] in ("", " ", "\n", "\t")), int(after[:1] in ("", " ", "\n", ",", ";")),
            int(before[-2:-1].isdigit() or before[-1:].isdigit()), int(after[1:].isdigit()), int(kind in cue), int(bool(cue - {kind})), int(kind == EMAIL and holds(own, EMAIL))]


@dataclass
class SpanModel:
    """Boosted trees over integer features, with a threshold for each kind."""

    bias: float = 0.0
    trees: list = field(default_factory=list)
    thresholds: list[float] = field(default_factory=lambda: [2.0] * len(KINDS))

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for tree in self.trees:
            total += _walk(tree, x)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _walk(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    column, cut, low, high = tree
    left, out = x[:, column] <= cut, np.empty(len(x))
    out[left], out[~left] = _walk(low, x[left]), _walk(high, x[~left])
    return out


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, ridge: float = 1.0):
    """A regression tree on the gradients; a leaf holds its Newton step."""
    g, h = slope.sum(), curve.sum()
    best = (1e-3, None, None)
    for column in range(x.shape[1]) if depth else ():
        gs, hs = np.cumsum(np.bincount(x[:, column], slope)), np.cumsum(np.bincount(x[:, column], curve))
        gain = gs**2 / (hs + ridge) + (g - gs)**2 / (h - hs + ridge) - g**2 / (h + ridge)
        cut = int(gain.argmax())
        if gain[cut] > best[0]:
            best = (gain[cut], column, cut)
    if best[1] is None:
        return float(-g / (h + ridge))
    low = x[:, best[1]] <= best[2]
    if low.all() or not low.any():
        return float(-g / (h + ridge))
    return best[1], best[2], _grow(x[low], slope[low], curve[low], depth - 1), _grow(x[~low], slope[~low], curve[~low], depth - 1)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, precision: float = 0.99) -> SpanModel:
    """Boost on two thirds of the rows and set each kind's threshold on the rest."""
    if not len(y) or y.min() == y.max():
        return SpanModel()
    held = np.arange(len(y)) % 3 == 2
    xs, ys = x[~held], y[~held].astype(float)
    share = np.clip(ys.mean(), 1e-3, 1 - 1e-3)
    model = SpanModel(float(np.log(share / (1 - share))))
    total = np.full(len(ys), model.bias)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        tree = _grow(xs, p - ys, p * (1 - p), depth)
        step = _walk(tree, xs)
        total = np.clip(total + rate * step, -30, 30)
        model.trees.append(_scaled(tree, rate))
    p = model.probability(x[held])
    for kind in range(len(KINDS)):
        own = x[held][:, 0] == kind
        order = np.argsort(-p[own], kind="stable")
        right = y[held][own][order].cumsum() / np.arange(1, own.sum() + 1)
        good = np.flatnonzero((right >= precision) & (p[own][order] >= 0.5))
        if len(good):
            model.thresholds[kind] = float(p[own][order][good[-1]])
    return model


def _scaled(tree, rate: float):
    return (tree[0], tree[1], _scaled(tree[2], rate), _scaled(tree[3], rate)) if isinstance(tree, tuple) else tree * rate


def other_forms(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """A phone or card number in forms that the strict patterns miss, each in its place in the text."""
    start, kind, end = span
    digits = "".join(_GROUP.findall(text[start:end]))
    home = "0" + digits[2:]
    forms = {CARD: [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))], PHONE: [home, f"{home[:4]} {home[4:]}", f"{home[:4]} {home[4:7]} {home[7:]}"]}
    before = text[max(0, start - 24):start] + ("call " if kind == PHONE else "")
    for form in forms.get(kind, ()):
        yield before + form + text[end:end + 2], (len(before), kind, len(before) + len(form))


def examples(text: str) -> Iterator[tuple[list[int], int]]:
    """Features and label of the proposals of a text that can be labelled."""
    spans = proposals(text)
    sure = [s for s in spans if holds(text[s[0]:s[2]], s[1])]
    for span in sure:
        yield describe(text, span), 1
        if span[1] == PHONE and (cut := text.find("(", span[0], span[2])) > 0:
            yield describe(text[:span[0]] + text[cut:], (span[0], PHONE, span[2] - cut + span[0])), 1
        for other, whole in other_forms(text, span):
            for part in proposals(other):
                if part[0] < whole[2] and whole[0] < part[2]:
                    yield describe(other, part), int(part == whole)
    for span in spans:
        if not any(s[0] < span[2] and span[0] < s[2] for s in sure):
            if span[1] not in (CARD, PHONE) or not cues(text, span[0]) & {CARD, PHONE}:
                yield describe(text, span), 0
        elif span not in sure and any(s[1] == span[1] and (s[0] > span[0] or s[2] < span[2]) and s[0] >= span[0] and s[2] <= span[2] for s in sure):
            yield describe(text, span), 0  # it reaches beyond the datum


def train(documents: DataFrame, sample_rows: int = 20_000) -> SpanModel:
    """Fit on the proposals of about ``sample_rows`` documents."""
    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, x, y) for doc, t in zip(batch["doc_id"], batch["text"]) if t for x, y in examples(t)]
            yield pd.DataFrame(rows, columns=["doc_id", "x", "y"])

    rows = bounded_sample(documents.select("doc_id", "text"), "doc_id", sample_rows).mapInPandas(labelled, "doc_id bigint, x array<int>, y int")
    got = bounded_sample(rows.groupBy("x", "y").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "doc_id", 50_000).toPandas()
    if got.empty:
        return SpanModel()
    got = got.sort_values(["doc_id", "y", "n"], kind="stable")
    got = got.loc[got.index.repeat(got["n"].clip(upper=3))]  # what occurs often is both fitted and held out
    return fit(np.clip(np.array(got["x"].tolist(), dtype=np.int64), 0, 255), got["y"].to_numpy())


def find_spans(texts: list[str | None], model: SpanModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text, its base spans and all its spans, by start and kind."""
    base = [base_spans(t) if t else [] for t in texts]
    asked = []
    for i, text in enumerate(texts):
        if text:
            asked += [(i, s) for s in proposals(text) if not any(b[0] < s[2] and s[0] < b[2] for b in base[i])]
    added: dict[int, list[Span]] = {}
    if asked and model.trees:
        x = np.clip(np.array([describe(texts[i], s) for i, s in asked], dtype=np.int64), 0, 255)
        p = model.probability(x)
        chosen = [(-q, s[0] - s[2], s, i) for q, (i, s) in zip(p, asked) if q >= model.thresholds[s[1]]]
        for _, _, span, i in sorted(chosen):
            mine = added.setdefault(i, [])
            if not any(m[0] < span[2] and span[0] < m[2] for m in mine):
                mine.append(span)
    return [(b, sorted(b + added.get(i, []))) for i, b in enumerate(base)]


def personal_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """doc_id with the arrays ``base`` and ``spans`` of (kind, start, end), in code points, end exclusive."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = find_spans(list(batch["text"]), model)
            named = [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in pair] for pair in both]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [n[0] for n in named], "spans": [n[1] for n in named]})

    span = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInPandas(found, f"doc_id bigint, base {span}, spans {span}")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and fingerprint of the strict matches, and all spans."""
    documents = table(spark, tables_dir, "documents")
    found = personal_spans(documents, train(documents))

    def joined(name: str):
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
