"""Toxic spans by a linear-chain conditional random field, and toxicity scores of whole texts.

A chain has two states, clean and toxic, and runs over all words of a text. Its model is learned
from texts labelled as a whole: words and word beginnings that occur mostly in toxic texts mark
the tokens there, and the field learns from those tokens and their neighbours.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled texts of each kind that the model is fitted on, and most characters of one.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 20_000
#: Lengths of the word beginnings that are features beside the word itself.
BEGINNINGS = (4, 5, 6, 7)
#: Tokens of a piece of text while the field is fitted. Scoring has no such limit.
WINDOW = 64
#: Runs of unremarkable words beyond this length act like this one, as the chain has forgotten
#: where it came from.
LONG_GAP = 256

#: Words whose weight a model keeps while it scores.
KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def features_of(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of features for the toxic state, ``step[a][b]`` the factor of state ``b`` after
    ``a``, and ``scale`` (offset and slopes) from the marginals of a text to its score."""

    weights: dict[str, float]
    step: tuple[tuple[float, float], tuple[float, float]]
    scale: tuple[float, ...]

    def __post_init__(self) -> None:
        powers = [np.eye(2)]
        for _ in range(LONG_GAP):
            power = powers[-1] @ np.array(self.step)
            powers.append(power / power.sum())
        object.__setattr__(self, "gaps", [tuple(map(float, p.ravel())) for p in powers])
        object.__setattr__(self, "known", {})
        object.__setattr__(self, "roots", {f.rstrip("*")[: BEGINNINGS[0]] for f in self.weights})

    def marginals(self, words: list[str]) -> list[tuple[int, float]]:
        """``(place, probability of the toxic state)`` of each word that has a weight.

        The words between them have none, so the forward and the backward pass take them in one
        step, by powers of the transition matrix; the result is that of the whole chain.
        """
        roots, known, n = self.roots, self.known, BEGINNINGS[0]
        hits = []
        for i in [i for i, w in enumerate(words) if w[:n] in roots]:
            own = known.get(words[i])
            if own is None:
                if len(known) > KNOWN_WORDS:
                    known.clear()
                own = known[words[i]] = sum(self.weights.get(f, 0.0) for f in features_of(words[i]))
            if own:
                hits.append((i, math.exp(max(-30.0, min(30.0, own)))))
        forward, clean, toxic, last = [], 1.0, 0.0, -1
        for i, e in hits:
            a, b, c, d = self.gaps[min(i - last, LONG_GAP)]
            clean, toxic, last = clean * a + toxic * c, (clean * b + toxic * d) * e, i
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
            forward.append((clean, toxic))
        out, after, last = [], (1.0, 1.0), len(words) - 1
        for (i, e), (clean, toxic) in zip(reversed(hits), reversed(forward)):
            a, b, c, d = self.gaps[min(last - i, LONG_GAP)]
            back = a * after[0] + b * after[1], c * after[0] + d * after[1]
            p = toxic * back[1] / (clean * back[0] + toxic * back[1])
            out.append((i, p))
            total = back[0] + back[1]
            after, last = (back[0] / total, back[1] * e / total), i
        return out[::-1]

    def score(self, marginals: list[tuple[int, float]], n_words: int) -> float:
        """The probability that a text of ``n_words`` with these marginals is toxic."""
        z = self.scale[0] + float(np.dot(self.scale[1:], summary(marginals, n_words)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def summary(marginals: list[tuple[int, float]], n_words: int) -> list[float]:
    """What a score is made of: the expected number of toxic words, and that by text length."""
    total = sum(p for _, p in marginals)
    return [math.log1p(total), math.log1p(100 * total / (n_words + 20)), min(total, 2.0)]


def _mark_tokens(texts: list[list[str]], toxic: np.ndarray) -> tuple[set[str], list[str]]:
    """Features that mark a word of a toxic text as toxic, and all that the field may use."""
    counts = Counter(), Counter()
    for words, label in zip(texts, toxic):
        counts[label].update({f for w in set(words) for f in features_of(w)})
    n_clean, n_toxic = max(1, int((1 - toxic).sum())), max(1, int(toxic.sum()))
    lift = {}
    for f, n in counts[1].items():
        clean = counts[0][f] + 0.5
        # The lower end of a confidence interval, so that few texts don't make a word toxic.
        lift[f] = math.log(n / n_toxic) - math.log(clean / n_clean) - math.sqrt(1 / n + 1 / clean) if n >= 3 else 0.0
    return {f for f, x in lift.items() if x >= math.log(4)}, [f for f, x in lift.items() if x >= math.log(2)]


def _fit_field(texts: list[list[str]], toxic: np.ndarray, rounds: int = 80) -> tuple[dict[str, float], np.ndarray]:
    """Weights and transition matrix that maximise the likelihood of the marked tokens."""
    marks, features = _mark_tokens(texts, toxic)
    place = {f: i for i, f in enumerate(features)}
    vocabulary: dict[str, int] = {}
    pieces, labels = [], []
    for words, label in zip(texts, toxic):
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        marked = [bool(label) and any(f in marks for f in features_of(w)) for w in words]
        for at in range(0, len(ids), WINDOW):
            if any(marked[at : at + WINDOW]) or at == 0:
                pieces.append(ids[at : at + WINDOW])
                labels.append(marked[at : at + WINDOW])
    pieces, labels = zip(*[(p, y) for p, y in zip(pieces, labels) if p]) if any(pieces) else ((), ())
    n = len(pieces)
    if not n or not features:
        return {}, np.full((2, 2), 0.5)
    tokens = np.full((n, WINDOW), -1)
    truth = np.zeros((n, WINDOW), int)
    for i, (p, y) in enumerate(zip(pieces, labels)):
        tokens[i, : len(p)], truth[i, : len(y)] = p, y
    there = tokens >= 0
    pairs = [(i, place[f]) for w, i in vocabulary.items() for f in features_of(w) if f in place]
    rows, cols = np.array(pairs).T
    moves = np.zeros((2, 2))
    both = there[:, 1:]
    np.add.at(moves, (truth[:, :-1][both], truth[:, 1:][both]), 1)

    theta = [np.zeros(len(features)), np.log(moves + 1) - np.log(moves + 1).max()]
    seen = [np.zeros_like(t) for t in theta]
    for _ in range(rounds):
        word = np.bincount(rows, theta[0][cols], len(vocabulary))
        e = np.exp(np.clip(np.where(there, word[tokens], 0), -30, 30))
        step = np.exp(theta[1])
        alpha, beta = np.ones((WINDOW, n, 2)), np.ones((WINDOW, n, 2))
        alpha[0, :, 1] = e[:, 0]
        alpha[0, :, 1] *= step[0, 1] / step[0, 0]
        for t in range(1, WINDOW):
            a = alpha[t - 1] @ step
            a[:, 1] *= e[:, t]
            a = a / a.sum(1, keepdims=True)
            alpha[t] = np.where(there[:, t, None], a, alpha[t - 1])
        joint = np.zeros((2, 2))
        for t in range(WINDOW - 2, -1, -1):
            own = beta[t + 1] * np.stack([np.ones(n), e[:, t + 1]], 1)
            b = own @ step.T
            on = there[:, t + 1]
            xi = alpha[t][:, :, None] * step[None] * own[:, None, :]
            joint += (xi / xi.sum((1, 2), keepdims=True))[on].sum(0)
            beta[t] = np.where(on[:, None], b / b.sum(1, keepdims=True), 1.0)
        p = alpha * beta
        p = (p[:, :, 1] / p.sum(2)).T
        by_word = np.bincount(tokens[there], (truth - p)[there], len(vocabulary))
        gradient = np.bincount(cols, by_word[rows], len(features)) - 0.5 * theta[0], moves - joint - 0.1 * theta[1]
        for value, g, s in zip(theta, gradient, seen):
            s += g * g
            value += 0.5 * g / np.sqrt(s + 1e-6)
    return {f: float(w) for f, w in zip(features, theta[0]) if abs(w) > 1e-3}, np.exp(theta[1])


def fit_model(labelled: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Fit the field on two thirds of the labelled texts and the scale of the scores on the rest.

    Of texts that share their pair of words with the lowest hash, as copies and most near copies do,
    one counts. Without toxic or without clean texts, every score is their share.
    """
    texts: dict[int, tuple[list[str], int]] = {}
    for text, label in sorted((t or "", int(y)) for t, y in labelled):
        words = words_of(text)
        texts.setdefault(min((crc32(" ".join(p).encode()) for p in zip(words, words[1:])), default=len(words)), (words, label))
    examples = list(texts.values())
    order = np.random.default_rng(7).permutation(len(examples))
    words, toxic = zip(*[examples[i] for i in order]) if texts else ((), ())
    toxic = np.array(toxic, int)
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel({}, ((0.5, 0.5), (0.5, 0.5)), (math.log((share + 1e-3) / (1 - share + 1e-3)), 0.0, 0.0, 0.0))
    cut = len(texts) // 3
    weights, step = _fit_field(words[cut:], toxic[cut:])
    field = ToxicityModel(weights, tuple(map(tuple, step.tolist())), (0.0,) * 4)
    x = np.array([[1.0, *summary(field.marginals(w), len(w))] for w in words[:cut]])
    scale = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        decay = 0.02 * np.array([0, 1, 1, 1])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(decay + 1e-6)
        change = np.linalg.solve(hessian, x.T @ (toxic[:cut] - p) - decay * scale)
        scale += np.clip(change, -2, 2)
    return ToxicityModel(weights, field.step, tuple(scale.tolist()))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on up to ``SAMPLE_TEXTS`` toxic and as many clean texts of up to
    ``SAMPLE_CHARS`` characters. ``labels`` holds ids with 1 (toxic), 0 or null (unknown); the ids
    that come first by hash are used, and repeated ones once."""
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null").distinct()
    order = F.xxhash64("id")
    pick = lambda value: ids.filter(F.col("label") == value).orderBy(order, "id").limit(SAMPLE_TEXTS)
    sample = pick(1).union(pick(0))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    return fit_model(texts.filter(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS).select("text", "label").collect())


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, spans`` for every row of ``docs``.

    ``score`` (0 to 1) is the probability that the whole text is toxic. ``spans`` lists ``start,
    end`` (in characters, the end exclusive) of the words that are more likely toxic than not.
    Null and empty texts get the score of a text without toxic words. Only the text is looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.step, model.scale))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def spans(text: str, toxic: set[int]) -> list[dict[str, int]]:
        if not toxic:
            return []
        # Lower case can change the length of a text, so the places come from the text itself.
        found = enumerate(_WORD.finditer(text))
        return [{"start": m.start(), "end": m.end()} for i, m in found if i in toxic]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for batch in batches:
            scores, offending = [], []
            for text in batch.column(1):
                text = text.as_py()
                words = words_of(text)
                marginals = model.marginals(words)
                scores.append(model.score(marginals, len(words)))
                offending.append(spans(text, {i for i, p in marginals if p > 0.5}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, span)], names=["id", "score", "spans"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    ddl = f"id {id_type}, score double, spans array<struct<start: int, end: int>>"
    return rows.mapInArrow(score, ddl).withColumnRenamed("id", id_col)
