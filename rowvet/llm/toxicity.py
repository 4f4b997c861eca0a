"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the set of its character n-grams, so unseen spellings share vectors with known
ones.  A text is the average of its n-gram vectors; a softmax over two classes tells
toxic from other texts.  Vectors and softmax are trained together in numpy on a bounded
sample of labelled texts.

Since both steps are linear, a trained model needs only one number per n-gram slot: the
product of its vector with the difference of the two class weights.  Scoring averages
these numbers, remembered by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (4, 5, 6)
SLOTS = 1 << 17
WIDTH = 8
MIN_TEXTS = 10
#: Neutral n-grams added to every average, so that a few odd words don't decide a short text.
PRIOR = 200.0
DECAY = 0.003
REMEMBERED = 500_000


def grams(word: bytes) -> list[int]:
    """Slots of the n-grams of a word between its markers, the marked word included."""
    w = b"<" + word + b">"
    found = {w[i : i + n] for n in GRAMS for i in range(len(w) - n + 1)}
    found.add(w)
    return [crc32(g) % SLOTS for g in found]


def word_weights(text: str | None) -> dict[bytes, float]:
    """The words of a text, weighing 1 + ln(count), so that no repeated word drowns the others."""
    return {w: 1 + log(n) for w, n in Counter((text or "").encode().lower().split()).items()}


def _features(text: str | None, known: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of a text and their shares of its average."""
    words = word_weights(text)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    for word in words:
        if word not in known:
            known[word] = np.array(grams(word), np.int32)
    parts = [known[w] for w in words]
    weights = np.repeat(list(words.values()), [len(p) for p in parts])
    slots, place = np.unique(np.concatenate(parts), return_inverse=True)
    return slots, (np.bincount(place, weights) / (weights.sum() + PRIOR)).astype(np.float32)


def train(texts: list[str | None], labels: np.ndarray, steps: int = 320, batch: int = 128, seed: int = 5) -> tuple[np.ndarray, float]:
    """Slot numbers and bias of a model fitted by Adam; both classes weigh the same.

    With only one class among the labels, the model gives every text that class's share.
    """
    slots = np.zeros(SLOTS, np.float32)
    positive = float(np.mean(labels)) if len(labels) else 0.0
    if positive in (0.0, 1.0):
        return slots, 4.0 if positive else -4.0
    known: dict[bytes, np.ndarray] = {}
    rows = [_features(t, known) for t in texts]
    del known
    # Rare n-grams would only be learnt by heart; they stay at zero.
    seen = np.zeros(SLOTS, np.int32)
    for ids, _ in rows:
        seen[ids] += 1
    common = seen >= MIN_TEXTS
    place = np.cumsum(common) - 1
    rows = [(place[ids[common[ids]]], share[common[ids]]) for ids, share in rows]
    size = int(common.sum())
    weight = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32)
    classes = rng.normal(0, 0.1, (2, WIDTH)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    params = [vectors, classes, bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    queue = np.zeros(0, int)
    for step in range(1, steps + 1):
        if len(queue) < min(batch, len(rows)):
            queue = rng.permutation(len(rows))
        pick, queue = queue[:batch], queue[batch:]
        ids = np.concatenate([rows[i][0] for i in pick])
        share = np.concatenate([rows[i][1] for i in pick])
        owner = np.repeat(np.arange(len(pick)), [len(rows[i][0]) for i in pick])
        mean = np.stack(
            [np.bincount(owner, vectors[ids, k] * share, len(pick)) for k in range(WIDTH)], axis=1
        )
        logits = mean @ classes.T + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(pick)), labels[pick]] -= 1
        error *= (weight[pick] / len(pick))[:, None]
        back = error @ classes
        gradient = [
            np.stack([np.bincount(ids, share * back[owner, k], size) for k in range(WIDTH)], axis=1),
            error.T @ mean,
            error.sum(axis=0),
        ]
        vectors *= 1 - DECAY
        rate = 0.1 * (1 - (step - 1) / steps)
        for p, g, m, v in zip(params, gradient, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    difference = classes[1] - classes[0]
    slots[common] = vectors @ difference
    return slots, float(bias[1] - bias[0])


class WordScores(dict):
    """Word -> sum of its slot numbers and how many there are."""

    def __init__(self, slots: np.ndarray):
        super().__init__()
        self.slots = slots

    def __missing__(self, word: bytes) -> tuple[float, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = grams(word)
        found = self[word] = (float(self.slots[ids].sum()), len(ids))
        return found


def score_text(text: str | None, words: WordScores, bias: float) -> float:
    """The probability of the toxic class; texts without words score by the bias alone."""
    total, n = 0.0, PRIOR
    for word, weight in word_weights(text).items():
        value, count = words[word]
        total += weight * value
        n += weight * count
    return float(1 / (1 + np.exp(-np.clip(total / n + bias, -30, 30))))


def calibrated_bias(scores: np.ndarray, labels: np.ndarray, bias: float, cut: float) -> float:
    """The bias that puts the best F1 cut of held-back texts at probability ``cut``."""
    if len(scores) == 0 or labels.min() == labels.max():
        return bias
    order = np.argsort(-scores)
    logits = np.log(scores[order] / (1 - scores[order]))
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + labels.sum())))
    between = (logits[best] + logits[min(best + 1, len(order) - 1)]) / 2
    return float(bias + log(cut / (1 - cut)) - between)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    label_col: str = "toxic",
    per_class: int = 3000,
    cut: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id_col``, ``held_out``, ``score`` (0 to 1), ``predicted``.

    ``held_out`` is a condition on ``id_col``; labels of such texts are not used.  The
    model learns from at most ``per_class`` labelled texts of each class, the first in hashed
    order, and every fifth of them only sets the bias.  Null labels are ignored; without
    labels all texts get one low score.  Null and empty texts are scored by the prior.
    """
    usable = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).where(~held_out)
    usable = usable.groupBy(id_col).agg(F.max("_label").alias("_label"))
    draw = F.xxhash64(F.lit(11), F.col(id_col))
    chosen = [usable.where(F.col("_label") == y).orderBy(draw, id_col).limit(per_class) for y in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).withColumnRenamed(id_col, "_id"))  # 2 * per_class rows
    rows = docs.join(picked, F.col(id_col) == F.col("_id")).select("_id", F.col(text_col).alias("_text"), "_label")
    sample = sorted(rows.toLocalIterator(), key=lambda r: crc32(str(r["_id"]).encode()))
    fit = [r for i, r in enumerate(sample) if i % 5]
    check = sample[::5]
    slots, bias = train([r["_text"] for r in fit], np.array([r["_label"] for r in fit], int))
    words = WordScores(slots)
    found = np.array([score_text(r["_text"], words, bias) for r in check])
    bias = calibrated_bias(found, np.array([r["_label"] for r in check], int), bias, cut)
    model = docs.sparkSession.sparkContext.broadcast((slots, bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, bias = model.value
        words = WordScores(slots)
        for texts in batches:
            yield pd.Series([score_text(t, words, bias) for t in texts], dtype="float64")

    scored = docs.select(F.col(id_col), held_out.alias("held_out"), score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))
