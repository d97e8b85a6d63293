"""Sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Trained with the follow-the-regularised-leader rule under an elastic-net penalty, then
calibrated with one temperature on rows that the weights have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 2**14
# Labels that training looks at.
LABELS = 50_000


def _ngram_counts(text: str, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of the text's one- to three-byte n-grams: which features, and how often."""
    b = np.frombuffer((text.lower() if lower else text).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = [b, b[:-1] * 256 + b[1:] + 2**16, b[:-2] * 65536 + b[1:-1] * 256 + b[2:] + 2**25]
    hashed = (np.concatenate(grams) * np.uint32(2654435761)) >> np.uint32(32 - 14)
    counts = np.bincount(hashed, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class TextClassifier:
    labels: list
    weights: np.ndarray  # features x labels
    idf: np.ndarray
    temperature: float
    lower: bool

    def _logits(self, text: str) -> np.ndarray:
        used, values = _weighted(*_ngram_counts(text, self.lower), self.idf)
        return values @ self.weights[used]

    def probabilities(self, text: str) -> np.ndarray:
        return _softmax(self._logits(text) / self.temperature)


def _weighted(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.log1p(counts) * idf[used]
    return used, values / max(np.sqrt(values @ values), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def few_labels(labels: DataFrame, key: str, rows: int = LABELS) -> DataFrame:
    """About ``rows`` rows of ``labels`` at most, by a hash of ``key``, marked for broadcast.

    Joined with documents, they bring the labelled texts together without moving any others.
    """
    share = min(1.0, rows / max(labels.count(), 1))
    return F.broadcast(labels.where(F.pmod(F.xxhash64(F.lit("labels"), key), F.lit(2**30)) / 2**30 < share))


def labelled_sample(df: DataFrame, label: str, key: str, per_label: int) -> tuple[list, dict]:
    """At most about ``per_label`` rows of each non-null label, chosen by a hash of ``key``.

    Also says how many rows each label has in all. Only these counts, and then the
    sample, reach the driver.
    """
    df = df.where(F.col(label).isNotNull())
    share, totals = F.lit(0.0), dict(tuple(r) for r in df.groupBy(label).count().collect())
    for value, n in totals.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**30)) / 2**30
    return df.where(draw < share).orderBy(key).collect(), totals


def fit_text_classifier(
    texts: list[str],
    labels: list,
    lower: bool = True,
    passes: int = 5,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    seed: int = 0,
) -> TextClassifier:
    """A classifier fitted in this process; every fifth row only serves the calibration.

    With one label the classifier always predicts it; without texts it has no labels.
    """
    if not texts:
        return TextClassifier([], np.zeros((FEATURES, 0)), np.ones(FEATURES), 1.0, lower)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    rows = [_ngram_counts(t, lower) for t in texts]
    idf = np.zeros(FEATURES)
    for used, _ in rows:
        idf[used] += 1
    idf = np.log((1 + len(rows)) / (1 + idf)) + 1
    rows = [_weighted(*r, idf) for r in rows]
    z, n = np.zeros((FEATURES, len(names))), np.zeros((FEATURES, len(names)))

    def weights(used):
        zu = z[used]
        return np.where(np.abs(zu) <= l1, 0, -(zu - np.sign(zu) * l1) / ((beta + np.sqrt(n[used])) / alpha + l2))

    order = np.random.default_rng(seed)
    learn = [i for i in range(len(rows)) if i % 5 or len(rows) < 20]
    for _ in range(passes):
        for i in order.permutation(learn):
            used, values = rows[i]
            w = weights(used)
            error = _softmax(values @ w)
            error[target[i]] -= 1
            g = values[:, None] * error
            z[used] += g - (np.sqrt(n[used] + g * g) - np.sqrt(n[used])) / alpha * w
            n[used] += g * g
    model = TextClassifier(names, weights(slice(None)), idf, 1.0, lower)
    held = [i for i in range(len(rows)) if not i % 5] or learn
    logits = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in held])
    losses = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 60)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def prediction(model: TextClassifier, text: Column, schema: str) -> Column:
    """Struct of the likeliest label and its probability; nulls for a null text or a model without labels."""
    @F.pandas_udf(f"label {schema}, probability double")
    def predict(values: pd.Series) -> pd.DataFrame:
        best = [(None, None) if v is None or not model.labels else (model.labels[(p := model.probabilities(v)).argmax()], float(p.max())) for v in values]
        return pd.DataFrame(best, columns=["label", "probability"])

    return predict(text)
