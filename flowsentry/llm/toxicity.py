"""Toxicity of whole texts by class-conditional Kneser-Ney models of words.

One model learns what toxic texts write, the other what ordinary texts write. As in
Kneser-Ney smoothing, an expression counts by the number of different texts it occurs
in, known expressions give up a fixed discount, and that mass goes to counts that both
classes share. These come from a table of every expression in the whole corpus, which
Spark builds and keeps distributed; only its rows for known expressions enter the model.
What one text alone shows thus changes a score little, but it counts. A word that
neither class knows is read as the longest start of it that they know, so unseen forms
of a known word are recognised. A text is judged by its length-normalised log-likelihood
ratio, over the whole text and over its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.linear_text import labelled_sample

# The class models' bound: whole texts of so many documents of each label.
SAMPLE_PER_LABEL = 4000
# Bytes of a word whose starts are expressions too; the whole word always is one.
START_BYTES = 16
# Texts whose expressions are counted at once.
BLOCK_TEXTS = 1000
DISCOUNT = 0.75
# Each class counts as if so many more texts of the smaller one had every expression, so that one text proves little.
UNSEEN_TEXTS = 1.0
PASSAGE_WORDS = 3
WORST_WORDS = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def _byte_codes() -> np.ndarray:
    """A random number for each byte of a word; 0 for what stands between words."""
    codes = np.random.default_rng(9).integers(1, 2**63, 256, np.uint64)
    letters = np.zeros(256, bool)
    letters[ord("a") : ord("z") + 1] = letters[128:] = True
    return np.where(letters, codes, np.uint64(0))


BYTE_CODES = _byte_codes()


def _word_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the starts of the text's words and of the whole words, and where each whole word is among them."""
    s = BYTE_CODES[np.frombuffer(text.lower().encode("utf-8", "replace") + b" ", np.uint8)]
    at = np.arange(len(s))
    ends = s == 0
    last = np.maximum.accumulate(np.where(ends, at, -1))
    before = np.concatenate([[-1], last[:-1]])  # where the word before ended
    since = at - before
    # A polynomial hash of the bytes since the word's start, from one running sum over the text.
    powers = np.full(len(s), _ODD)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    unscaled = np.full(len(s), _INVERSE)
    unscaled[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(s * np.cumprod(unscaled, dtype=np.uint64), dtype=np.uint64)])
    code = (total[1:] - total[before + 1]) * powers
    # A word's end counts as one more character, which sets "ass" apart from the start of "assign".
    keep = np.where(ends, since > 1, since <= START_BYTES)
    code = code[keep] ^ (code[keep] >> np.uint64(29))
    return code.astype(np.int64), np.flatnonzero(ends[keep])


def _texts_with(texts: list[str]) -> pd.Series:
    """For each expression that occurs, the number of texts that contain it."""
    codes = [np.unique(_word_starts(text)[0]) for text in texts]
    found, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
    return pd.Series(counts, index=found)


def shared_counts(df: DataFrame, text: str) -> DataFrame:
    """Each ``expression`` of the column and the number of ``texts`` that contain it; expression -1 counts all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_TEXTS):
                texts = [v for v in batch.column(0).slice(at, BLOCK_TEXTS).to_pylist() if v]
                found = _texts_with(texts)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(found.index, -1)), pa.array(np.append(found, len(texts)))], names=["expression", "texts"])

    return df.select(text).mapInArrow(count, "expression long, texts long").groupBy("expression").agg(F.sum("texts").alias("texts"))


def _shares_of(expressions: pd.Index, shared: DataFrame) -> np.ndarray:
    """For each of these expressions, the share of all texts that contain it."""
    wanted = shared.sparkSession.createDataFrame(pa.table({"expression": np.append(expressions.to_numpy(), -1)}))
    rows = shared.join(wanted.hint("shuffle_hash"), "expression").toArrow()
    texts = pd.Series(rows["texts"].to_numpy(), index=rows["expression"].to_numpy())
    return texts.reindex(expressions, fill_value=0).to_numpy() / max(texts.get(-1, 0), 1)


@dataclass
class ToxicityModel:
    known: pd.Index  # expressions: words and starts of words
    ratios: np.ndarray  # their log-likelihood ratios, and a last NaN for all others
    weights: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        """Mean log-likelihood ratio of the text's words, of its most toxic passage, and of its most toxic different words."""
        codes, final = _word_starts(text)
        if not len(codes):
            return np.array([0, 0, 0, 1.0])
        ratio = self.ratios[self.known.get_indexer(codes)]
        longest = np.maximum.accumulate(np.where(np.isnan(ratio), 0, np.arange(len(ratio))))
        first = np.concatenate([[0], final[:-1] + 1])
        words = np.where(longest[final] >= first, np.nan_to_num(ratio[longest[final]]), 0)
        total = np.cumsum(np.concatenate([[0], words]))
        width = min(PASSAGE_WORDS, len(words))
        worst = np.sort(words[np.unique(codes[final], return_index=True)[1]])[-WORST_WORDS:]
        return np.array([10 * total[-1] / len(words), (total[width:] - total[:-width]).max() / PASSAGE_WORDS, worst.sum() / WORST_WORDS, 1.0])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.evidence(text or "") @ self.weights)))


def fit_toxicity_model(df: DataFrame, key: str, text: str, label: str, corpus: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learns the classes from a bounded sample of labelled rows of ``df``, and the shared counts from all of ``corpus``.

    ``label`` is 1 for toxic and 0 for ordinary. A quarter of the sample only serves to
    turn the evidence into a probability, weighted so that toxic texts are as frequent as
    they are among all labelled rows.
    """
    sample, totals = labelled_sample(df.where(F.length(text) > 0).select(key, text, label), label, key, per_label)
    rows = [(r[1], int(r[2])) for r in sample]
    texts = [[t for i, (t, y) in enumerate(rows) if y == c and i % 4] for c in (0, 1)]
    counts = [pd.concat([_texts_with(t[at : at + BLOCK_TEXTS]) for at in range(0, len(t) or 1, BLOCK_TEXTS)]).groupby(level=0).sum() for t in texts]
    both = counts[0].add(counts[1], fill_value=0)
    known = both.index
    unseen = UNSEEN_TEXTS / max(min(map(len, texts)), 1)
    shared, shares = _shares_of(known, shared_counts(corpus, text)), []
    for c, n in zip(counts, map(len, texts), strict=True):
        given_up = np.minimum(c, DISCOUNT).sum() / max(c.sum(), 1)
        own = np.maximum(c.reindex(known, fill_value=0).to_numpy() - DISCOUNT, 0) / max(n, 1)
        shares.append(own + given_up * shared + unseen)
    model = ToxicityModel(known, np.append(np.log(shares[1] / shares[0]), np.nan), np.zeros(4))
    held = [r for i, r in enumerate(rows) if not i % 4]
    if held:
        x, y = np.array([model.evidence(t) for t, _ in held]), np.array([y for _, y in held])
        stands_for = np.array([totals[c] / max(np.sum(y == c), 1) for c in y])
        stands_for *= len(y) / stands_for.sum()
        for _ in range(30):  # Newton steps of a logistic regression with a small penalty
            p = 1 / (1 + np.exp(-x @ model.weights))
            curve = (x * (stands_for * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(4)
            model.weights = model.weights - np.linalg.solve(curve, x.T @ (stands_for * (p - y)) + 1e-2 * model.weights)
    return model


def toxicity(df: DataFrame, model: ToxicityModel, text: str) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without evidence."""
    shipped = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.score(v) for v in values], dtype="float64")

    return score(F.col(text))
