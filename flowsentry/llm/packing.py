"""Packing of documents into training sequences of a fixed number of tokens.

Exact-complement hashing on length counts: for the longest piece left, look up one,
two or three lengths whose sum fills the rest of the sequence exactly, and use that
combination as often as the counts allow. What no combination completes is placed
best-fit, longest first. The work depends on the number of different lengths, not on
the number of documents.

The plan is made once, on how many pieces of each length the whole table has, so it does
not matter how documents lie over partitions. A piece then finds its sequence by its
length and its rank among the pieces of that length; tokens stay where they were encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.encoders import byte_level_encoder, tokenizer_path
from flowsentry.llm.scratch import stored
from flowsentry.session import small_side

# Tokens that one task holds before it writes them: 8 MB.
BLOCK_TOKENS = 2**21
# Bits of a piece's rank among the pieces of its length.
RANK_BITS = 44
# One number for each input partition and length: a hundred megabytes at most are broadcast.
MAX_BROADCAST_RANKS = 1_000_000


class _Lengths:
    """How many pieces of each length are left, with lookups of lengths by their sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._index()

    def _index(self) -> None:
        self.present = self.counts > 0
        self.pair_sums = np.convolve(self.present.astype(np.int32), self.present.astype(np.int32)) > 0

    def take(self, lengths: tuple[int, ...]) -> int:
        """Uses up a combination as often as the counts allow; says how often."""
        need = {n: lengths.count(n) for n in lengths}
        times = int(min(self.counts[n] // k for n, k in need.items()))
        for n, k in need.items():
            self.counts[n] -= times * k
        if times:
            self._index()
        return times

    def _pair(self, total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = self.present[low] & self.present[total - low]
        if total % 2 == 0 and total and self.counts[total // 2] < 2:
            fits[-1] = False
        return (total - int(low[fits][0]), int(low[fits][0])) if fits.any() else None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that add up to ``gap``; longer lengths are preferred."""
        if gap > 0 and self.present[gap]:
            return (gap,)
        if gap > 1 and self.pair_sums[gap] and (pair := self._pair(gap)):
            return pair
        third = np.arange(gap - 2, 0, -1)
        for n in third[self.present[third] & self.pair_sums[gap - third]] if gap > 2 else ():
            self.counts[n] -= 1
            self.present[n] = self.counts[n] > 0
            pair = self._pair(gap - int(n))
            self.counts[n] += 1
            self.present[n] = True
            if pair:
                return (int(n), *pair)
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, and how many sequences to fill with each, that use up ``counts``.

    ``counts[n]`` is the number of pieces of length n, for n from 0 to ``capacity``.
    """
    left, plan = _Lengths(counts), []
    for longest in range(capacity, 0, -1):
        while left.counts[longest]:
            left.counts[longest] -= 1
            left.present[longest] = left.counts[longest] > 0
            rest = left.filling(capacity - longest) if longest < capacity else ()
            left.counts[longest] += 1
            left.present[longest] = True
            if rest is None:
                break
            plan.append(((longest, *rest), left.take((longest, *rest))))
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    gaps = np.zeros(capacity + 1, bool)
    for n in range(capacity, 0, -1):
        todo = int(left.counts[n])
        while todo:
            fitting = np.flatnonzero(gaps[n:])
            if len(fitting):
                gap = n + int(fitting[0])
                lengths, times = open_by_gap[gap].pop()
                used = min(times, todo)
                if used < times:
                    open_by_gap[gap].append((lengths, times - used))
                gaps[gap] = bool(open_by_gap[gap])
            else:
                gap, lengths, used = capacity, (), -(-todo // (capacity // n))
            open_by_gap.setdefault(gap - n, []).append(((*lengths, n), used))
            gaps[gap - n] = True
            todo -= used
    return plan + [x for group in open_by_gap.values() for x in group]


class SequencePlan:
    """Where the pieces of a table go, given how many there are of each length."""

    def __init__(self, counts: np.ndarray, capacity: int):
        slots, ranks, self.sequences = [], np.zeros(capacity + 1, np.int64), 0
        for combination, times in plan_sequences(counts, capacity):
            filled = 0
            for n in combination:
                slots.append(((n << RANK_BITS) + int(ranks[n]), self.sequences, filled))
                ranks[n] += times
                filled += n
            self.sequences += times
        self.first, self.sequence, self.offset = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks (from 0 for each length)."""
        piece = (length << RANK_BITS) + rank
        slot = np.searchsorted(self.first, piece, "right") - 1
        return self.sequence[slot] + piece - self.first[slot], self.offset[slot]


def _token_pieces(df: DataFrame, key: str, text: str, tokenizer: tuple[str, str | None], capacity: int, end_id: int) -> DataFrame:
    """Encoded pieces, each with the partition that made it and its number there among pieces of its length."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "piece", "start", "length", "ids", "part", "nth"]
    types = [df.schema[key].dataType, T.IntegerType(), T.LongType(), T.LongType(), T.BinaryType(), T.IntegerType(), T.LongType()]

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_path(*tokenizer))
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            rows, held = [], 0
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                whole = encode(value or "") + end
                tokens = len(whole) // 4
                first = tokens % capacity or capacity
                for piece, at in enumerate([0, *range(first, tokens, capacity)]):
                    n = capacity if at else first
                    rows.append((k, piece, at, n, whole[4 * at : 4 * (at + n)], part, seen[n]))
                    seen[n] += 1
                held += tokens
                if held >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return df.select(key, text).mapInArrow(encode_all, T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))


def pack_documents(
    df: DataFrame,
    key: str,
    text: str,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row for each piece of a document: ``key``, ``piece``, ``start``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit bytes. ``piece``
    counts from 0 and ``start`` is the number of the document's ids before it. Each
    document ends with ``end_id``; one with more than ``capacity`` ids is cut so that
    its first piece takes the remainder and all others are full. The pieces of a
    sequence follow each other without gaps from ``offset`` 0. Sequence ids count from
    0. Null texts count as empty (one ``end_id``); rows with null or repeated keys are
    packed like others; very long texts become many full pieces; an empty table gives an
    empty result.
    """
    pieces = stored(_token_pieces(df, key, text, (tokenizer, tokenizer_dir), capacity, end_id), "token_pieces")
    made = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "token_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = SequencePlan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.place(length.to_numpy(), rank.to_numpy()))))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = made.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(small_side(ranks, MAX_BROADCAST_RANKS), ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("key").alias(key), "piece", "start", "ids", "at.sequence_id", "at.offset")
