"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors are compared in tiles. Each vector is scaled to length one and quantised to
int8; the length of what quantising cut off bounds how far a product of quantised
vectors can be from the true cosine. Only pairs that may reach the threshold within that
bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.components import connected_components, tiles
from flowsentry.llm.scratch import stored

TILE_VECTORS = 2048
# Pairs computed in double precision at once.
PAIRS = 2**16


def _similar_pairs(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices i < j of the rows whose cosine is at least ``threshold``."""
    unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    scale = np.abs(unit).max(1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    coarse = codes * scale
    lost = np.sqrt(((unit - coarse) ** 2).sum(1))
    length = np.sqrt((coarse**2).sum(1))
    found_i, found_j = [], []
    for at in range(0, len(unit), 512):
        rows = slice(at, at + 512)
        # Products of int8 codes are whole numbers that single precision adds exactly up to 1,040 dimensions.
        kind = np.float32 if codes.shape[1] <= 1040 else np.float64
        product = (codes[rows].astype(kind) @ codes.astype(kind).T) * scale[rows] * scale.T
        bound = lost[rows, None] * length + lost + 1e-9
        i, j = np.nonzero(product + bound >= threshold)
        i += at
        i, j = i[i < j], j[i < j]
        for part in range(0, len(i), PAIRS):
            x, y = i[part : part + PAIRS], j[part : part + PAIRS]
            similar = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            found_i.append(x[similar])
            found_j.append(y[similar])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def _least_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the least row that the pairs connect it to."""
    least, before = np.arange(n), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
    return least


def similar_embeddings(df: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93) -> DataFrame:
    """For each row ``key``, ``n_links``, ``component`` (least key it is connected to) and ``kept`` (true for that one).

    Two vectors are linked when their labels are equal and not null and their cosine is at
    least ``threshold``. Vectors that are null, empty or zero, or that hold a null or
    non-finite component, link with nothing; so do vectors of different lengths. Equal
    vectors are compared once and count as many links as there are of them. Rows need
    different keys; those with a null key are left out. An empty table gives an empty result.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(key).alias("node"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where("node is not null")
    rows = rows.withColumn("usable", F.coalesce(usable & F.col("label").isNotNull(), F.lit(False)))
    classes = rows.where("usable").groupBy("label", "vector").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.withColumn("kind", F.struct("label", F.size("vector").alias("length"))), "similar_embeddings")
    key_type = classes.schema["first"].dataType
    schema = T.StructType([T.StructField("a", key_type), T.StructField("b", key_type), T.StructField("links", T.LongType())])

    def compare(tile: pa.Table) -> pa.Table:
        # In order of their keys, the least row of a group is the one with the least key.
        tile = tile.sort_by("first")
        vectors = pa.concat_arrays(tile["vector"].chunks).flatten().to_numpy().reshape(len(tile), -1)
        i, j = _similar_pairs(vectors, threshold)
        # Pairs within a block are counted in one of the block's tiles only.
        block, copies = tile["block"].to_numpy(), tile["copies"].to_numpy()
        counted = (block[i] != block[j]) | tile["home"].to_numpy()[i]
        links = np.bincount(i[counted], copies[j[counted]], len(vectors)) + np.bincount(j[counted], copies[i[counted]], len(vectors))
        least = _least_connected(len(vectors), i, j)
        part = np.flatnonzero((links > 0) | (least != np.arange(len(least))))
        names = pa.concat_arrays(tile["first"].chunks)
        return pa.table({"a": names.take(pa.array(part)), "b": names.take(pa.array(least[part])), "links": pa.array(links[part].astype(np.int64))})

    dealt = tiles(classes, "kind", "first", TILE_VECTORS)
    found = stored(dealt.groupBy("kind", "tile").applyInArrow(compare, schema), "similar_embeddings")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "first")
    named = classes.join(links, "first", "left").join(groups, "first", "left")
    named = named.select("label", "vector", F.lit(True).alias("usable"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component"))
    result = rows.join(named, ["label", "vector", "usable"], "left")
    return result.select(F.col("node").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")).withColumn("kept", F.col(key) == F.col("component"))
