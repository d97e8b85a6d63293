"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its five-word shingles. Its signature keeps 16 bits of each of
60 minimum hashes. Two signatures that differ in at most 19 places have one of ten
chunks of six places in which they differ at most once (pigeonhole). So each chunk is
indexed under each of its six subsets of five places, and documents that share an entry
are candidates. Candidates are compared by signature and then on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.components import connected_components, tiles
from flowsentry.llm.encoders import Memory
from flowsentry.llm.scratch import stored
from flowsentry.session import small_side

SHINGLE_WORDS = 5
# Similar: 100 * intersection >= 75 * union.
PERCENT = 75
CHUNKS, PLACES = 10, 6
SIGNATURE = CHUNKS * PLACES
# Of sets with three quarters in common, one pair in ten million differs in more places than this.
MOST_DIFFERENT = 33
# Documents compared in one task at once.
TILE_NODES = 4000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(0, 2**63, (2, SIGNATURE), np.uint64) * np.uint64(2) + np.uint64(1)
_word_hash = Memory(xxhash.xxh3_64_intdigest)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the different five-word shingles; of all words together if they are fewer."""
    # Bytes split and change case in ASCII only: words are what stands between space, tab and line breaks.
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    if not span:
        return hashes
    shingles = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        shingles = _mixed(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[at : at + 2048, None] ^ _SEEDS[0]) * _SEEDS[1]).min(0))
    return (_mixed(least) >> np.uint64(48)).astype("<u2")


def _sketches(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each document the size of its set, a digest of the set, and its signature."""
    schema = T.StructType([T.StructField("node", df.schema[key].dataType), T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("signature", T.BinaryType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([_signature(s).tobytes() if len(s) else None for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(key, text).mapInArrow(sketch, schema)


def _index_entries(classes: DataFrame) -> DataFrame:
    """Each signature under its sixty entries: a chunk of it without one of the chunk's places."""
    schema = T.StructType([T.StructField("entry", T.LongType()), classes.schema["node"]])
    place = _mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)).reshape(CHUNKS, PLACES)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = np.array([np.frombuffer(s, "<u2") for s in batch.column(1).to_pylist()], np.uint64).reshape(-1, CHUNKS, PLACES)
            parts = _mixed(signatures + place)
            found = _mixed(parts.sum(2, keepdims=True) - parts + place).reshape(-1).view(np.int64)
            nodes = batch.column(0).take(pa.array(np.repeat(np.arange(len(signatures)), SIGNATURE)))
            yield pa.RecordBatch.from_arrays([pa.array(found), nodes], names=["entry", "node"])

    return classes.select("node", "signature").mapInArrow(entries, schema)


def _linked(nodes: list, texts: list[str], signatures: list[bytes]) -> tuple[list, list]:
    """Links that connect all documents of a tile that are connected by similar sets.

    Each document in turn collects its similar ones among those that no other has
    collected, so that a large group of copies does not compare all its pairs.
    """
    sets = [shingle_set(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    codes = np.array([np.frombuffer(s, "<u2") for s in signatures])
    left, a, b = np.arange(len(sets)), [], []
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            x = waiting.pop()
            near = (100 * np.minimum(sizes[left], sizes[x]) >= PERCENT * np.maximum(sizes[left], sizes[x])) & ((codes[left] != codes[x]).sum(1) <= MOST_DIFFERENT)
            if not near.any():
                continue
            tried = left[near]
            flat = np.concatenate([sets[i] for i in tried])
            at = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
            shared = np.add.reduceat(sets[x][at] == flat, np.concatenate([[0], np.cumsum(sizes[tried])[:-1]]), dtype=np.int64)
            similar = tried[100 * shared >= PERCENT * (sizes[tried] + sizes[x] - shared)]
            a += [nodes[x]] * len(similar)
            b += [nodes[i] for i in similar]
            waiting += similar.tolist()
            left = np.setdiff1d(left, similar, assume_unique=True)
    return a, b


def near_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each row ``key``, ``n_shingles``, ``component`` (least key of its group) and ``kept`` (true for that one).

    Documents are linked when their sets have three quarters in common, and groups are
    what links connect. Null, empty and blank texts have no shingles and link with
    nothing. Rows with a null key link with nothing and are kept. Rows with equal keys
    count as one document. An empty table gives an empty result.
    """
    sketches = stored(_sketches(df, key, text), "near_duplicates")
    usable = sketches.where("n_shingles > 0 and node is not null")
    # Documents with equal sets are one node from here on, named by the least of their keys.
    classes = stored(usable.groupBy("digest").agg(F.min("node").alias("node"), F.first("signature").alias("signature")), "near_duplicates")
    entries = _index_entries(classes)
    shared = entries.groupBy("entry").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = entries.join(shared.select("entry", "least"), "entry").where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    members = stored(tiles(clusters.join(classes.select("node", "signature"), "node"), "cluster", "node", TILE_NODES), "near_duplicates")
    node_type = classes.schema["node"].dataType
    schema = T.StructType([T.StructField("a", node_type), T.StructField("b", node_type)])

    def confirm(tile: pa.Table) -> pa.Table:
        kind = tile.schema.field("node").type
        a, b = _linked(*(tile[c].to_pylist() for c in ("node", "text", "signature")))
        return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})

    texts = df.select(F.col(key).alias("node"), F.col(text).alias("text"))
    confirmed = texts.join(small_side(members), "node").groupBy("cluster", "tile").applyInArrow(confirm, schema)
    groups = connected_components(confirmed)
    named = classes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = sketches.drop("signature").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("node"))
    return found.select(F.col("node").alias(key), "n_shingles", F.when(F.col("node").isNotNull(), component).alias("component")).withColumn("kept", F.coalesce(F.col(key) == F.col("component"), F.lit(True)))
