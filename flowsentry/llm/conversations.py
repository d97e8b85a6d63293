"""The tree of all beginnings of conversations, built from z-fast tries.

Conversations that begin alike share the nodes of their common turns. Each task builds a
trie of the conversations it reads, batch by batch. Turns without a branch share one
edge, and a table finds an edge by the digest of the beginning at its two-fattest depth,
the depth in it that most halvings lead to. So a binary search over depths finds where a
conversation leaves the trie. Expanded edges of all tasks are then added up, node by node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.scratch import stored

# A beginning is known by a digest of so many bytes.
DIGEST = 16
# A task's trie is handed on when it holds so many turns: about 100 MB.
MOST_TURNS = 500_000


class _Edge:
    """Turns ``low`` + 1 to ``high`` of the conversation ``path``, which all that reach the edge's end share."""

    __slots__ = ("high", "least", "lengths", "low", "parent", "path", "sums")

    def __init__(self, path: bytes, lengths: list[int], low: int, high: int, parent: _Edge | None, columns: int):
        self.path, self.lengths, self.low, self.high, self.parent = path, lengths, low, high, parent
        self.sums, self.least = [0] * columns, None

    def add(self, values: list[int], least) -> None:
        self.sums = [a + b for a, b in zip(self.sums, values, strict=True)]
        if least is not None and (self.least is None or least < self.least):
            self.least = least


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


def _at(path: bytes, depth: int) -> bytes:
    """Digest of the first ``depth`` turns."""
    return path[DIGEST * (depth - 1) : DIGEST * depth]


class PrefixTrie:
    """A z-fast trie of conversations, each given as the digests of all its beginnings in one string."""

    def __init__(self, columns: int):
        self.columns, self.turns = columns, 0
        self.root = _Edge(b"", [], 0, 0, None, columns)
        self.edges: list[_Edge] = [self.root]
        self.by_handle: dict[bytes, _Edge] = {}
        self.by_first_turn: dict[bytes, _Edge] = {}

    def _exit(self, path: bytes, size: int) -> tuple[_Edge, int]:
        """The edge where a conversation leaves the trie, and how many turns they share."""
        edge, low, high = self.root, 0, size
        while low < high:
            depth = two_fattest(low, high)
            found = self.by_handle.get(_at(path, depth))
            if found is None:
                high = depth - 1
            elif found.high <= size and _at(path, found.high) == _at(found.path, found.high):
                edge, low = found, found.high
            else:
                return found, self._shared(found, path, depth, size)
        below = self.by_first_turn.get(_at(path, low + 1)) if low < size else None
        return (below, self._shared(below, path, low + 1, size)) if below else (edge, low)

    @staticmethod
    def _shared(edge: _Edge, path: bytes, known: int, size: int) -> int:
        low, high = known, min(edge.high, size)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if _at(path, middle) == _at(edge.path, middle) else (low, middle - 1)
        return low

    def _list(self, edge: _Edge) -> None:
        self.by_handle[_at(edge.path, two_fattest(edge.low, edge.high))] = edge
        self.by_first_turn[_at(edge.path, edge.low + 1)] = edge

    def insert(self, path: bytes, lengths: list[int], values: list[int], key) -> None:
        size = len(path) // DIGEST
        edge, depth = self._exit(path, size)
        if depth < edge.high:
            del self.by_handle[_at(edge.path, two_fattest(edge.low, edge.high))]
            upper = _Edge(edge.path, edge.lengths, edge.low, depth, edge.parent, self.columns)
            edge.low, edge.parent = depth, upper
            self.edges.append(upper)
            self._list(upper)
            self._list(edge)
            edge = upper
        if depth < size:
            edge = _Edge(path, lengths, depth, size, edge, self.columns)
            self.edges.append(edge)
            self._list(edge)
            self.turns += size
        edge.add(values, key)

    def nodes(self) -> Iterator[tuple]:
        """Every beginning: its digest, its parent's, depth, length of its last turn, sums and least key below it."""
        for edge in sorted(self.edges, key=lambda e: e.high, reverse=True):
            if edge.parent:
                edge.parent.add(edge.sums, edge.least)
            for depth in range(edge.low + 1, edge.high + 1):
                yield _at(edge.path, depth), _at(edge.path, depth - 1) if depth > 1 else b"", depth, edge.lengths[depth - 1], *edge.sums, edge.least
        yield b"", None, 0, 0, *self.root.sums, self.root.least


def _paths(turns: DataFrame, conversation: str, place: str, role: str, text: str, everyone: DataFrame | None) -> DataFrame:
    """For each conversation the digests of its beginnings and the lengths of its turns."""
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.md5(F.concat(F.length(role_text[0]).cast("string"), F.lit(":"), *role_text)))
    turn = F.struct(F.col(place).alias("place"), digest.alias("digest"), F.length(role_text[1]).alias("length"))
    talks = turns.select(F.col(conversation).alias("key"), turn.alias("turn")).groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if everyone is not None:
        talks = everyone.select(F.col(conversation).alias("key")).distinct().join(talks, "key", "left")
    schema = T.StructType([talks.schema["key"], T.StructField("path", T.BinaryType()), T.StructField("lengths", T.ArrayType(T.IntegerType()))])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                path, last = [], b""
                for x in digests or ():
                    last = xxhash.xxh3_128_digest(last + x)
                    path.append(last)
                paths.append(b"".join(path))
            lengths = [x or [] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), pa.array(lengths, pa.list_(pa.int32()))], names=schema.names)

    return talks.where("key is not null").select("key", "turns.digest", "turns.length").mapInArrow(chain, schema)


def _added_up(paths: DataFrame, columns: list[str]) -> DataFrame:
    """For each beginning the sums of ``columns`` over the conversations that have it, and the least of their keys."""
    fields = [("node", T.BinaryType()), ("parent", T.BinaryType()), ("depth", T.LongType()), ("length", T.LongType()), *((c, T.LongType()) for c in columns), ("least", paths.schema["key"].dataType)]
    schema = T.StructType([T.StructField(*f) for f in fields])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kinds = PrefixTrie(len(columns)), None

        def expanded() -> Iterator[pa.RecordBatch]:
            rows = []
            for row in trie.nodes():
                rows.append(row)
                if len(rows) == 10_000 or not row[2]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=schema.names)
                    rows = []

        for batch in batches:
            kinds = [pa.binary(), pa.binary(), *[pa.int64()] * (2 + len(columns)), batch.schema.field(0).type]
            for key, path, lengths, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                trie.insert(path, lengths, values, key)
            if trie.turns >= MOST_TURNS:
                yield from expanded()
                trie = PrefixTrie(len(columns))
        if kinds:
            yield from expanded()

    found = paths.select("key", "path", "lengths", *columns).mapInArrow(grow, schema).groupBy("node")
    return found.agg(*(F.first(c).alias(c) for c in ("parent", "depth", "length")), *(F.sum(c).alias(c) for c in columns), F.min("least").alias("least"))


def _ends(paths: DataFrame) -> DataFrame:
    """For each beginning that is a whole conversation, the SHA-256 of the keys of these conversations in order.

    Rows are sorted and then read as a stream, so however many conversations are alike, none are gathered.
    """
    ends = paths.select(F.substring("path", -DIGEST, DIGEST).alias("node"), "key")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for node, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == last:
                    state.update(f",{key}".encode())
                else:
                    done += [(last, state.hexdigest())] if state else []
                    last, state = node, hashlib.sha256(str(key).encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate((pa.binary(), pa.string()))], names=["node", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends"])

    return ends.repartition("node").sortWithinPartitions("node", "key").mapInArrow(digest, "node binary, ends string")


def conversation_tree(turns: DataFrame, conversation: str, place: str, role: str, text: str, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning (the first ``depth`` turns) of the conversations in ``turns``.

    ``conv_id`` is the least id of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the beginning one turn shorter. ``n_children`` counts the
    beginnings one turn longer and ``n_leaves`` those below, or this one, that nothing
    continues. ``saved_tokens`` is what storing shared turns once saves below and here, in
    characters. ``ends_sha256`` digests the ids of the conversations that end here.

    Turns are ordered by ``place``, null first, equal places by content; repeated rows are
    repeated turns. A null role or text is empty. Rows with a null id are left out.
    ``everyone`` may name conversations that have no turns. Without conversations the
    result is empty. A conversation's digests must fit in memory, its texts need not.
    """
    paths = stored(_paths(turns, conversation, place, role, text, everyone), "conversations")
    nodes = _added_up(paths.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"])
    nodes = stored(nodes, "conversations")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("least").alias("parent_conv_id"))
    values = {"leaves": F.col("n_children").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("length")}
    nodes = stored(nodes.join(children, "node", "left").withColumns(values), "conversations")
    # A conversation's own nodes are those where it has the least id. They end its path, so what
    # lies below a node is all that its conversations own, but for the own nodes above it.
    owned = nodes.groupBy(F.col("least").alias("key")).agg(*(F.sum(c).alias(c) for c in values))
    below = _added_up(paths.join(owned, "key", "left").fillna(0, list(values)), list(values)).select("node", *(F.col(c).alias(f"{c}_below") for c in values))
    above = Window.partitionBy("least").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    whole = nodes.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in values}).join(below, "node")
    whole = whole.join(_ends(paths), "node", "left").join(parents, "parent", "left")
    return whole.select(
        F.col("least").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaves_below") - F.col("leaves_above")).alias("n_leaves"),
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
