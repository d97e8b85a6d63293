"""Benchmark questions in documents, also with other numbers, names and units.

Both sides are turned into templates: numbers, units and names become typed
placeholders. Templates are cut into windows of eight words, and documents are joined
with benchmark items on equal windows. What fills the placeholders must then fit: each
value of the question stands for one value throughout an occurrence of it. A document
may hold a question several times with different values, so each occurrence is judged
by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.encoders import Memory
from flowsentry.llm.scratch import stored

WINDOW = 8
# Windows with fewer words besides numbers, units and names must be equal in these too: a list of
# numbers has the template of any other.
FIXED_WORDS = 3
# Items with fewer words say too little to be recognised.
LEAST_WORDS = 5
# Shares of an item's windows that must occur, and of its values that must have one counterpart.
COVERED, CONSISTENT = 0.4, 0.8
# Window hashes are first looked up in a bitmap of this many bits, whatever the benchmark's size.
BITMAP_BITS = 27
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms kb mb gb tb hz w kw v a c f k % $ € £ usd eur gbp meter meters metre metres kilometer kilometers mile miles foot feet inch inches gram grams kilogram kilograms pound pounds liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees".split())
_NUMBER = re.compile(r"[+-]?\d[\d.,:/]*")
_EDGES = re.compile(r"^[^\w%$€£+-]+|[^\w%$€£]+$")
_SKIP, _NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = range(4)
_CAPITAL, _ENDS = 1, 2


def _read(word: str) -> int:
    """A word's template code, with two low bits: whether it may be a name, and whether it ends a sentence."""
    flags = _ENDS * word.rstrip("\"')]*#%&$!").endswith((".", "!", "?", ":"))
    core = _EDGES.sub("", word)
    if not core or not any(c.isalnum() or c in "%$€£" for c in core):
        return _SKIP << 2 | flags
    if _NUMBER.fullmatch(core.strip("%$€£")):
        return _NUMBER_SLOT << 2 | flags
    if core.lower() in UNITS:
        return _UNIT_SLOT << 2 | flags
    return (xxhash.xxh3_64_intdigest(core.lower()) | 4096) & ~3 & (2**64 - 1) | flags | _CAPITAL * (core[0].isupper() and not core.isupper())


_code = Memory(_read)


def _template(text: str) -> tuple[np.ndarray, list[str]]:
    """Codes of the text's words with placeholders filled in, and the words."""
    words = text.split()
    codes = np.fromiter(map(_code.__getitem__, words), np.uint64, len(words))
    starts = np.concatenate([[True], (codes[:-1] & np.uint64(_ENDS)) > 0]) if len(words) else np.zeros(0, bool)
    named = ((codes & np.uint64(_CAPITAL)) > 0) & ~starts
    codes = np.where(named, np.uint64(_NAME_SLOT), codes >> np.uint64(2))
    used = codes != _SKIP
    return codes[used], [w for w, u in zip(words, used.tolist(), strict=True) if u] if not used.all() else words


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    hashes = np.full(max(len(codes) - size + 1, 0), size, np.uint64)
    for i in range(size if len(hashes) else 0):
        hashes = (hashes ^ codes[i : i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def _telling_windows(codes: np.ndarray, words: list[str], size: int) -> np.ndarray:
    """Hashes of the windows' templates; of the very words where the template alone says too little."""
    hashes = _windows(codes, size)
    slots = codes <= _NAME_SLOT
    fixed = np.cumsum(np.concatenate([[0], ~slots]))
    vague = fixed[size:] - fixed[:-size] < FIXED_WORDS if len(hashes) else np.zeros(0, bool)
    if vague.any():
        literal = codes.copy()
        literal[slots] = [xxhash.xxh3_64_intdigest(_EDGES.sub("", words[i]).lower()) for i in np.flatnonzero(slots)]
        hashes = np.where(vague, _windows(literal, size), hashes)
    return hashes


def _window_rows(df: DataFrame, key: str, text: str, sizes: list[int] | None, bitmap=None) -> DataFrame:
    """The windows of each text with their place and the values in their placeholders.

    With a ``bitmap``, windows that it does not hold are left out. Without ``sizes``, a
    text shorter than a window is one window of its own length.
    """
    schema = T.StructType([T.StructField("owner", df.schema[key].dataType), *(T.StructField(*x) for x in [("window", T.LongType()), ("place", T.IntegerType()), ("size", T.IntegerType()), ("of", T.IntegerType()), ("values", T.ArrayType(T.StringType()))])])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], [], [], []]
            for row, value in enumerate(batch.column(1).to_pylist()):
                codes, words = _template(value or "")
                for size in sizes or [min(WINDOW, len(codes))]:
                    if size < LEAST_WORDS:
                        continue
                    hashes = _telling_windows(codes, words, size)
                    places = np.arange(len(hashes)) if bitmap is None else np.flatnonzero(bitmap.value[hashes >> np.uint64(67 - BITMAP_BITS)] >> (hashes & np.uint64(7)).astype(np.uint8) & 1)
                    for place in places.tolist():
                        slots = [_EDGES.sub("", words[place + i]).lower() for i in range(size) if codes[place + i] <= _NAME_SLOT]
                        for column, x in zip(found, (row, int(hashes[place]) - 2**63, place, size, len(hashes), slots), strict=True):
                            column.append(x)
            columns = [batch.column(0).take(pa.array(found[0], pa.int32())), *(pa.array(x, kind) for x, kind in zip(found[1:], (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string())), strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(key, text).mapInArrow(rows, schema)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of all windows; at most its own size reaches the driver, however many there are."""
    unsigned = F.col("window").bitwiseXOR(F.lit(-(2**63)))
    byte, bit = F.shiftrightunsigned(unsigned, 67 - BITMAP_BITS), F.expr("shiftleft(1, cast(window & 7 as int))")
    found = windows.groupBy(byte.alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(2 ** (BITMAP_BITS - 3), np.uint8)
    bitmap[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def _occurrences() -> str:
    """The possible occurrences of an item that an equal window belongs to.

    Windows of one occurrence have the same shift between their places in the document and
    in the item, or nearly so if words were put in or left out. Bands of shifts overlap by half
    and are no wider than the item is long, so that no band mixes copies that follow each
    other. The whole document is one more, for an item whose parts lie far apart.
    """
    band = "greatest((of + size - 1) div 2, 1)"
    return f"""array(struct('document' as kind, 0L as shift),
                     struct('exact' as kind, cast(at - place as long) as shift),
                     struct('band' as kind, floor((at - place) / {band}) as shift),
                     struct('band' as kind, floor((at - place) / {band}) - 1 as shift))"""


def benchmark_leaks(df: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc``, ``item``, ``covered`` and ``consistent``.

    ``covered`` is the share of the item's windows that an occurrence in the document has,
    and ``consistent`` the share of its numbers, names and units with one counterpart there;
    both are those of the occurrence that covers most.
    Items of fewer than five words are not looked for. Passages of little but numbers, units
    and names only count if these are the same. Null and empty texts contain and
    match nothing; rows with null keys are left out; rows with equal keys count as one.
    """
    items = stored(_window_rows(benchmark.where(F.col(item).isNotNull()), item, item_text, None).withColumnRenamed("owner", "item"), "benchmark_leaks")
    sizes = [r[0] for r in items.select("size").distinct().collect()] or [WINDOW]
    bitmap = df.sparkSession.sparkContext.broadcast(_bitmap(items))
    hits = _window_rows(df.where(F.col(key).isNotNull()), key, text, sizes, bitmap).select(F.col("owner").alias("doc"), "window", F.col("place").alias("at"), F.col("values").alias("found"))
    pairs = hits.join(items, "window").select("doc", "item", "place", "of", F.arrays_zip("values", "found").alias("slots"), F.inline(F.expr(_occurrences())))
    leaks = pairs.groupBy("doc", "item", "kind", "shift").agg(F.count_distinct("place").alias("places"), F.first("of").alias("of"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    counterparts = F.size(F.array_distinct(F.col("slots.values"))) / F.size("slots")
    leaks = leaks.select("doc", "item", (F.col("places") / F.col("of")).alias("covered"), F.when(F.size("slots") > 0, counterparts).otherwise(1.0).alias("consistent"))
    leaks = leaks.where((F.col("covered") >= COVERED) & (F.col("consistent") >= CONSISTENT))
    return leaks.groupBy("doc", "item").agg(F.max(F.struct("covered", "consistent")).alias("best")).select("doc", "item", "best.*")
