"""Lines that repeat an earlier line of the corpus, exactly or but for a few edits.

A segment-partition join. How many edits a line may differ in follows from its length. A
line is cut into one segment more than that, so any line within reach has one of them
whole, moved by a few places at most. Each line is listed under its own segments and
looks up those of its substrings that could be a segment of a line as long or a little
shorter. Lines that share an entry are then compared by a banded edit distance. Everything
runs as DataFrame expressions on the different lines of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.scratch import stored
from flowsentry.session import small_side

# Shorter lines repeat only if they are equal: one edit may well change what "Yes." or a heading says.
LEAST_LENGTH = 40
# Characters that are counted in each line: variants of one text share segments, but rarely these counts.
# An edit changes two of them by one at most.
COUNTED = "eaintrsolhdu0257"
# Digests of lines that are broadcast to pick out their texts: 64 MB at most. More of them are joined by a shuffle.
MOST_IDS = 4_000_000
# A short line that repeats is cut from a text only if it is a sentence of so many words.
SENTENCE_WORDS = 5


def _edits(length: str) -> str:
    """One edit from LEAST_LENGTH characters on, and one more each time that the line is four times as long.

    The binary digits of a number tell how often it can be halved.
    """
    return f"((length(bin(({length}) div {LEAST_LENGTH})) + 1) div 2)"


def _lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each line that is not blank with a 64-bit digest of it as its ``id``."""
    lines = df.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def _telling() -> Column:
    """Whether a line says enough by itself to be a mere repetition elsewhere: it is long, or a sentence."""
    sentence = F.col("line").rlike(r"^\S.*[.!?]\s*$") & (F.size(F.split(F.trim("line"), r"\s+")) >= SENTENCE_WORDS)
    return (F.length("line") >= LEAST_LENGTH) | sentence


def _entry(start: str, size: str) -> Column:
    return F.expr(f"xxhash64(size, segment, substring(line, {start}, {size}))").alias("entry")


def _counts() -> Column:
    """How often a line has each of the counted characters, modulo 16, in the half bytes of one number."""
    counts = [f"shiftleft(cast((octet_length(line) - octet_length(replace(line, '{c}', ''))) & 15 as bigint), {4 * i})" for i, c in enumerate(COUNTED)]
    return F.expr(" | ".join(counts)).alias("counts")


def _differ(place: int) -> str:
    """By how much two counts differ, on a circle of 16."""
    x = f"abs((shiftright(a.counts, {4 * place}) & 15) - (shiftright(b.counts, {4 * place}) & 15))"
    return f"least({x}, 16 - {x})"


def _candidates(lines: DataFrame) -> DataFrame:
    """Pairs of lines, ``a`` no longer than ``b``, of which b has a segment of a where it may be after a few edits."""
    lines = lines.select("id", "line", F.length("line").alias("length"), "counts").where(F.col("length") >= LEAST_LENGTH)
    # Segment n of a line of ``size`` characters starts behind character first and ends with character last.
    first, last = "(size * (segment - 1) div (edits + 1))", "(size * segment div (edits + 1))"
    segments = F.explode(F.expr("sequence(1, cast(edits + 1 as int))")).alias("segment")
    own = lines.select("id", "counts", "line", F.col("length").alias("size"), F.expr(_edits("length")).alias("edits")).select("*", segments)
    own = own.select(_entry(f"cast({first} + 1 as int)", f"cast({last} - {first} as int)"), "id", "counts", F.col("size").alias("length"))
    # A line as long or shorter by ``less``; no more edits than that line allows.
    others = lines.select("id", "counts", "line", "length", F.explode(F.expr(f"sequence(0, cast({_edits('length')} as int))")).alias("less"))
    others = others.select("*", F.expr("length - less").alias("size")).where(F.col("size") >= LEAST_LENGTH)
    others = others.select("*", F.expr(_edits("size")).alias("edits")).where("less <= edits").select("*", segments)
    # If the edits before a segment were more than segments before it, an earlier segment would be whole; likewise behind it.
    low = f"greatest({first} - segment + 1, {first} + less - (edits + 1 - segment), 0)"
    high = f"least({first} + segment - 1, {first} + less + edits + 1 - segment, length - ({last} - {first}))"
    places = others.where(f"{low} <= {high}").select("*", F.explode(F.expr(f"sequence(cast({low} as int), cast({high} as int))")).alias("place"))
    looked_up = places.select(_entry("place + 1", f"cast({last} - {first} as int)"), "id", "counts", "length")
    # Very many lines may share a segment; their counts tell most of them apart before any pair is made.
    close = f"{' + '.join(map(_differ, range(len(COUNTED))))} <= 2 * {_edits('a.length')}"
    pairs = own.alias("a").join(looked_up.alias("b"), F.expr(f"a.entry = b.entry and (a.length < b.length or a.length = b.length and a.id < b.id) and {close}"))
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def repeated_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each line that repeats an earlier one: ``doc``, ``line_no`` (from 0), and the earlier line's ``first_doc``, ``first_line_no``.

    Lines end at line breaks. Equal lines repeat each other. Lines of at least 40 characters
    may differ in one edit, from 160 characters on in two, from 640 on in three, and so on;
    the shorter line counts, and no such pair is missed. Blank lines never repeat.
    Earlier means in a row with a smaller key, or further up in the same row. Null and
    empty texts have no lines. Null keys come before all others. A row that is repeated
    whole counts as one document, so its lines do not repeat themselves. ``telling`` is
    false for short lines that are no sentence, which often repeat with a meaning.
    """
    lines = _lines(df, key, text)
    at = F.struct("doc", "line_no").alias("at")
    different = stored(lines.select("id", "line", at).groupBy("id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times"), F.first("line").alias("line")).withColumn("counts", _counts()), "repeated_lines")
    pairs = stored(_candidates(different), "repeated_lines")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = stored(different.drop("counts", "times").join(small_side(wanted, MOST_IDS), "id", "left_semi"), "repeated_lines")
    side = {x: texts.select(F.col("id").alias(x), F.col("line").alias(f"line_{x}"), F.col("first").alias(f"first_{x}")) for x in "ab"}
    close = pairs.join(side["a"], "a").join(side["b"], "b").where(f"levenshtein(line_a, line_b, cast({_edits('length(line_a)')} as int)) >= 0")
    later = F.when(F.col("first_a") < F.col("first_b"), F.struct(F.col("b").alias("id"), F.col("first_a").alias("earlier"))).otherwise(F.struct(F.col("a").alias("id"), F.col("first_b").alias("earlier")))
    replaced = close.select(later.alias("x")).select("x.*").groupBy("id").agg(F.min("earlier").alias("earlier"))
    # Most lines occur once and have no earlier near one.
    origin = different.select("id", "first", "times").join(replaced, "id", "left").where("times > 1 or earlier is not null")
    origin = stored(origin.select("id", F.coalesce("earlier", "first").alias("origin")), "repeated_lines")
    found = lines.select("id", at, _telling().alias("telling")).join(origin, "id").where("at > origin").drop("id").distinct()
    return found.select("at.*", F.col("origin.doc").alias("first_doc"), F.col("origin.line_no").alias("first_line_no"), "telling")


def without_repeated_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """``df`` with lines cut from ``text`` that repeat an earlier one; rows that lose all their text go.

    A line of fewer than 40 characters is only cut if it is a sentence of five words or
    more that starts without an indent. Other short lines, such as those of code, lists and
    tables, mean something where they stand. Rows without such lines stay as they are,
    null and empty texts included.
    """
    cut = repeated_lines(df, key, text).where("telling").groupBy("doc").agg(F.collect_set("line_no").alias("cut"))
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    joined = rows.join(cut, F.col("key").eqNullSafe(F.col("doc")), "left")
    # Inside the outer transform the text is split once, not once for each line.
    rest = F.transform(F.array(F.split(F.col("row")[text], "\n")), lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut")), lambda i: lines[i]), "\n"))[0]
    joined = joined.withColumn("rest", F.when(F.col("cut").isNotNull(), rest)).where("cut is null or trim(rest) <> ''")
    return joined.withColumn("row", F.when(F.col("cut").isNull(), F.col("row")).otherwise(F.col("row").withField(text, F.col("rest")))).select("row.*")
