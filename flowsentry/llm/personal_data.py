"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their
usual form. The random field learns from these finds, also rewritten in other common
forms, and then reads the places where digits or signs leave room for more. It scores
whole spans by their shape, checksum, parts and neighbouring words. A dynamic programme
over spans of bounded length chooses boundaries and kinds together, so that two card
numbers in a row, which a pattern takes for one number too many, come apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry.llm.linear_text import labelled_sample
from flowsentry.llm.scratch import stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Places that may hold more: numbers with their usual separators, and words around an at sign or what stands for one.
_NUMBERS = re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ().+/-]{0,3}[0-9])+(?!\w)")
_AT = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+")
_PART = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_WORD = re.compile(r"[^\W\d_]+")
# A span has so many parts (numbers, words and signs) at most, and a number so many digits at least.
MOST_PARTS, LEAST_DIGITS = 16, 7
CONTEXT = 24
# The training sample's bound: places with and places without a find.
SAMPLE = 300
# Log-odds by which a span must beat its absence.
CAUTION = 2.0

REGION = "array<struct<at:int,text:string,before:string,after:string>>"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(not p or p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in a usual form, in order; spans of one kind don't overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, EMAIL, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    found += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 11 and _is_card(m[0])]
    if "+" in text:
        found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _places(text: str) -> list[tuple[int, str, str, str]]:
    """Where more may be found: (start, text, text before, text after)."""
    found = [m for m in _NUMBERS.finditer(text) if m.end() - m.start() >= LEAST_DIGITS and len(_digits(m[0])) >= LEAST_DIGITS]
    if "@" in text or "at)" in text or "at]" in text:
        found += _AT.finditer(text)
    return [(m.start(), m[0], text[max(m.start() - CONTEXT, 0) : m.start()], text[m.end() : m.end() + CONTEXT]) for m in found]


def _features(span: str, before: str, after: str) -> list[str]:
    """What a span looks like as a whole, and what stands next to it."""
    digits = _digits(span)
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span))
    groups = [len(g) for g in re.findall("9+", shape)]
    words = _WORD.findall(before)
    found = [
        "any",
        f"signs {''.join(sorted(set(shape) - set('9a ')))}",
        f"first {shape[0]}",
        f"after {words[-1].lower()}" if words else "after nothing",
        f"goes on {before[-1:].isalnum() or before.rstrip(' ')[-1:] in tuple('+-./(')} {after[:1].isalnum() or after[:1] in tuple('-/')}",
    ]
    if "@" in span or "at)" in span or "at]" in span:
        return [*found, "at", f"dots behind it {re.split('@|at[)]|at]', span)[-1].count('.') > 0 or 'dot' in span}"]
    return [
        *found,
        f"shape {shape}" if len(shape) < 40 else "long",
        f"digits {min(len(digits), 20)}",
        f"groups {groups[-3:]}",
        f"number of groups {min(len(groups), 6)}",
        f"card {_is_card(span)} {len(digits) == 16}",
        f"ip {_is_ip(span)}" if span.count(".") == 3 else "no ip",
    ]


def _candidates(text: str, before: str, after: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """How many parts a place has, and its spans: (first part, part behind, start, end, features)."""
    parts = [(m.start(), m.end()) for m in _PART.finditer(text)]
    # How many digits stand before each part.
    digits = np.cumsum([0, *(b - a if text[a].isdigit() else 0 for a, b in parts)]).tolist()
    letters = any(c.isalpha() for c in text)
    spans = []
    for i, (start, _) in enumerate(parts):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i + 1, min(i + MOST_PARTS, len(parts)) + 1):
            end = parts[j - 1][1]
            if text[end - 1].isalnum() and (letters or LEAST_DIGITS <= digits[j] - digits[i] <= 19):
                spans.append((i, j, start, end, _features(text[start:end], (before + text[:start])[-CONTEXT:], (text[end:] + after)[:CONTEXT])))
    return len(parts), spans


class SpanField:
    """A semi-Markov conditional random field over the parts of a place; what no span covers scores 0."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}

    def _scores(self, features: list[str]) -> np.ndarray:
        known = [self.weights[f] for f in features if f in self.weights]
        return np.sum(known, 0) if known else np.full(len(KINDS), -20.0)

    def learn(self, places: list[tuple[str, str, str, set[tuple[int, int, int]]]], passes: int = 4, rate: float = 0.3, penalty: float = 1e-3) -> None:
        """Raises the likelihood of the true spans, (start, kind, end), of each place."""
        read = [(*_candidates(text, before, after), true) for text, before, after, true in places]
        squares: dict[str, np.ndarray] = {}
        for _, spans, _ in read:
            for f in {f for s in spans for f in s[4]}:
                self.weights.setdefault(f, np.zeros(len(KINDS)))
                squares.setdefault(f, np.full(len(KINDS), 1e-2))
        order = np.random.default_rng(0)
        for _ in range(passes):
            for k in order.permutation(len(read)):
                size, spans, true = read[k]
                if not spans:
                    continue
                scores = [self._scores(s[4]) for s in spans]
                total = np.array([np.logaddexp.reduce(s) for s in scores])
                ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
                for n, (i, j, *_) in enumerate(spans):
                    ending[j].append(n)
                    starting[i].append(n)
                left, right = np.zeros(size + 1), np.zeros(size + 1)
                for j in range(1, size + 1):
                    left[j] = np.logaddexp.reduce([left[j - 1], *(left[spans[n][0]] + total[n] for n in ending[j])])
                for i in range(size - 1, -1, -1):
                    right[i] = np.logaddexp.reduce([right[i + 1], *(right[spans[n][1]] + total[n] for n in starting[i])])
                for (i, j, start, end, features), score in zip(spans, scores, strict=True):
                    slope = -np.exp(left[i] + score + right[j] - right[0])
                    for kind in range(len(KINDS)):
                        slope[kind] += (start, kind, end) in true
                    if np.abs(slope).max() > 1e-4:
                        for f in features:
                            step = slope - penalty * self.weights[f]
                            squares[f] += step * step
                            self.weights[f] = self.weights[f] + rate * step / np.sqrt(squares[f])

    def spans(self, text: str, before: str, after: str) -> list[tuple[int, int, int]]:
        """The likeliest spans of a place, (start, kind, end)."""
        size, spans = _candidates(text, before, after)
        ending: list[list] = [[] for _ in range(size + 1)]
        for i, j, start, end, features in spans:
            score = self._scores(features)
            ending[j].append((i, float(score.max()) - CAUTION, (start, int(score.argmax()), end)))
        best, chosen = [0.0] * (size + 1), [None] * (size + 1)
        for j in range(1, size + 1):
            best[j] = best[j - 1]
            for i, score, span in ending[j]:
                if best[i] + score > best[j]:
                    best[j], chosen[j] = best[i] + score, (i, span)
        found, j = [], size
        while j:
            if chosen[j]:
                found.append(chosen[j][1])
            j = chosen[j][0] if chosen[j] else j - 1
        return found[::-1]


def _examples(text: str, before: str, after: str) -> Iterator[tuple[str, str, str, set]]:
    """A place as a lesson, and each of its finds in other forms that people write, or spoilt so that it is none."""
    true = set(pattern_spans(text))
    yield text, before, after, true
    for start, kind, end in true:
        span, digits = text[start:end], _digits(text[start:end])
        groups = re.findall("[0-9]+", span)
        other, wrong = [], []
        if kind == EMAIL:
            other = [span.replace("@", at) for at in (" (at) ", "[at]", " [at] ")]
        elif kind == CARD:
            other = [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in " -."]
            wrong = [digits[:-1] + str((int(digits[-1]) + n) % 10) for n in (1, 5)]
        elif kind == PHONE:
            local = groups[1:] if len(groups) > 3 else groups
            other = [sign.join(local) for sign in " -./"] + [f"({local[0]}) {'-'.join(local[1:])}"] * (len(local) > 1) + ["-".join(groups)]
            # The same digits as a plain number, a date, a range and a fraction.
            wrong = [digits, f"20{digits[:2]}-0{digits[2]}-1{digits[3]}", f"{digits[:4]}-{digits[4:8]}", f"{digits[:4]}.{digits[4:9]}"]
        for x in other:
            yield x, before, after, {(0, kind, len(x))}
        for x in wrong:
            yield x, before, after, set()


def fit_span_field(places: DataFrame, sample: int = SAMPLE) -> SpanField:
    """Learns from about ``sample`` places (``text``, ``before``, ``after``) with a pattern's find (``private``) and as many without."""
    draw = places.withColumn("draw", F.xxhash64(*places.columns))
    rows, _ = labelled_sample(draw, "private", "draw", sample)
    field = SpanField()
    field.learn([x for r in rows for x in _examples(r["text"], r["before"], r["after"])])
    return field


def personal_data(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each row its ``key``, ``patterns`` (what the fixed patterns find) and ``spans`` (these and what the model adds).

    Both are arrays of (start, kind, end) in this order: code points from 0, the end not
    included, and the kind as its place in ``KINDS``. Added spans never overlap those of a
    pattern. Null and empty texts have none; a table where no pattern finds anything
    teaches nothing, and nothing is added. Each row is read by itself and whole, so null or
    repeated keys and very long texts change nothing; an empty table gives an empty result.
    """
    kinds = [df.schema[key], T.StructField("patterns", T.DataType.fromDDL(SPANS)), T.StructField("places", T.DataType.fromDDL(REGION))]

    def structs(rows: list[list[tuple]], names: tuple[str, ...], types: tuple) -> pa.Array:
        return pa.array([[dict(zip(names, x, strict=True)) for x in r] for r in rows], pa.list_(pa.struct(list(zip(names, types, strict=True)))))

    def span_array(rows: list[list[tuple]]) -> pa.Array:
        return structs(rows, ("start", "kind", "end"), (pa.int32(),) * 3)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            places = structs([_places(t) for t in texts], ("at", "text", "before", "after"), (pa.int32(), *(pa.string(),) * 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), span_array([pattern_spans(t) for t in texts]), places], names=[k.name for k in kinds])

    searched = stored(df.select(key, text).mapInArrow(search, T.StructType(kinds)), "personal_data")
    place = searched.select("patterns", F.explode("places").alias("place"))
    private = F.expr("exists(patterns, p -> p.start >= place.at and p.end <= place.at + length(place.text))")
    field = df.sparkSession.sparkContext.broadcast(fit_span_field(place.select("place.text", "place.before", "place.after", private.alias("private"))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for patterns, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                known = [(p["start"], p["kind"], p["end"]) for p in patterns]
                taken, added = sorted((s, e) for s, _, e in known), []
                for p in places if field.value.weights else ():
                    inside = [(s, e) for s, e in taken if s < p["at"] + len(p["text"]) and e > p["at"]] if taken else []
                    for start, kind, end in field.value.spans(p["text"], p["before"], p["after"]):
                        start, end = start + p["at"], end + p["at"]
                        if not any(s < end and e > start for s, e in inside):
                            added.append((start, kind, end))
                rows.append(sorted(known + added))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), span_array(rows)], names=[key, "patterns", "spans"])

    return searched.mapInArrow(add, T.StructType([*kinds[:2], T.StructField("spans", kinds[1].dataType)]))
