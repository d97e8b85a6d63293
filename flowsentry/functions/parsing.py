"""Parsing and cleaning of wire messages: JSON to columns, text to numbers, gaps to defaults.

All of it is built-in Spark expressions, so it stays inside whole-stage
code generation and works the same on tables and streams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowsentry.schemas import EXTENDED_SCHEMA, WIRE_SCHEMA
from flowsentry.vocab import EXTENDED_KEYS, FLOW_FIELDS, RATE_FIELDS, TEXT_FIELDS, WIRE_KEYS

# What every JSON parser accepts: double quotes only, and numbers in digits.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A decimal or exponent number, with white space around it.
_NUMBER_PATTERN = r"\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def one_json_object(value: Column, schema: StructType) -> Column:
    """The JSON object that ``value`` holds, by ``schema``; null unless it is exactly one valid object.

    Parsed as the only element of an array, so that text after the object, which a plain
    parse ignores, makes the value invalid.
    """
    array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), ArrayType(schema), _STRICT_JSON)
    objects = F.when(value.rlike(r"^\s*\{"), array)
    return evaluated_once(objects, lambda found: F.when(F.size(found) == 1, F.element_at(found, 1)))


def _fields(parsed: Column) -> Column:
    """The fields of a parsed object as columns, null for a null object.

    They come from a generator of one row, so that the text is parsed once and not again
    wherever a field is used.
    """
    return F.inline(F.array(parsed))


def parse_flows(messages: DataFrame, value_col: str = "value", keep: Iterable[str] | None = None) -> DataFrame:
    """Parses each message's JSON into the ten wire fields, as text.

    Keys match case-sensitively and extra keys are ignored. A JSON string is
    kept exactly, a number becomes its text, and a missing key or JSON null
    gives null. A null, empty, invalid or non-object value keeps its row with
    all ten fields null; it never fails the job. Columns other than the value
    are passed through (or only ``keep``, when given).
    """
    passed = [c for c in messages.columns if c != value_col] if keep is None else list(keep)
    return messages.select(*passed, _fields(one_json_object(F.col(value_col), WIRE_SCHEMA)).alias(*FLOW_FIELDS))


def to_rate(text: Column) -> Column:
    """The finite number a text denotes after trimming white space, else null.

    Accepts decimal and exponent forms only: "", "x", "0,75", "12.5*", "null",
    "NaN" and "Infinity" give null, as does a number too large for a double.
    Negative zero becomes 0.0.
    """
    value = F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    return evaluated_once(value, lambda number: F.when(F.abs(number) != F.lit(float("inf")), number + F.lit(0.0)))


def finite_or_null(value: Column) -> Column:
    """Null for NaN and infinities; other doubles unchanged."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def cast_measures(df: DataFrame, cols: Iterable[str] = RATE_FIELDS) -> DataFrame:
    """Turns textual measures into doubles; unusable text becomes null."""
    return df.withColumns({c: to_rate(F.col(c)) for c in cols})


def fill_missing(df: DataFrame, text_cols: Iterable[str] = TEXT_FIELDS, numeric_cols: Iterable[str] = RATE_FIELDS) -> DataFrame:
    """Null or non-finite numbers become 0.0; a null text becomes one space.

    One space makes a missing protocol its own category. Labels are not
    filled: a flow without a label is dropped by the trainers instead.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(" ")) for c in text_cols}
    filled.update({c: F.coalesce(finite_or_null(F.col(c).cast("double")), F.lit(0.0)) for c in numeric_cols})
    return df.withColumns(filled)


def message_problem(value: Column) -> Column:
    """Why a message carries no usable flow, or null when it does.

    'null_value' for a null value; 'not_json_object' for an empty value,
    invalid JSON, or JSON that is not an object; 'no_known_keys' for an object
    without any wire key (keys are case-sensitive).
    """
    keys = F.when(one_json_object(value, WIRE_SCHEMA).isNotNull(), F.json_object_keys(value))
    known = F.exists(keys, lambda k: k.isin(*WIRE_KEYS))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(keys.isNull(), F.lit("not_json_object"))
        .when(~known, F.lit("no_known_keys"))
    )


def parse_extended(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Parses extended sensor records into nineteen text fields and a label.

    ``label`` is kept only when it holds a JSON integer; text such as "5", a
    missing key or an invalid record give null.
    """
    passed = [c for c in records.columns if c != value_col]
    return records.select(*passed, _fields(one_json_object(F.col(value_col), EXTENDED_SCHEMA)).alias(*EXTENDED_KEYS, "label"))
