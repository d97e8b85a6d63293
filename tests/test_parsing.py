"""Parsing, casting, filling and validation of wire messages.

Whole tables are checked against a plain-Python reading of each message
(json.loads), and hand-made rows cover the edge cases.
"""

import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsentry.functions.parsing import cast_measures, fill_missing, message_problem, parse_extended, parse_flows, to_rate
from flowsentry.vocab import FLOW_FIELDS, WIRE_KEYS

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_fields(value):
    """The ten wire fields of a message as plain Python reads them."""
    if value is None:
        return [None] * 10
    try:
        obj = json.loads(value)
    except ValueError:
        return [None] * 10
    if not isinstance(obj, dict):
        return [None] * 10
    return [obj.get(k) for k in WIRE_KEYS]


def python_rate(text):
    if text is None:
        return None
    trimmed = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(trimmed):
        return None
    value = float(trimmed)
    return value if math.isfinite(value) else None


def same_field(got, want):
    if want is None:
        return got is None
    if isinstance(want, bool):
        return got == json.dumps(want)
    if isinstance(want, (int, float)):
        return got is not None and float(got) == float(want)
    if isinstance(want, str):
        return got == want
    return got is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_json_on_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}/flow_messages.parquet"
    expected = {}
    for msg_id, value in zip(*pq.read_table(path, columns=["msg_id", "value"]).to_pydict().values()):
        expected.setdefault(msg_id, python_fields(value))
    parsed = parse_flows(spark.read.parquet(path).select("msg_id", "value")).collect()
    assert len(parsed) == pq.ParquetFile(path).metadata.num_rows
    mismatches = [r["msg_id"] for r in parsed if not all(same_field(r[f], w) for f, w in zip(FLOW_FIELDS, expected[r["msg_id"]]))]
    assert mismatches == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_match_python_on_whole_table(spark, data_root, folder):
    path = f"{data_root}/{folder}/flow_messages.parquet"
    rows = cast_measures(parse_flows(spark.read.parquet(path).select("msg_id", "value")))
    texts = parse_flows(spark.read.parquet(path).select("msg_id", "value")).select("msg_id", "src_rate", "dst_rate")
    joined = texts.join(rows.select("msg_id", F.col("src_rate").alias("s"), F.col("dst_rate").alias("d")), "msg_id").collect()
    for r in joined:
        assert r["s"] == python_rate(r["src_rate"])
        assert r["d"] == python_rate(r["dst_rate"])


def test_rate_examples(spark):
    cases = {" 1.5 ": 1.5, "1e3": 1000.0, "-0": 0.0, "": None, "x": None, "0,75": None, "12.5*": None,
             "null": None, "NaN": None, "Infinity": None, "1.5d": None, "0x10": None, "1e999": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", to_rate(F.col("t")).alias("v")).collect()}
    assert got == cases
    negative_zero = df.where(F.col("t") == "-0").select(to_rate(F.col("t")).alias("v")).first()["v"]
    assert math.copysign(1.0, negative_zero) == 1.0


def test_parse_edge_cases(spark):
    rows = [
        (1, "junk"),
        (2, ""),
        (3, None),
        (4, '{"srcrate":"1"}'),
        (5, '{"SrcRate":1.50,"z":1}'),
        (6, '[{"SrcAddr":"a"}]'),
        (7, '{"SrcAddr":"a\\"b","State":"s\\u00c9"}'),
        (8, '{"SrcAddr":"10.0.0.1",'),
        (9, '{"SrcAddr":null,"Proto":"tcp"}'),
    ]
    parsed = {r["msg_id"]: r for r in parse_flows(spark.createDataFrame(rows, "msg_id long, value string")).collect()}
    for bad in (1, 2, 3, 6, 8):
        assert all(parsed[bad][f] is None for f in FLOW_FIELDS)
    assert parsed[4]["src_rate"] is None
    assert float(parsed[5]["src_rate"]) == 1.5
    assert parsed[7]["src_addr"] == 'a"b' and parsed[7]["state"] == "sÉ"
    assert parsed[9]["src_addr"] is None and parsed[9]["proto"] == "tcp"


@pytest.mark.parametrize("parse", [lambda df: cast_measures(parse_flows(df)), parse_extended])
def test_each_text_is_parsed_once(spark, parse):
    messages = spark.range(3).selectExpr("id as msg_id", """concat('{"SrcRate":"', id, '"}') as value""")
    plan = parse(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_rate_text_is_searched_once(spark):
    rates = spark.range(3).select(to_rate(F.col("id").cast("string")).alias("rate"))
    assert rates._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1


def test_fill_missing(spark):
    df = spark.createDataFrame(
        [(1, None, None, float("nan")), (2, "", "tcp", 2.5), (3, "INT", None, float("inf"))],
        "id long, state string, proto string, src_rate double",
    )
    got = {r["id"]: r for r in fill_missing(df, ["state", "proto"], ["src_rate"]).collect()}
    assert (got[1]["state"], got[1]["proto"], got[1]["src_rate"]) == (" ", " ", 0.0)
    assert (got[2]["state"], got[2]["proto"], got[2]["src_rate"]) == ("", "tcp", 2.5)
    assert (got[3]["proto"], got[3]["src_rate"]) == (" ", 0.0)


def test_message_problem(spark):
    rows = [(None, "null_value"), ("", "not_json_object"), ("junk", "not_json_object"), ("[]", "not_json_object"),
            ('"text"', "not_json_object"), ("{}", "no_known_keys"), ('{"srcaddr":"x"}', "no_known_keys"),
            ('{"Proto":"tcp"}', None), ('{"SrcRate":"x","extra":1}', None), ('{"SrcAddr":"1",', "not_json_object")]
    df = spark.createDataFrame(rows, "value string, want string")
    for r in df.select("want", message_problem(F.col("value")).alias("got")).collect():
        assert r["got"] == r["want"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons_match_python(spark, data_root, folder):
    path = f"{data_root}/{folder}/flow_messages.parquet"
    rows = spark.read.parquet(path).select("msg_id", "value").distinct()
    got = {r["msg_id"]: r["reason"] for r in rows.select("msg_id", message_problem(F.col("value")).alias("reason")).collect()}
    for msg_id, value in zip(*pq.read_table(path, columns=["msg_id", "value"]).to_pydict().values()):
        if value is None:
            want = "null_value"
        else:
            try:
                obj = json.loads(value)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                want = "not_json_object"
            elif not any(k in obj for k in WIRE_KEYS):
                want = "no_known_keys"
            else:
                want = None
        assert got[msg_id] == want, (msg_id, value)


def python_extended(value):
    """The nineteen text fields and the label of an extended record as plain Python reads them."""
    from flowsentry.vocab import EXTENDED_KEYS

    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * 20
    label = obj.get("label")
    if isinstance(label, bool) or not isinstance(label, int) or not -(2**31) <= label < 2**31:
        label = None
    return [obj.get(k) for k in EXTENDED_KEYS] + [label]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extended_parse_matches_python_json(spark, data_root, folder):
    from flowsentry.functions.parsing import parse_extended
    from flowsentry.vocab import EXTENDED_KEYS

    path = f"{data_root}/{folder}/extended_messages.parquet"
    expected = {}
    for msg_id, value in zip(*pq.read_table(path, columns=["msg_id", "value"]).to_pydict().values()):
        expected.setdefault(msg_id, python_extended(value))
    rows = parse_extended(spark.read.parquet(path).select("msg_id", "value")).collect()
    for r in rows:
        want = expected[r["msg_id"]]
        assert all(same_field(r[k], w) for k, w in zip(EXTENDED_KEYS, want[:19])), r["msg_id"]
        assert r["label"] == want[19], r["msg_id"]
