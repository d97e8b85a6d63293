"""Operators on small hand-made verdict tables, checked against brute-force Python."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from flowsentry.functions.classes import attack_name
from flowsentry.operators import aggregates, ordering
from flowsentry.operators import verdicts as ops
from flowsentry.schemas import VERDICT_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 31, tzinfo=UTC)


def verdict(flow_id, ts, zone="z1", prediction=0, probability=0.9, src="10.0.0.1"):
    return (flow_id, zone, ts, src, "192.0.2.1", "02:00:00:00:00:01", "02:00:00:00:00:02", "1", "80", "sS", "tcp", 1.0, 2.0, probability, prediction)


def frame(spark, rows):
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def test_suspicious_boundary(spark):
    t = AS_OF
    rows = [verdict(1, t, prediction=0, probability=0.49), verdict(2, t, prediction=0, probability=0.5), verdict(3, t, prediction=4, probability=0.2)]
    got = sorted(r["flow_id"] for r in ops.suspicious_flows(frame(spark, rows)).collect())
    assert got == [1, 3]


def test_recent_cut_off_and_no_upper_bound(spark):
    cut = AS_OF - dt.timedelta(hours=4)
    rows = [verdict(1, cut), verdict(2, cut + dt.timedelta(microseconds=1)), verdict(3, AS_OF + dt.timedelta(days=1))]
    df = frame(spark, rows)
    assert sorted(r["flow_id"] for r in ops.recent_flows(df, AS_OF, 240).collect()) == [2, 3]
    assert sorted(r["flow_id"] for r in ops.recent_flows(df, AS_OF, 240, inclusive=True).collect()) == [1, 2, 3]


def test_attack_names(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (None,)], "prediction int")
    got = [r[0] for r in df.select(attack_name(F.col("prediction"))).collect()]
    assert got == [None, "normal", "scan_host_discovery", None, None]


def test_search_terms(spark):
    rows = [verdict(1, AS_OF, prediction=1), verdict(2, AS_OF, prediction=5, src="10.0.0.%"), verdict(3, AS_OF, prediction=0, probability=0.5)]
    table = ops.conversation_table(frame(spark, rows), "z1")
    assert sorted(r["flow_id"] for r in ops.search_flows(table, "  FLOOD ").collect()) == [1, 2]
    assert sorted(r["flow_id"] for r in ops.search_flows(table, "%").collect()) == [2]
    assert sorted(r["flow_id"] for r in ops.search_flows(table, "").collect()) == [1, 2, 3]
    assert sorted(r["flow_id"] for r in ops.search_flows(table, "0.5000").collect()) == [3]


def test_monitored_flows_exact_names(spark):
    zones = spark.createDataFrame([("a", None, "z1"), ("b", None, "z1"), ("c", None, "Z2 ")], "zone_id string, url string, name string")
    rows = [verdict(1, AS_OF, zone="z1"), verdict(2, AS_OF, zone="z2"), verdict(3, AS_OF, zone="Z2 ")]
    assert sorted(r["flow_id"] for r in ops.monitored_flows(frame(spark, rows), zones).collect()) == [1, 3]


def test_timeline_fills_gaps(spark):
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [verdict(1, base), verdict(2, base + dt.timedelta(milliseconds=1700), prediction=3), verdict(2, base + dt.timedelta(milliseconds=1700), prediction=3)]
    got = sorted((r["bucket_start"], r["normal_count"], r["anomalous_count"]) for r in aggregates.traffic_timeline(frame(spark, rows), 800).collect())
    assert [(n, a) for _, n, a in got] == [(1, 0), (0, 0), (0, 1)]
    assert got[1][0] - got[0][0] == dt.timedelta(milliseconds=800)


def test_timeline_chunks_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [verdict(i, base + dt.timedelta(seconds=rnd.randrange(0, 20000)), zone=rnd.choice(["a", "b"]), prediction=rnd.choice([0, 0, 2])) for i in range(300)]
    counts = aggregates.bucket_counts(frame(spark, rows), 3_000_000)
    got = {(r["zone"], r["bucket_start"]): (r["normal_count"], r["anomalous_count"]) for r in aggregates.fill_bucket_gaps(counts, 3_000_000, chunk=7).collect()}
    want = {}
    for zone in ("a", "b"):
        mine = [r for r in rows if r[1] == zone]
        buckets = [int(r[2].timestamp()) // 3 for r in mine]
        for b in range(min(buckets), max(buckets) + 1):
            start = dt.datetime.fromtimestamp(b * 3, UTC).replace(tzinfo=None)
            want[(zone, start)] = (sum(1 for r, x in zip(mine, buckets) if x == b and r[14] == 0), sum(1 for r, x in zip(mine, buckets) if x == b and r[14] != 0))
    assert got == want


def test_latest_timeline_equals_ranked_full_timeline(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [verdict(i, base + dt.timedelta(minutes=rnd.randrange(0, 3000)), zone=rnd.choice(["a", "b", "c"])) for i in range(200)]
    df = frame(spark, rows)
    full = aggregates.latest_buckets(aggregates.traffic_timeline(df, 3_600_000), 20)
    fast = aggregates.latest_timeline(df, 20, 3_600_000)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, fast.select(*full.columns).collect()))


def test_ordering_ties_and_pages(spark):
    t = AS_OF
    rows = [verdict(i, t - dt.timedelta(minutes=i % 3), prediction=i % 10) for i in range(1, 61)]
    df = frame(spark, rows)
    newest = [r["flow_id"] for r in ordering.newest_flows(df, AS_OF, 4, 10).orderBy("position").collect()]
    assert newest == sorted((r[0] for r in rows), key=lambda i: (-(rows[i - 1][2].timestamp()), -i))[:10]
    table = ops.conversation_table(df, "z1")
    pages = [ordering.page_flows(table, "attack_name", True, p, 25).collect() for p in range(3)]
    ids = [r["flow_id"] for page in pages for r in page]
    assert len(ids) == len(set(ids)) == 60
    assert [r["position"] for r in pages[1]] == list(range(26, 51))
    assert ordering.latest_flow(df).first()["flow_id"] == 60


def test_union_zones_keeps_duplicates(spark):
    feed = spark.createDataFrame([(1, "a"), (1, "a")], "msg_id long, value string")
    merged = ops.union_zones({"z1": feed, "z2": feed.limit(1)})
    assert sorted((r["msg_id"], r["zone"]) for r in merged.collect()) == [(1, "z1"), (1, "z1"), (1, "z2")]


def test_class_counts_ignore_replays(spark):
    rows = [verdict(1, AS_OF, prediction=2)] * 3 + [verdict(2, AS_OF, prediction=2), verdict(3, AS_OF, prediction=0)]
    got = sorted(map(tuple, aggregates.recent_class_counts(frame(spark, rows), AS_OF, 10).collect()))
    assert got == [(0, 1), (2, 2)]
    pairs = list(itertools.product(["z1"], range(10)))
    zones = spark.createDataFrame([("a", None, "z1"), ("b", None, "z9")], "zone_id string, url string, name string")
    profile = {(r["zone"], r["prediction"]): r["flow_count"] for r in aggregates.zone_attack_profile(frame(spark, rows), zones).collect()}
    assert len(profile) == 20 and all(k in profile for k in pairs)
    assert profile[("z1", 2)] == 2 and profile[("z9", 2)] == 0


def test_fill_timeline_on_read_restores_the_dense_timeline(spark):
    rnd = random.Random(9)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [verdict(i, base + dt.timedelta(minutes=rnd.randrange(0, 2000)), zone=rnd.choice(["a", "b"]), prediction=rnd.choice([0, 4])) for i in range(120)]
    df = frame(spark, rows)
    dense = aggregates.traffic_timeline(df, 3_600_000)
    sparse = dense.where((F.col("normal_count") + F.col("anomalous_count")) > 0)
    refilled = aggregates.fill_timeline(sparse, 3_600_000)
    assert sorted(map(tuple, refilled.collect())) == sorted(map(tuple, dense.collect()))
