"""Streams equal batch, restarts add no duplicates, and file sources round-trip."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from flowsentry import features, streaming
from flowsentry.models.training import train_model
from flowsentry.operators import aggregates
from flowsentry.schemas import LABELLED_SCHEMA, MESSAGE_SCHEMA, VERDICT_SCHEMA
from flowsentry.sources.files import capture_to_messages, read_labelled_csv
from flowsentry.vocab import FLOW_FIELDS, VERDICT_COLUMNS, WIRE_KEYS

UTC = dt.timezone.utc


def land_messages(spark, data_root, folder, parts=3):
    table = spark.read.parquet(f"{data_root}/sf0.001/flow_messages.parquet")
    for p in range(parts):
        table.where(F.col("topic_offset") % parts == p).coalesce(1).write.parquet(f"{folder}/p{p}")
    return table


def test_stream_scoring_equals_batch_and_restart_adds_nothing(spark, data_root, scratch):
    labelled = features.prepare_training_flows(spark.read.parquet(f"{data_root}/sf0.001/labelled_flows.parquet"))
    model = train_model(labelled, "logistic_regression")
    table = land_messages(spark, data_root, f"{scratch}/landing")

    def run():
        feed = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
        query = streaming.start_scoring(feed, model, f"{scratch}/store", f"{scratch}/checkpoint", trigger={"availableNow": True})
        streaming.run_until_caught_up(query)

    run()
    commits = f"{scratch}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    run()
    stored = spark.read.parquet(f"{scratch}/store").select(*VERDICT_COLUMNS)
    assert stored.count() == stored.select("flow_id").distinct().count() == table.select("msg_id").distinct().count()
    batch = streaming.score_stream(table.dropDuplicates(["msg_id"]), model)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_timeline_never_exceeds_batch(spark, data_root, scratch):
    verdicts = spark.read.parquet(f"{data_root}/sf0.001/verdicts.parquet")
    for p in range(3):
        verdicts.where(F.col("flow_id") % 3 == p).coalesce(1).write.parquet(f"{scratch}/v/p{p}")
    feed = spark.readStream.schema(VERDICT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/v/*")
    counts = streaming.stream_traffic_timeline(feed, "1 hour", "3 hours")
    streaming.run_until_caught_up(streaming.append_stream(counts, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True}))
    rows = spark.read.parquet(f"{scratch}/out").collect()
    streamed = {(r["zone"], r["bucket_start"]): (r["normal_count"], r["anomalous_count"]) for r in rows}
    batch = {(r["zone"], r["bucket_start"]): (r["normal_count"], r["anomalous_count"]) for r in aggregates.traffic_timeline(verdicts, 3_600_000).collect()}
    assert streamed
    assert len(rows) == len(streamed)
    for key, (n, a) in streamed.items():
        assert n <= batch[key][0] and a <= batch[key][1]


def test_tail_keeps_every_row(spark, data_root, scratch):
    verdicts = spark.read.parquet(f"{data_root}/odd/verdicts.parquet")
    verdicts.write.parquet(f"{scratch}/store")
    tail = streaming.tail_scored(spark, f"{scratch}/store")
    streaming.run_until_caught_up(streaming.append_stream(tail, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True}))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == sorted(map(tuple, verdicts.collect()))


def test_labelled_csv_binds_by_position(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part.csv", "w") as fh:
        fh.write("label,dst_rate,src_rate,proto,state,dst_port,src_port,dst_mac,src_mac,dst_addr,src_addr,flow_id\n")
        fh.write("7,a,b,c,d,e,f,g,h,1.5,x,3\n")
        fh.write("8,a,b,c,d,e,f,g,h,Infinity,2.0,\n")
        fh.write("9,a,b\n")
    rows = {r["flow_id"]: r for r in read_labelled_csv(spark, f"{scratch}/csv").collect()}
    assert rows[7]["src_addr"] == "a" and rows[7]["src_rate"] == 1.5 and rows[7]["dst_rate"] is None and rows[7]["label"] == 3
    assert rows[8]["src_rate"] == float("inf") and rows[8]["label"] is None
    assert rows[9]["dst_addr"] == "b" and rows[9]["proto"] is None
    assert [f.name for f in read_labelled_csv(spark, f"{scratch}/csv").schema.fields] == [f.name for f in LABELLED_SCHEMA.fields]


def test_capture_to_messages_round_trips(spark):
    # Made-up capture lines for the test, with a quote, a backslash, Unicode, a null and a header line.
    rows = [
        (1, "10.0.0.1", "192.0.2.1", "02:00", "02:01", "80", "http", 'sS"E', "tcp", "1.5", None),
        (2, "１０.0.0.2", "b\\c", "", " x ", "0x0008", None, "INT\n", "UDP", "NaN", "0,75"),
        (3, *WIRE_KEYS),
    ]
    capture = spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in FLOW_FIELDS))
    out = {r["line_no"]: r["value"] for r in capture_to_messages(capture, keep=["line_no"]).collect()}
    assert sorted(out) == [1, 2]
    for line in rows[:2]:
        decoded = json.loads(out[line[0]])
        assert list(decoded) == WIRE_KEYS
        assert [decoded[k] for k in WIRE_KEYS] == list(line[1:])
    assert " " not in out[1].replace('" ', "").split('"SrcAddr"')[0]
    assert "１０" in out[2]


def test_landing_lines_are_kept_exactly(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    # Made-up sensor lines: a JSON line, an empty line, a carriage return inside a line, spaces.
    with open(f"{scratch}/landing/part-0.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"SrcAddr":"10.0.0.1"}\n\nb\r c\n  padded  \n')
    lines = streaming.read_json_lines(spark, f"{scratch}/landing")
    streaming.run_until_caught_up(streaming.append_stream(lines, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True}))
    got = sorted(r["value"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(['{"SrcAddr":"10.0.0.1"}', "", "b\r c", "  padded  "])
