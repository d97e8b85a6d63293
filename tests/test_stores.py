"""Replays are stored once however late they come, and look-backs read only the days they need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowsentry import streaming
from flowsentry.features import fold_column
from flowsentry.functions.parsing import message_problem, parse_flows
from flowsentry.operators import aggregates
from flowsentry.operators.verdicts import utc_date
from flowsentry.plans import monitoring
from flowsentry.schemas import VERDICT_SCHEMA
from flowsentry.streaming.stored import keep_attack_profile, read_attack_profile

NOW = {"availableNow": True}


def test_a_replay_after_a_restart_adds_nothing(spark, data_root, scratch):
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(f"{data_root}/sf0.001/verdicts.parquet")

    def run():
        feed = spark.readStream.schema(VERDICT_SCHEMA).parquet(f"{scratch}/feed/*")
        streaming.run_until_caught_up(streaming.store_once(feed, f"{scratch}/store", f"{scratch}/checkpoint", "flow_id", NOW))
        flows = spark.readStream.schema(VERDICT_SCHEMA).parquet(f"{scratch}/store")
        streaming.run_until_caught_up(keep_attack_profile(flows, f"{scratch}/totals", f"{scratch}/profile", NOW))
        return {tuple(r) for r in read_attack_profile(spark, f"{scratch}/totals").collect()}

    verdicts.where("flow_id % 2 = 0").write.parquet(f"{scratch}/feed/first")
    run()
    verdicts.write.parquet(f"{scratch}/feed/again")
    before = run()
    verdicts.where("flow_id % 3 = 0").write.parquet(f"{scratch}/feed/late")
    assert run() == before
    stored = spark.read.schema(VERDICT_SCHEMA).parquet(f"{scratch}/store").drop("dt")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, verdicts.distinct().collect()))
    assert sum(r[2] for r in before) == stored.count()


def test_each_batch_reaches_an_external_store(spark, data_root, scratch):
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(f"{data_root}/sf0.001/verdicts.parquet")
    kept = {}
    feed = streaming.read_table_stream(spark, f"{data_root}/sf0.001", "verdicts", VERDICT_SCHEMA)
    query = streaming.deliver_batches(feed, lambda batch, _: kept.update({r.flow_id: r.prediction for r in batch.collect()}), f"{scratch}/checkpoint", NOW)
    streaming.run_until_caught_up(query)
    assert kept == {r.flow_id: r.prediction for r in verdicts.collect()}


@pytest.mark.parametrize(
    "job",
    ["recent_verdicts", "verdicts_since", "recent_class_counts", "recent_class_counts_inclusive", "zone_recent_class_counts", "newest_flows"],
)
def test_look_backs_filter_date_partitions(spark, data_root, scratch, job):
    folder = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{folder}/verdicts.parquet")
    stored.withColumn("dt", utc_date(F.col("ts"))).write.partitionBy("dt").parquet(f"{scratch}/verdicts.parquet")
    spark.read.parquet(f"{folder}/zones.parquet").write.parquet(f"{scratch}/zones.parquet")
    found, expected = (getattr(monitoring, job)(spark, where) for where in (scratch, folder))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_timeline_rows_come_from_many_tasks(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, "a", start + dt.timedelta(hours=6 * i), 0) for i in range(40)], "flow_id long, zone string, ts timestamp, prediction int")
    sizes = [r[1] for r in aggregates.traffic_timeline(df).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < sum(sizes) / 2


# Made-up broken messages.
@pytest.mark.parametrize("value", ["{'SrcAddr':'a'}", '{"SrcAddr":"a"} junk', '{"SrcAddr":"a"}{"SrcAddr":"b"}', '{"SrcAddr":"a"},{"SrcAddr":"b"}', '{"SrcAddr":"a\tb"}', '[{"SrcAddr":"a"}]', '"a"', "", "{"])
def test_invalid_json_has_no_fields_and_is_set_aside(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    assert set(parse_flows(df).first()) == {None}
    assert df.select(message_problem(F.col("value"))).first()[0] == "not_json_object"


def test_valid_json_is_read_with_space_around_it(spark):
    row = parse_flows(spark.createDataFrame([(' \n{"SrcAddr":"a", "Sport": 80} ',)], "value string")).first()
    assert (row.src_addr, row.src_port) == ("a", "80")


def test_folds_of_large_and_negative_ids(spark):
    ids = [7, 2**53 + 6, 2**62 + 2, -7]
    found = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "flow_id long").select(fold_column()).collect()]
    assert found == [1, (2**53 + 6) // 5 % 5, (2**62 + 2) // 5 % 5, -1]
