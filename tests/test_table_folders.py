"""Streaming jobs read a table that is a folder of several files as they read a single file."""

import pytest

from flowsentry.plans import streams


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> str:
    """The tables of the smallest data folder, each cut into three files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for table in ("extended_messages", "flow_messages", "labelled_flows", "verdicts"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


def same_rows(job, spark, data_root, folders) -> bool:
    found, expected = (sorted(map(repr, job(spark, d).collect())) for d in (folders, f"{data_root}/sf0.001"))
    return len(found) > 0 and found == expected


def test_archive(spark, data_root, folders):
    assert same_rows(streams.archive_extended_flows, spark, data_root, folders)


def test_messages(spark, data_root, folders):
    assert same_rows(streams.read_message_stream, spark, data_root, folders)


def test_rollups(spark, data_root, folders):
    assert same_rows(streams.maintain_traffic_rollups, spark, data_root, folders)


def test_scoring(spark, data_root, folders):
    model = streams.scoring_model(spark, f"{data_root}/sf0.001")
    assert same_rows(lambda spark, data_dir: streams.score_flow_stream(spark, data_dir, model), spark, data_root, folders)


def test_attack_profile(spark, data_root, folders):
    assert same_rows(streams.stream_attack_profile, spark, data_root, folders)


def test_suspicious_verdicts(spark, data_root, folders):
    assert same_rows(streams.stream_suspicious_verdicts, spark, data_root, folders)


def test_timeline(spark, data_root, folders):
    # Late rows of a feed in several batches are left out, so only one batch is compared.
    assert same_rows(streams.stream_traffic_timeline, spark, data_root, folders)


def test_tail(spark, data_root, folders):
    assert same_rows(streams.tail_verdicts, spark, data_root, folders)


def test_watched_flow(spark, data_root, folders):
    flow_id = spark.read.parquet(f"{folders}/verdicts.parquet").first()["flow_id"]
    assert same_rows(lambda spark, data_dir: streams.watch_flow(spark, data_dir, flow_id), spark, data_root, folders)
