"""Feed health and feature drift against plain Python over the same rows."""

import datetime as dt

import numpy as np
import pytest

from flowsentry.features import drift, numeric_features
from flowsentry.functions.state import flag_columns
from flowsentry.operators import feeds
from flowsentry.plans import preparation, training
from flowsentry.sources.files import read_labelled_csv

START = dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def test_feed_health_counts_repeats_unusable_and_late_records(spark, monkeypatch):
    monkeypatch.setattr(feeds, "BLOCK_OFFSETS", 3)
    good = '{"SrcAddr":"a"}'
    # Made-up deliveries: id, zone, stream partition, offset, seconds after the start, payload.
    rows = [
        (1, "a", 0, 0, 0, good), (2, "a", 0, 1, 100, "junk"), (2, "a", 0, 1, 100, "junk"), (3, "a", 0, 2, 40, good),
        (4, "b", 0, 5, 39.5, good), (5, "a", 0, 9, 3700, None), (6, "b", 1, 0, 10, good), (7, "b", 0, 12, 3640, good),
    ]
    data = [(i, z, p, o, START + dt.timedelta(seconds=s), v) for i, z, p, o, s, v in rows]
    df = spark.createDataFrame(data, "msg_id long, zone string, topic_partition int, topic_offset long, ts timestamp, value string")
    found = {(r.zone, r.day.day): tuple(r)[2:] for r in feeds.feed_health(df).collect()}
    assert found == {("a", 1): (4, 3, 1, 0, 60.0), ("a", 2): (1, 1, 1, 0, 0.0), ("b", 1): (2, 2, 0, 1, 60.5), ("b", 2): (1, 1, 0, 0, 60.0)}


def test_feed_health_counts_every_delivery(spark, data_root):
    folder = f"{data_root}/sf0.001"
    messages = spark.read.parquet(f"{folder}/flow_messages.parquet").toPandas()
    once = messages.drop_duplicates("msg_id").sort_values("topic_offset")
    late = 0
    for _, part in once.groupby("topic_partition"):
        late += ((part.ts.cummax() - part.ts).dt.total_seconds() > 60).sum()
    report = preparation.feed_health_report(spark, folder).toPandas()
    assert (report.delivered_rows.sum(), report.record_count.sum(), report.late_count.sum()) == (len(messages), len(once), late)
    assert report.unusable_count.sum() == preparation.quarantine_bad_messages(spark, folder).count()


def test_feature_drift_equals_a_direct_comparison(spark, data_root):
    folder = f"{data_root}/sf0.001"
    live = preparation.prepare_message_features(spark, folder).toPandas()
    training = preparation.prepare_training_flows(spark, folder).toPandas()
    expected = {}
    for zone, rows in live.groupby("zone"):
        shares = [x.proto.value_counts(normalize=True) for x in (rows, training)]
        expected[zone, "proto"] = shares[0].sub(shares[1], fill_value=0).abs().sum() / 2
        for name in numeric_features():
            a, b = np.sort(rows[name]), np.sort(training[name])
            at = np.concatenate([a, b])
            expected[zone, name] = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
    report = preparation.feature_drift_report(spark, folder).collect()
    assert len(report) == len(expected)
    for r in report:
        assert abs(r.drift - expected[r.zone, r.feature]) < 1e-9
        assert (r.live_rows, r.training_rows) == ((live.zone == r.zone).sum(), len(training))


def test_training_report_has_every_point_and_one_best_for_each_task(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = training.report_training_run(spark, folder, sizes=[2, 5], log=f"{scratch}/log").collect()
    assert [(r.task, r.grid_point, r.num_trees) for r in rows] == [("multiclass", 0, 2), ("multiclass", 1, 5), ("binary", 0, 2), ("binary", 1, 5)]
    for task in ("multiclass", "binary"):
        points = [r for r in rows if r.task == task]
        best = max(points, key=lambda r: (r.mean_cv_metric, -r.grid_point))
        assert [r for r in points if r.is_best] == [best]
        assert (best.auc is not None, best.accuracy is not None) == (task == "binary", task == "multiclass")
        assert best.accuracy is None or abs(best.accuracy - best.weighted_recall) < 1e-9
    labelled = spark.read.parquet(f"{folder}/labelled_flows.parquet").where("label is not null")
    assert {(r.train_rows, r.holdout_rows) for r in rows} == {(labelled.where("flow_id % 5 <> 0").count(), labelled.where("flow_id % 5 = 0").count())}
    logged = spark.read.parquet(f"{scratch}/log")
    assert logged.count() == 4 and logged.where("is_best and parameters like '%numTrees%'").count() == 2


def test_quoted_csv_cells_may_hold_quotes_commas_and_line_breaks(spark, tmp_path):
    # Made-up export line.
    (tmp_path / "a.csv").write_text('id,a\n1,"s""E, x\ny"\n2,\n')
    rows = read_labelled_csv(spark, str(tmp_path), "id long, a string").collect()
    assert sorted(map(tuple, rows)) == [(1, 's"E, x\ny'), (2, None)]
