"""Pages and searches on the stored copy equal those on the table, and read only their blocks."""

import pytest
from pyspark.sql import functions as F

from flowsentry.models.metrics import alert_thresholds
from flowsentry.models.training import forest_accuracies, train_model
from flowsentry.operators.lookup import read_page, search_lookup, write_lookup
from flowsentry.operators.ordering import page_flows
from flowsentry.operators.verdicts import conversation_table, search_flows
from flowsentry.plans.training import training_parts


@pytest.mark.parametrize("sort_by,ascending", [("src_addr", True), ("attack_name", False)])
def test_lookup_equals_the_table(spark, data_root, scratch, sort_by, ascending):
    table = conversation_table(spark.read.parquet(f"{data_root}/sf0.001/verdicts.parquet"), "core-dc")
    write_lookup(table, f"{scratch}/lookup", sort_by, ascending, block_rows=40)
    for page, size in ((0, 5), (3, 25), (10_000, 5)):
        assert sorted(read_page(spark, f"{scratch}/lookup", page, size).collect()) == sorted(page_flows(table, sort_by, ascending, page, size).select(*table.columns, "position").collect())
    for term in ("172.16.9", " FLOOD ", "0.5", "%", "", "no such text"):
        assert sorted(search_lookup(spark, f"{scratch}/lookup", term).collect(), key=str) == sorted(search_flows(table, term).collect(), key=str)


def test_a_deep_page_reads_its_block_only(spark, data_root, scratch):
    table = conversation_table(spark.read.parquet(f"{data_root}/sf0.001/verdicts.parquet"), "core-dc")
    write_lookup(table, f"{scratch}/lookup", "src_addr", block_rows=40)
    plan = read_page(spark, f"{scratch}/lookup", 17, 5)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1]
    assert ">= 2)" in filters and "<= 2)" in filters


def test_part_of_a_forest_scores_like_its_trees_votes(spark, data_root):
    train, holdout = training_parts(spark, f"{data_root}/sf0.001")
    model = train_model(train, "random_forest", params={"numTrees": 6, "maxDepth": 4})
    rows = holdout.withColumn("label", F.col("label").cast("double"))
    whole = model.pipeline.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    one, three, six = forest_accuracies(model.pipeline, rows, [1, 3, 6])
    assert abs(six - whole) < 1e-12
    trees = model.pipeline.stages[-1].trees
    features = [(r["features"], r["label"]) for r in model.pipeline.transform(rows).select("features", "label").collect()]
    votes = [[sum(t.predictProbability(x).toArray() for t in trees[:n]).argmax() == y for x, y in features] for n in (1, 3)]
    assert [one, three] == pytest.approx([sum(v) / len(v) for v in votes])


def test_alert_thresholds(spark):
    verdicts = [(0, 0, 0.3), (0, 0, 0.05), (0, 2, 0.9), (1, 0, 1.0), (1, 1, 0.2)]
    found = {(r.threshold_percent, r.label): (r.holdout_flows, r.alerted_flows) for r in alert_thresholds(spark.createDataFrame(verdicts, "label int, prediction int, probability double")).collect()}
    for t in range(0, 101, 5):
        for label in (0, 1):
            own = [v for v in verdicts if v[0] == label]
            assert found[t, label] == (len(own), sum(p != 0 or c < t / 100 for _, p, c in own))
