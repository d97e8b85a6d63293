"""Tree learners fit large tables on counted groups of equal rows."""

import pytest
from pyspark.sql import functions as F

from flowsentry.functions.state import flag_columns
from flowsentry.models import training


@pytest.fixture(scope="module")
def flows(spark):
    """Made-up training rows: 0 is a frequent rate, and fast flows are attacks."""
    rate = F.when(F.col("flow_id") % 3 == 0, 0.0).otherwise((F.col("flow_id") % 997).cast("double"))
    rows = spark.range(6000).withColumnRenamed("id", "flow_id").withColumn("src_rate", rate)
    flags = {c: F.lit(0) for c in flag_columns()}
    label = F.when(F.col("src_rate") == 0, 0).when(F.col("src_rate") > 500, 2).otherwise(1)
    return rows.withColumns({"dst_rate": F.lit(1.0), "proto": F.lit("tcp"), "label": label, "fold": (F.col("flow_id") % 5).cast("int"), **flags}).persist()


def test_every_row_counts_in_few_groups(flows, monkeypatch):
    monkeypatch.setattr(training, "MOST_SINGLE_ROWS", 500)
    grouped = training.grouped_rows(flows, training._rate_ranges(flows), 6000, ["label"])
    rows, weight, largest = grouped.agg(F.count(F.lit(1)), F.sum("weight"), F.max("weight")).first()
    assert rows <= 600
    assert weight == pytest.approx(6000)
    assert largest <= 12


@pytest.mark.parametrize("algorithm", ["decision_tree", "random_forest"])
def test_model_of_groups_scores_single_rows(flows, monkeypatch, algorithm):
    monkeypatch.setattr(training, "MOST_SINGLE_ROWS", 500)
    model = training.train_model(flows, algorithm)
    right = model.score(flows, ["label"]).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("task", ["multiclass", "binary"])
def test_cross_validation_on_groups(flows, monkeypatch, task):
    monkeypatch.setattr(training, "MOST_SINGLE_ROWS", 500)
    result = training.cross_validate(flows, "random_forest", [{"numTrees": n, "maxDepth": 8} for n in (20, 30)], task)
    assert min(result.mean_cv_metric) > 0.95
    assert result.model.score(flows, ["label"]).count() == 6000
