"""Metrics against brute force and against MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from flowsentry.models import metrics


def brute_auc(rows):
    pos = [s for label, s in rows if label]
    neg = [s for label, s in rows if not label]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_exact_auc_matches_pairs_and_mllib(spark):
    rnd = random.Random(1)
    rows = [(int(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = metrics.binary_auc(df).first()
    assert got["positives"] == sum(r[0] for r in rows)
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    raw = df.select(F.col("label").cast("double").alias("label"), F.udf(lambda s: Vectors.dense([-s, s]), VectorUDT())("score").alias("raw"))
    mllib = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(raw)
    assert got["auc"] == pytest.approx(mllib, abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(2)
    scores = [rnd.random() for _ in range(5000)]
    rows = [(int(rnd.random() < s), s) for s in scores]
    df = spark.createDataFrame(rows, "label int, score double")
    exact = metrics.binary_auc(df).first()["auc"]
    binned = metrics.binary_auc_binned(df, num_bins=1000).first()["auc"]
    assert abs(binned - exact) <= 0.01 * exact


def test_multiclass_metrics_match_mllib(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0, 0, 0, 1, 2, 5]), rnd.choice([0, 0, 1, 2, 7])) for _ in range(600)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = metrics.multiclass_metrics(df).first()
    evaluate = lambda name: MulticlassClassificationEvaluator(metricName=name).evaluate(
        df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    )
    assert got["rows"] == 600
    assert got["accuracy"] == pytest.approx(evaluate("accuracy"), abs=1e-12)
    assert got["weighted_precision"] == pytest.approx(evaluate("weightedPrecision"), abs=1e-12)
    assert got["weighted_recall"] == pytest.approx(evaluate("weightedRecall"), abs=1e-12)
    assert got["weighted_f1"] == pytest.approx(evaluate("weightedFMeasure"), abs=1e-12)
    per_class = {r["label_class"]: r for r in metrics.per_class_metrics(df).collect()}
    assert set(per_class) == {0, 1, 2, 5, 7}
    assert per_class[7]["support"] == 0 and per_class[7]["recall"] == 0.0
    assert per_class[5]["predicted"] == 0 and per_class[5]["precision"] == 0.0
