"""Feature stages and classifiers on small hand-made flows."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowsentry import features
from flowsentry.functions.state import state_flag_columns
from flowsentry.models.training import load_model, train_model
from flowsentry.vocab import FLAG_COLUMNS, LEGACY_FLAG_COLUMNS

# Made-up flows for the tests: each class has its own protocol, state and rate profile.
PROFILES = {
    0: ("tcp", "sSEfF", 5.0, 10.0),
    3: ("tcp", "sSE f", 2.0, 4.0),
    5: ("udp", "INT", 80.0, 0.0),
    9: ("arp", "REQ", 1.0, 0.0),
}


def flows(spark, n=400, seed=0, labels=(0, 0, 3, 5, 9)):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = rnd.choice(labels)
        proto, state, src, dst = PROFILES[label]
        rows.append((i, proto, state, src * rnd.uniform(0.5, 1.5), dst * rnd.uniform(0.5, 1.5), label))
    return spark.createDataFrame(rows, "flow_id long, proto string, state string, src_rate double, dst_rate double, label int")


def test_state_flags_examples(spark):
    df = spark.createDataFrame([("sSE f",), ("URP",), ("ss",), (None,), ("É U",)], "state string")
    full = [[r[c] for c in FLAG_COLUMNS] for r in state_flag_columns(df).collect()]
    on = [{FLAG_COLUMNS[i] for i, v in enumerate(row) if v} for row in full]
    assert on == [{"flag_uc_e", "flag_uc_s", "flag_lc_f", "flag_lc_s"}, {"flag_uc_r", "flag_uc_p"}, {"flag_lc_s"}, set(), set()]
    legacy = state_flag_columns(df.limit(1), layout="legacy").first()
    assert {c for c in LEGACY_FLAG_COLUMNS if legacy[c]} == {"flag_e", "flag_s"}


def test_unseen_protocol_keep_and_skip(spark):
    train = features.prepare_flows(flows(spark))
    test = spark.createDataFrame([(1000, "gre", "sS", 1.0, 1.0, 0)], "flow_id long, proto string, state string, src_rate double, dst_rate double, label int")
    keep = features.fit_features(train, encoding="onehot", unseen="keep", scale=None)
    row = keep.transform(features.prepare_flows(test)).select("proto_index", vector_to_array("proto_onehot").alias("v")).first()
    assert row["proto_index"] == 3.0 and row["v"] == [0.0, 0.0, 0.0]
    skip = features.fit_features(train, encoding="onehot", unseen="skip", scale=None)
    assert skip.transform(features.prepare_flows(test)).count() == 0
    seen = keep.transform(train).select(vector_to_array("features").alias("f")).first()["f"]
    assert len(seen) == 2 + 15 + 3


def test_standard_scaling_divides_by_sample_std(spark):
    df = spark.createDataFrame([(1, "tcp", "E", 1.0, 0.0, 0), (2, "tcp", "E", 3.0, 0.0, 0)], "flow_id long, proto string, state string, src_rate double, dst_rate double, label int")
    prepared = features.prepare_flows(df)
    model = features.fit_features(prepared, encoding="onehot", unseen="keep", scale="standard")
    scaled = [r["f"] for r in model.transform(prepared).select(vector_to_array("features").alias("f")).orderBy("f").collect()]
    std = (2.0 ** 0.5)
    assert scaled[0][0] == pytest.approx(1.0 / std) and scaled[1][0] == pytest.approx(3.0 / std)
    assert scaled[0][1] == 0.0 and scaled[1][2] == 0.0


def test_impute_mean_is_not_truncated(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 0.0), (4, None), (5, float("inf"))], "flow_id long, src_rate double")
    got = {r["flow_id"]: r["src_rate"] for r in features.impute_mean(df, ["src_rate"]).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 1.5, 4: 1.5, 5: 1.5}


def test_random_split_is_stable_and_near_weights(spark):
    df = spark.range(20000).withColumnRenamed("id", "flow_id")
    a = features.split_holdout_random(df).where(F.col("split") == "holdout").count()
    b = features.split_holdout_random(df.repartition(7)).where(F.col("split") == "holdout").count()
    assert a == b
    assert abs(a / 20000 - 0.2) <= max(0.01, 4 * (0.16 / 20000) ** 0.5)


@pytest.mark.parametrize("algorithm", ["logistic_regression", "decision_tree", "random_forest", "perceptron", "naive_bayes"])
def test_models_learn_and_predict_known_classes(spark, algorithm):
    data = features.prepare_flows(flows(spark, seed=1))
    holdout = features.prepare_flows(flows(spark, n=200, seed=2))
    model = train_model(data, algorithm)
    scored = model.transform(holdout)
    probs = scored.select(F.aggregate(vector_to_array("probability"), F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in probs)
    verdicts = model.score(holdout, keep=["flow_id", "label"])
    preds = {r["prediction"] for r in verdicts.collect()}
    assert preds <= {0, 3, 5, 9}
    accuracy = verdicts.where(F.col("label") == F.col("prediction")).count() / verdicts.count()
    majority = holdout.where(F.col("label") == 0).count() / holdout.count()
    assert accuracy > majority


def test_naive_bayes_maps_sparse_labels_back(spark):
    data = features.prepare_flows(flows(spark, labels=(0, 5, 9)))
    model = train_model(data, "naive_bayes")
    assert model.classes == [0, 5, 9]
    assert {r["prediction"] for r in model.score(data, keep=["flow_id"]).collect()} <= {0, 5, 9}


def test_save_and_load_score_the_same(spark, scratch):
    data = features.prepare_flows(flows(spark, seed=4))
    model = train_model(data, "logistic_regression")
    model.save(scratch)
    loaded = load_model(spark, scratch, "multiclass", "logistic_regression")
    a = sorted(map(tuple, model.score(data, keep=["flow_id"]).collect()))
    b = sorted(map(tuple, loaded.score(data, keep=["flow_id"]).collect()))
    assert a == b


def test_binary_task_collapses_labels(spark):
    data = features.prepare_flows(flows(spark, seed=6))
    model = train_model(data, "elastic_net", task="binary")
    out = model.attack_probability(data, keep=["label"]).collect()
    assert all(0.0 <= r["attack_probability"] <= 1.0 for r in out)
    assert {r["prediction"] for r in out} <= {0, 1}


def test_inline_feature_table(spark):
    # Five illustrative rows: protocol, state, class and a numeric value with gaps.
    rows = [("tcp", "sSE f", 0, 1.0), ("udp", "INT", 1, 2.0), ("tcp", "sS", 0, None), (None, "CON", 0, None), ("udp", "INT", 1, None)]
    df = spark.createDataFrame(rows, "proto string, state string, class int, num_value double")
    full = state_flag_columns(df).collect()
    legacy = state_flag_columns(df, layout="legacy").collect()
    on_full = [{c for c in FLAG_COLUMNS if r[c]} for r in full]
    on_legacy = [{c for c in LEGACY_FLAG_COLUMNS if r[c]} for r in legacy]
    assert on_full == [
        {"flag_uc_e", "flag_uc_s", "flag_lc_f", "flag_lc_s"},
        {"flag_uc_n", "flag_uc_t", "flag_uc_i"},
        {"flag_uc_s", "flag_lc_s"},
        {"flag_uc_c", "flag_uc_o", "flag_uc_n"},
        {"flag_uc_n", "flag_uc_t", "flag_uc_i"},
    ]
    assert on_legacy == [{"flag_e", "flag_s"}, {"flag_n", "flag_t", "flag_i"}, {"flag_s"}, {"flag_c", "flag_o", "flag_n"}, {"flag_n", "flag_t", "flag_i"}]
    imputed = [r["num_value"] for r in features.impute_mean(df, ["num_value"]).collect()]
    assert imputed == [1.0, 2.0, 1.5, 1.5, 1.5]
    labelled = features.with_label(df, source="class")
    assert "class" not in labelled.columns and [r["label"] for r in labelled.collect()] == [0, 1, 0, 0, 1]
    binary = features.with_label(df.withColumn("kind", F.col("proto")), source="kind", positive="udp")
    assert [r["label"] for r in binary.collect()] == [0, 1, 0, 0, 1]
