"""Training, tuning, evaluation and batch-scoring jobs over a folder of tables.

Hold-out rows are those whose flow_id is a multiple of five; the others
train, split into five folds by (flow_id div 5) mod 5. The split depends on
the id only, so every run and partitioning agree. Each job takes
(spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time

from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry import __version__, features
from flowsentry.functions.classes import attack_name
from flowsentry.models import metrics
from flowsentry.models.training import (
    FOREST_DEPTHS,
    FOREST_SIZES,
    LOGISTIC_REG_PARAMS,
    TREE_DEPTHS,
    FlowModel,
    binary_label,
    cross_validate,
    load_model,
    train_model,
    train_models,
)
from flowsentry.operators.aggregates import recent_class_counts
from flowsentry.operators.storage import write_snapshot
from flowsentry.operators.verdicts import one_per_flow
from flowsentry.schemas import LABELLED_EXPORT_SCHEMA
from flowsentry.session import model_root, read_table, run_dir, shared_dir, spread
from flowsentry.sources.files import read_labelled_csv
from flowsentry.streaming import score_stream
from flowsentry.vocab import VERDICT_COLUMNS

AS_OF = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
MULTICLASS_MODELS = ["logistic_regression", "decision_tree", "random_forest", "perceptron", "naive_bayes"]
BINARY_MODELS = ["logistic_regression", "decision_tree", "random_forest", "perceptron"]
SCORING_MODELS = ["logistic_regression", "decision_tree", "random_forest", "perceptron"]


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_flows")


def training_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Prepared labelled rows split into (training rows with their fold, hold-out rows)."""
    return split_parts(_labelled(spark, data_dir))


def split_parts(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    prepared = features.prepare_training_flows(labelled).withColumn("fold", features.fold_column())
    train = prepared.where(F.col("flow_id") % 5 != 0)
    holdout = prepared.where(F.col("flow_id") % 5 == 0).drop("fold")
    return train, holdout


def cached_for_fitting(train: DataFrame) -> DataFrame:
    """Training rows spread over at least as many partitions as the cluster has cores,
    then cached: fitting makes many passes, and MLlib works partition by partition,
    so a small table in one file would otherwise be fitted by a single task."""
    return spread(train).persist()


def fit_on_training_part(spark: SparkSession, data_dir: str, algorithm: str, task: str = "multiclass") -> tuple[FlowModel, DataFrame]:
    """Fits one algorithm with its default settings on the training part; returns the
    model and the hold-out rows."""
    train, holdout = training_parts(spark, data_dir)
    train = cached_for_fitting(train)
    try:
        model = train_model(train, algorithm, task)
    finally:
        train.unpersist()
    return model, holdout


def training_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identifies the labelled data a model is trained on: the path, size and modification
    time of each of its files (read from file metadata, not from the rows)."""
    files = (
        read_table(spark, data_dir, "labelled_flows")
        .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        .distinct()
        .collect()
    )
    text = "|".join(sorted(f"{r[0]},{r[1]},{r[2]}" for r in files))
    return hashlib.sha256(f"{__version__}|{text}".encode()).hexdigest()


def registered_model(spark: SparkSession, data_dir: str, algorithm: str = "logistic_regression", reload: bool = False) -> FlowModel:
    """The saved multiclass model of an algorithm, as the scorer uses it: loaded from the
    registry when it was saved by this function for the same labelled data, otherwise
    fitted on the training part with the algorithm's default settings and saved there
    (and, with ``reload``, read back from the registry as a scorer would)."""
    fingerprint = training_fingerprint(spark, data_dir)
    root = model_root(spark)
    try:
        saved = load_model(spark, root, "multiclass", algorithm)
    except AnalysisException:
        saved = None
    if saved is not None and saved.info.get("trained_on") == fingerprint:
        return saved
    model, _ = fit_on_training_part(spark, data_dir, algorithm)
    model.info["trained_on"] = fingerprint
    model.save(root)
    return load_model(spark, root, "multiclass", algorithm) if reload else model


def _holdout_verdicts(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    model, holdout = fit_on_training_part(spark, data_dir, algorithm)
    return model.score(holdout, keep=["flow_id", "label"])


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression (L2 0.01, 100 iterations) on scaled features; hold-out verdicts."""
    return _holdout_verdicts(spark, data_dir, "logistic_regression")


def alert_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert threshold costs on hold-out flows: attacks caught, and false alarms on normal ones."""
    return metrics.alert_thresholds(train_logistic(spark, data_dir))


def rescore_verdict_store(spark: SparkSession, data_dir: str, snapshot: str | None = None) -> DataFrame:
    """Every stored flow scored again with the current model, written as a new snapshot of the
    store with the old verdict beside the new one.

    Features come from the stored columns, so flows with equal state, protocol and rates get
    equal verdicts.
    """
    stored = one_per_flow(read_table(spark, data_dir, "verdicts").select(*VERDICT_COLUMNS))
    kept = {f"stored_{c}": F.col(c) for c in features.RATE_COLUMNS}
    old = {f"previous_{c}": F.col(c) for c in ("prediction", "probability")}
    prepared = features.prepare_flows(stored.withColumns(kept | old).drop("prediction", "probability"))
    columns = [c for c in VERDICT_COLUMNS if c not in ("prediction", "probability", *features.RATE_COLUMNS)]
    scored = registered_model(spark, data_dir, reload=True).score(prepared, keep=[*columns, *kept, *old])
    scored = scored.withColumnsRenamed({f"stored_{c}": c for c in features.RATE_COLUMNS}).select(*VERDICT_COLUMNS, *old)
    return write_snapshot(scored, snapshot or f"{run_dir(spark, 'rescored')}/verdicts")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-five gini tree on indexed features; hold-out flows with an unseen protocol are dropped."""
    return _holdout_verdicts(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hundred gini trees of depth ten on indexed features; hold-out verdicts."""
    return _holdout_verdicts(spark, data_dir, "random_forest")


def train_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """A perceptron (hidden layers 20-30-10) on scaled features; unseen protocols dropped."""
    return _holdout_verdicts(spark, data_dir, "perceptron")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on scaled (non-negative) features, predicting original class ids."""
    return _holdout_verdicts(spark, data_dir, "naive_bayes")


def train_elastic_net(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """A binary attack detector (elastic net, 10 iterations, low threshold); hold-out P(attack)."""
    model, holdout = fit_on_training_part(spark, data_dir, "elastic_net", task="binary")
    scored = model.attack_probability(binary_label(holdout), keep=["flow_id", "label"])
    return scored.select(
        "flow_id", "label", "attack_probability", (F.col("attack_probability") > F.lit(threshold)).cast("int").alias("prediction")
    )


def _tuning_rows(spark: SparkSession, result, param_name: str, mlib_name: str) -> DataFrame:
    rows = [
        (i, param_name, float(point[mlib_name]), float(result.mean_cv_metric[i]), i == result.best_index)
        for i, point in enumerate(result.grid)
    ]
    return spark.createDataFrame(rows, "grid_point int, param_name string, param_value double, mean_cv_accuracy double, is_best boolean")


# Fits of a grid search that run at the same time.
GRID_PARALLELISM = 4


def _tune(spark: SparkSession, data_dir: str, algorithm: str, grid: list[dict]):
    train, _ = training_parts(spark, data_dir)
    train = cached_for_fitting(train)
    try:
        result = cross_validate(train, algorithm, grid, parallelism=GRID_PARALLELISM)
    finally:
        train.unpersist()
    # Under its own name: scoring jobs use the model with default settings unless told otherwise.
    result.model.save(model_root(spark), f"{algorithm}_tuned")
    return result


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy for each L2 penalty of the preset grid; the best is refit and saved."""
    result = _tune(spark, data_dir, "logistic_regression", [{"regParam": r} for r in LOGISTIC_REG_PARAMS])
    return _tuning_rows(spark, result, "reg_param", "regParam")


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy for each preset tree depth; the best is refit and saved."""
    result = _tune(spark, data_dir, "decision_tree", [{"maxDepth": d} for d in TREE_DEPTHS])
    return _tuning_rows(spark, result, "max_depth", "maxDepth")


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy over forest depth x size; the best is refit and saved."""
    grid = [{"maxDepth": d, "numTrees": n} for d in FOREST_DEPTHS for n in FOREST_SIZES]
    result = _tune(spark, data_dir, "random_forest", grid)
    rows = [
        (int(p["maxDepth"]), int(p["numTrees"]), float(result.mean_cv_metric[i]), i == result.best_index)
        for i, p in enumerate(result.grid)
    ]
    return spark.createDataFrame(rows, "max_depth int, num_trees int, mean_cv_accuracy double, is_best boolean")


def training_report(result, holdout: DataFrame, train_rows: int, runs_table: str | None = None) -> DataFrame:
    """Scores the hold-out rows with the tuned model and returns one row for the run: model,
    task, row counts, fit time, mean cross-validated metric and hold-out metrics. With
    ``runs_table``, the row is also appended (with its time) to that table of runs."""
    model = result.model
    verdicts = model.score(holdout, keep=["flow_id", "label"])
    summary = metrics.multiclass_metrics(verdicts).select(
        F.lit(model.algorithm).alias("model"),
        F.lit(model.task).alias("task"),
        F.lit(int(train_rows)).cast("long").alias("train_rows"),
        F.col("rows").alias("holdout_rows"),
        F.lit(float(result.fit_seconds)).alias("fit_seconds"),
        F.lit(float(result.mean_cv_metric[result.best_index])).alias("mean_cv_accuracy"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )
    # Evaluated once: the logged row is the returned one.
    summary = holdout.sparkSession.createDataFrame([summary.first()], summary.schema)
    if runs_table:
        summary.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(runs_table)
    return summary


def train_flow_classifier(spark: SparkSession, data_dir: str, runs_table: str | None = None) -> DataFrame:
    """The offline trainer: five-fold cross-validation of a 100-tree forest, refit on the
    training part, hold-out evaluation, model saved under root/multiclass/random_forest,
    and the run appended to a table of training runs."""
    fingerprint = training_fingerprint(spark, data_dir)
    return _train_forest(_labelled(spark, data_dir), {"trained_on": fingerprint}, "random_forest", runs_table)[1]


def _train_forest(labelled: DataFrame, info: dict, name: str, runs_table: str | None) -> tuple[FlowModel, DataFrame]:
    """Tunes, evaluates, saves and logs a forest; returns it and its report."""
    spark = labelled.sparkSession
    train, holdout = split_parts(labelled)
    train = cached_for_fitting(train)
    try:
        result = cross_validate(train, "random_forest", [{"numTrees": 100, "maxDepth": 10}])
        train_rows = train.count()
    finally:
        train.unpersist()
    result.model.info |= info
    result.model.save(model_root(spark), name)
    table = runs_table or f"{shared_dir(spark)}/flowsentry/training_runs"
    return result.model, training_report(result, holdout, train_rows, table)


def train_from_csv(spark: SparkSession, folder: str, runs_table: str | None = None) -> DataFrame:
    """The offline trainer on a folder of exported CSV files, whose last column is the class.

    The forest is saved as ``random_forest_csv``. Returns every labelled flow as exported,
    with its class, whether it was held out, and the forest's verdict.
    """
    exported = features.with_label(read_labelled_csv(spark, folder, LABELLED_EXPORT_SCHEMA)).where(F.col("label").isNotNull())
    # Parsed once: training and scoring read the rows many times.
    path = f"{run_dir(spark, 'exported_flows')}/labelled"
    exported.write.parquet(path)
    labelled = spark.read.schema(exported.schema).parquet(path)
    model, _ = _train_forest(labelled, {"trained_on": folder}, "random_forest_csv", runs_table)
    as_exported = F.struct("state", "proto", "src_rate", "dst_rate").alias("exported")
    scored = model.score(features.prepare_flows(labelled.select("*", as_exported)), keep=["flow_id", "exported", "label"])
    return scored.select("flow_id", "exported.*", "label", (F.col("flow_id") % 5 == 0).alias("is_holdout"), "prediction", "probability")


REPORTED_SIZES = [10, 20, 30, 100]


def report_training_run(spark: SparkSession, data_dir: str, sizes: list[int] | None = None, log: str | None = None) -> DataFrame:
    """Tunes the forest's size for classes and for attack versus normal, and reports every grid point.

    The best point of each task is refit, saved as ``random_forest_tuned`` and evaluated on
    the hold-out. The report is appended to ``log`` with the fit time and the best model's
    parameters.
    """
    train, holdout = training_parts(spark, data_dir)
    train = cached_for_fitting(train)
    holdout_rows, rows = holdout.count(), []
    grid = [{"maxDepth": 10, "numTrees": n} for n in sizes or REPORTED_SIZES]
    scores = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
    try:
        train_rows = train.count()
        for task, metric in (("multiclass", "accuracy"), ("binary", "areaUnderROC")):
            result = cross_validate(train, "random_forest", grid, task, parallelism=GRID_PARALLELISM)
            result.model.save(model_root(spark), "random_forest_tuned")
            if task == "binary":
                found = metrics.binary_auc(result.model.attack_probability(binary_label(holdout), ["label"]), score="attack_probability").first().asDict()
            else:
                found = metrics.multiclass_metrics(result.model.score(holdout, ["label"])).first().asDict()
            classifier = result.model.pipeline.stages[-1]
            parameters = json.dumps({p.name: v for p, v in classifier.extractParamMap().items()}, default=str)
            for i, point in enumerate(grid):
                best = i == result.best_index
                held_out = [found.get(s) if best else None for s in scores]
                rows.append((task, i, point["maxDepth"], point["numTrees"], metric, result.mean_cv_metric[i], best, train_rows, holdout_rows, *held_out, result.fit_seconds, parameters if best else None))
    finally:
        train.unpersist()
    columns = "task string, grid_point int, max_depth int, num_trees int, metric_name string, mean_cv_metric double, is_best boolean, train_rows long, holdout_rows long"
    report = spark.createDataFrame(rows, f"{columns}, {', '.join(f'{s} double' for s in scores)}, fit_seconds double, parameters string")
    report.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(log or f"{shared_dir(spark)}/flowsentry/training_reports")
    return report.drop("fit_seconds", "parameters")


def score_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's forest applied to every labelled flow, hold-out and training alike."""
    model, _ = fit_on_training_part(spark, data_dir, "random_forest")
    rows = features.prepare_flows(_labelled(spark, data_dir))
    return model.score(rows, keep=["flow_id", "label"])


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the logistic model under root/multiclass/logistic_regression, loads it, and
    scores the hold-out flows with both in one pass: the scores must agree."""
    model, holdout = fit_on_training_part(spark, data_dir, "logistic_regression")
    model.info["trained_on"] = training_fingerprint(spark, data_dir)
    root = model_root(spark)
    model.save(root)
    loaded = load_model(spark, root, "multiclass", "logistic_regression")
    inputs = holdout.columns
    first = model.score(holdout, keep=inputs).withColumnsRenamed({"prediction": "_p", "probability": "_q"})
    both = loaded.score(first, keep=["flow_id", "_p", "_q"])
    return both.select(
        "flow_id",
        F.col("_p").alias("prediction"),
        F.col("_q").alias("probability"),
        F.col("prediction").alias("reloaded_prediction"),
        F.col("probability").alias("reloaded_probability"),
    )


def compare_models(spark: SparkSession, data_dir: str, algorithms: list[str] | None = None) -> DataFrame:
    """Accuracy, weighted metrics and detected attacks of several models on the same hold-out flows."""
    train, holdout = training_parts(spark, data_dir)
    train = cached_for_fitting(train)
    try:
        models = train_models(train, algorithms or MULTICLASS_MODELS)
    finally:
        train.unpersist()
    rows = None
    for model in models:
        verdicts = model.score(holdout, keep=["flow_id", "label"])
        classes = metrics.per_class_metrics(verdicts)
        summary = classes.agg(
            F.lit(model.algorithm).alias("model"),
            *metrics.weighted_summary(rows_name="scored_rows"),
            F.coalesce(F.sum(F.when(F.col("label_class") != 0, F.col("predicted"))), F.lit(0)).cast("long").alias("detected_attacks"),
        )
        rows = summary if rows is None else rows.unionByName(summary)
    return rows


def binary_detection_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each algorithm trained attack-versus-normal, saved under root/binary/name, and
    ranked by exact ROC area of P(attack) on the hold-out flows."""
    train, holdout = training_parts(spark, data_dir)
    train = cached_for_fitting(train)
    root = model_root(spark)
    try:
        models = train_models(train, BINARY_MODELS, task="binary")
    finally:
        train.unpersist()
    results = None
    for model in models:
        model.save(root)
        scored = model.attack_probability(binary_label(holdout), keep=["label"])
        auc = metrics.binary_auc(scored, label="label", score="attack_probability")
        row = auc.select(F.lit(model.algorithm).alias("model"), "auc", "positives", "negatives")
        results = row if results is None else results.unionByName(row)
    return results


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "flow_messages").select("msg_id", "zone", "ts", "value"))


def score_messages_batch(spark: SparkSession, data_dir: str, model: FlowModel | None = None) -> DataFrame:
    """All stored messages scored in one batch with the logistic model, one verdict per
    message id: exactly what the stream scorer stores for them.

    Scoring is row by row with no shuffle, and copies of a message get identical
    verdicts, so replays are removed after scoring: the one shuffle carries the
    narrow verdict rows rather than raw payloads of up to many kilobytes.
    """
    model = model or registered_model(spark, data_dir)
    return one_per_flow(score_stream(_messages(spark, data_dir), model))


def verdict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages with the per-class probability vector replaced by its largest element."""
    model = registered_model(spark, data_dir)
    scored = model.transform(features.scoring_frame(_messages(spark, data_dir)))
    confident = scored.select(
        F.col("msg_id").alias("flow_id"),
        F.col("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
    )
    return one_per_flow(confident)


def recent_attack_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10080) -> DataFrame:
    """End-to-end: fit the logistic model, score raw messages, and count flows of each named
    class over the last seven days. Messages are filtered before scoring, since filters do
    not pass through a fitted pipeline; the count removes replays on its narrow rows."""
    model = registered_model(spark, data_dir)
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    verdicts = score_stream(_messages(spark, data_dir).where(F.col("ts") > cutoff), model)
    counts = recent_class_counts(verdicts, as_of, minutes)
    return counts.select("prediction", attack_name(F.col("prediction")).alias("attack_name"), "flow_count")


def model_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message scored by each saved multiclass model; flows scored, attacks
    flagged and scoring wall time per model (the tree and perceptron drop unseen protocols)."""
    models = [registered_model(spark, data_dir, a) for a in SCORING_MODELS]
    messages = features.prepare_message_features(_messages(spark, data_dir)).persist()
    rows = []
    try:
        messages.count()  # fills the cache, so that no model's time includes the parsing
        for model in models:
            started = time.time()
            counted = model.score(messages, keep=["msg_id"]).agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") != 0).alias("attacks")
            ).first()
            rows.append((model.algorithm, int(counted["n"]), int(counted["attacks"]), time.time() - started))
    finally:
        messages.unpersist()
    return spark.createDataFrame(rows, "model string, scored_flows bigint, flagged_attacks bigint, seconds double")


def train_extended_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree forest on the extended measures, state flags and protocol index of archived
    records; verdicts for the hold-out records (msg_id a multiple of five)."""
    archived = features.parse_extended_records(spread(read_table(spark, data_dir, "extended_messages").select("msg_id", "ts", "value")))
    rows = features.prepare_extended_features(archived).where(F.col("label").isNotNull())
    train = cached_for_fitting(rows.where(F.col("msg_id") % 5 != 0))
    holdout = rows.where(F.col("msg_id") % 5 == 0)
    try:
        model = train_model(train, "random_forest", numeric=features.EXTENDED_MEASURE_COLUMNS + features.flag_columns("full"))
    finally:
        train.unpersist()
    return model.score(holdout, keep=["msg_id", "label"])


def index_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The protocol vocabulary of the training split: index by falling frequency, ties by text."""
    train, _ = training_parts(spark, data_dir)
    indexer = features.protocol_indexer().fit(train)
    labels = list(indexer.labelsArray[0])
    vocabulary = spark.createDataFrame(list(enumerate(labels)), "proto_index int, proto string")
    counts = train.groupBy("proto").agg(F.count(F.lit(1)).alias("flow_count"))
    return vocabulary.join(counts, "proto").select("proto", "proto_index", "flow_count")


def _all_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepare_flows(_labelled(spark, data_dir))


def one_hot_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled flow's protocol index and one-hot vector (k slots; unseen all zeros)."""
    train, _ = training_parts(spark, data_dir)
    stages = features.fit_features(train, encoding="onehot", unseen="keep", scale=None)
    out = stages.transform(_all_prepared(spark, data_dir))
    return out.select("flow_id", F.col("proto_index").cast("int"), vector_to_array(F.col("proto_onehot")).alias("proto_onehot"))


def assemble_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled flow's feature vector: two rates, fifteen flags, then the protocol slots."""
    train, _ = training_parts(spark, data_dir)
    stages = features.fit_features(train, encoding="onehot", unseen="keep", scale=None)
    out = stages.transform(_all_prepared(spark, data_dir))
    return out.select("flow_id", vector_to_array(F.col("features")).alias("features"))


def _scaled(spark: SparkSession, data_dir: str, scale: str) -> DataFrame:
    train, _ = training_parts(spark, data_dir)
    stages = features.fit_features(train, encoding="onehot", unseen="keep", scale=scale)
    out = stages.transform(_all_prepared(spark, data_dir))
    return out.select("flow_id", vector_to_array(F.col("features")).alias("scaled"))


def scale_features_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their sample standard deviation over the training split (0 where it is 0)."""
    return _scaled(spark, data_dir, "standard")


def scale_features_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled by the training split's minimum and maximum (0.5 where they are equal)."""
    return _scaled(spark, data_dir, "minmax")


def impute_rate_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, non-finite and zero rates replaced by the mean of the remaining rates of that column."""
    rows = _labelled(spark, data_dir).select("flow_id", "src_rate", "dst_rate")
    return features.impute_mean(rows, ["src_rate", "dst_rate"], missing=0.0)


def split_holdout_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or hold-out, and a fold for training rows, from the flow id alone."""
    rows = _labelled(spark, data_dir).where(F.col("label").isNotNull()).select("flow_id")
    return features.split_holdout_keyed(rows)


def split_holdout_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random 80/20 split of the labelled flows."""
    rows = _labelled(spark, data_dir).where(F.col("label").isNotNull()).select("flow_id")
    return features.split_holdout_random(rows, (0.8, 0.2), 1234)
