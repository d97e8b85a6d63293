"""Classifiers for flows: training, tuning, scoring, and the model registry.

Every model is a stock MLlib ``PipelineModel`` (protocol indexer, optional
one-hot encoder, assembler, optional scaler, classifier), so it scores
tables and streams alike and loads anywhere MLlib runs. The protocol
vocabulary is fitted once on the training part, so every fold and the final
refit see the same feature width. Only model-sized values (the vocabulary,
the class list, per-grid-point metrics) ever reach the driver.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.features import RATE_COLUMNS, feature_stages, flag_columns, numeric_features
from flowsentry.functions.vectors import class_probability, largest_probability

SEED = 1234

# How each algorithm sees a flow: protocol encoding, unseen-protocol rule, scaling.
ALGORITHM_FEATURES = {
    "logistic_regression": {"encoding": "onehot", "unseen": "keep", "scale": "standard"},
    "elastic_net": {"encoding": "onehot", "unseen": "keep", "scale": None},
    "decision_tree": {"encoding": "index", "unseen": "skip", "scale": None},
    "random_forest": {"encoding": "index", "unseen": "keep", "scale": None},
    "perceptron": {"encoding": "onehot", "unseen": "skip", "scale": "standard"},
    "naive_bayes": {"encoding": "onehot", "unseen": "keep", "scale": "standard"},
}

# Tree learners: more memory per pass and cached node ids mean fewer passes over the
# data for the same trees.
TREE_SPEED = {"maxMemoryInMB": 1024, "cacheNodeIds": True}

# Tree learners compare a rate with the bounds of so many ranges only. With more training
# rows than this, equal ones are therefore counted and fitted together.
RANGES = 32
MOST_SINGLE_ROWS = 100_000

# Algorithms that need labels numbered 0..m-1 without gaps.
DENSE_LABELS = {"perceptron", "naive_bayes"}

# Preset grids for tuning; the first value of each is the default setting.
LOGISTIC_REG_PARAMS = [0.01, 0.1, 1.0, 10.0, 20.0, 50.0, 100.0]
TREE_DEPTHS = [5, 8, 10, 12, 14, 16]
FOREST_DEPTHS = [10, 12, 14, 16, 18, 20, 30]
FOREST_SIZES = [10, 20, 30]


def binary_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Collapses classes to attack (1) or normal (0)."""
    return df.withColumn(label, (F.col(label) != 0).cast("int"))


def make_classifier(name: str, params: dict | None = None, num_inputs: int | None = None, num_classes: int | None = None):
    """The MLlib estimator for an algorithm, with its default settings overridden by ``params``."""
    params = dict(params or {})
    if name == "logistic_regression":
        est = LogisticRegression(regParam=0.01, maxIter=100, family="multinomial")
    elif name == "elastic_net":
        est = LogisticRegression(maxIter=10, regParam=1e-5, elasticNetParam=0.1, threshold=0.1, family="binomial")
    elif name == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=SEED, **TREE_SPEED)
    elif name == "random_forest":
        est = RandomForestClassifier(numTrees=100, maxDepth=10, impurity="gini", seed=SEED, **TREE_SPEED)
    elif name == "perceptron":
        hidden = params.pop("hidden_layers", [20, 30, 10])
        est = MultilayerPerceptronClassifier(
            layers=[int(num_inputs), *hidden, int(num_classes)], blockSize=32, seed=SEED, maxIter=200
        )
    elif name == "naive_bayes":
        est = NaiveBayes(modelType="multinomial")
    else:
        raise ValueError(f"unknown algorithm {name!r}")
    for key, value in params.items():
        est.set(est.getParam(key), value)
    return est


@dataclass
class FlowModel:
    """A fitted flow classifier: the pipeline, the class ids it predicts, and how it was built."""

    algorithm: str
    task: str
    pipeline: PipelineModel
    classes: list[int]
    layout: str = "full"
    info: dict = field(default_factory=dict)

    def _mapped(self) -> bool:
        return self.classes != list(range(len(self.classes)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Raw MLlib output: adds prediction (a class id) and the probability vector."""
        out = self.pipeline.transform(df)
        pred = F.col("prediction").cast("int")
        if self._mapped():
            pred = F.get(F.array(*[F.lit(c) for c in self.classes]), pred)
        return out.withColumn("prediction", pred)

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Verdicts: the kept columns, prediction (int) and probability (largest class probability).

        Filter rows before scoring: filters do not pass through the fitted
        indexer, so a later filter would not prune the scan.
        """
        keep = list(df.columns) if keep is None else keep
        out = self.transform(df)
        return out.select(*keep, F.col("prediction"), largest_probability(F.col("probability")).alias("probability"))

    def attack_probability(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """For binary models: the kept columns, prediction and P(attack)."""
        out = self.transform(df)
        return out.select(*keep, F.col("prediction"), class_probability(F.col("probability"), 1).alias("attack_probability"))

    def save(self, root: str, name: str | None = None) -> str:
        """Saves, overwriting, under ``root/task/name``, with a description (flag layout,
        classes) beside the pipeline."""
        path = f"{root.rstrip('/')}/{self.task}/{name or self.algorithm}"
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        about = json.dumps({"algorithm": self.algorithm, "task": self.task, "classes": self.classes, "layout": self.layout, "info": self.info})
        spark.createDataFrame([(about,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/about")
        return path


def load_model(spark: SparkSession, root: str, task: str, name: str) -> FlowModel:
    """Loads a model saved by ``FlowModel.save``."""
    path = f"{root.rstrip('/')}/{task}/{name}"
    about = json.loads(spark.read.text(f"{path}/about").first()[0])
    pipeline = PipelineModel.load(f"{path}/pipeline")
    return FlowModel(about["algorithm"], about["task"], pipeline, [int(c) for c in about["classes"]], about.get("layout", "full"), about.get("info", {}))


def _class_list(train: DataFrame, label: str = "label") -> list[int]:
    """The distinct class ids of the training rows (at most a few dozen values)."""
    return sorted(int(r[0]) for r in train.select(label).distinct().collect())


def _dense_label(df: DataFrame, classes: list[int], label: str = "label") -> DataFrame:
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    return df.withColumn(label, index.cast("double"))


def _build(train: DataFrame, algorithm: str, task: str, params: dict | None, layout: str, numeric: list[str] | None = None):
    """Fits the protocol vocabulary; returns (indexer model, later stages, classifier, classes, dense labels?)."""
    opts = ALGORITHM_FEATURES[algorithm]
    numeric = list(numeric) if numeric is not None else numeric_features(layout)
    stages = feature_stages(encoding=opts["encoding"], unseen=opts["unseen"], scale=opts["scale"], layout=layout, numeric=numeric)
    indexer_model = stages[0].fit(train)
    vocabulary = len(indexer_model.labelsArray[0])
    classes = [0, 1] if task == "binary" else _class_list(train)
    width = len(numeric) + (vocabulary if opts["encoding"] == "onehot" else 1)
    classifier = make_classifier(algorithm, params, num_inputs=width, num_classes=len(classes))
    if isinstance(classifier, (DecisionTreeClassifier, RandomForestClassifier)):
        classifier.setMaxBins(max(32, vocabulary + 1))
    dense = algorithm in DENSE_LABELS and classes != list(range(len(classes)))
    return indexer_model, stages[1:], classifier, classes, dense


def _rate_ranges(train: DataFrame) -> Bucketizer:
    """Sorts each rate into ranges that hold about equally many rows; a very frequent rate has its own."""
    splits = []
    for found in train.approxQuantile(RATE_COLUMNS, [i / RANGES for i in range(1, RANGES)], 0.001):
        above = {math.nextafter(x, math.inf) for x in found if found.count(x) > 1}
        splits.append([-math.inf, *sorted({*found, *above}), math.inf])
    return Bucketizer(splitsArray=splits, inputCols=RATE_COLUMNS, outputCols=[f"{c}_range" for c in RATE_COLUMNS])


def grouped_rows(train: DataFrame, ranges: Bucketizer, total: int, keys: list[str]) -> DataFrame:
    """Equal training rows counted in ``weight``, with each rate as its range.

    Every row counts. Forests draw each tree's rows at random, so a large group stays in
    several parts that are drawn one by one; there are about ``MOST_SINGLE_ROWS`` in all.
    """
    # Without the ranges' metadata, by which they would count as categories without an order.
    rates = [F.col(c).alias(c, metadata={}) for c in ranges.getOutputCols()]
    equal = ranges.transform(train).groupBy(*rates, *keys).agg(F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("n") / math.ceil(total / MOST_SINGLE_ROWS)).cast("int")
    dealt = equal.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    weighted = dealt.withColumn("weight", F.col("n") / F.col("parts")).drop("n", "parts", "part")
    return weighted.repartition(train.sparkSession.sparkContext.defaultParallelism)


def _fitting_rows(train: DataFrame, algorithm: str, later: list, classifier, layout: str, keys: list[str]) -> tuple[DataFrame, list, list]:
    """The rows to fit on, the stages that scoring needs before the later ones, and the later ones."""
    total = train.count() if algorithm in ("decision_tree", "random_forest") else 0
    if total <= MOST_SINGLE_ROWS:
        return train, [], later
    ranges = _rate_ranges(train)
    classifier.setWeightCol("weight")
    numeric = [f"{c}_range" if c in RATE_COLUMNS else c for c in numeric_features(layout)]
    opts = ALGORITHM_FEATURES[algorithm]
    later = feature_stages(encoding=opts["encoding"], unseen=opts["unseen"], scale=opts["scale"], layout=layout, numeric=numeric)[1:]
    return grouped_rows(train, ranges, total, ["proto", *flag_columns(layout), "label", *keys]).persist(), [ranges], later


def _output_classes(classes: list[int], dense: bool, task: str) -> list[int]:
    """Class ids by model output index: the trained classes when labels were renumbered,
    otherwise the identity over 0..max."""
    if dense:
        return classes
    return [0, 1] if task == "binary" else list(range(max(classes) + 1))


def train_model(
    train: DataFrame,
    algorithm: str,
    task: str = "multiclass",
    params: dict | None = None,
    layout: str = "full",
    numeric: list[str] | None = None,
) -> FlowModel:
    """Fits one algorithm on prepared training rows (label not null).

    ``task='binary'`` collapses the label to attack or normal first.
    ``numeric`` overrides the numeric feature columns (rates and flags by default).
    """
    if task == "binary":
        train = binary_label(train)
    started = time.time()
    indexer_model, later, classifier, classes, dense = _build(train, algorithm, task, params, layout, numeric)
    rows, before = train, []
    if numeric is None:
        rows, before, later = _fitting_rows(train, algorithm, later, classifier, layout, [])
    fit_rows = _dense_label(rows, classes) if dense else rows.withColumn("label", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[indexer_model, *later, classifier]).fit(fit_rows)
    model = PipelineModel(stages=[indexer_model, *before, *pipeline.stages[1:]])
    if before:
        rows.unpersist()
    return FlowModel(algorithm, task, model, _output_classes(classes, dense, task), layout, {"fit_seconds": time.time() - started})


def train_models(train: DataFrame, algorithms: list[str], task: str = "multiclass", parallelism: int = 5) -> list[FlowModel]:
    """Fits several algorithms on the same (cached) training rows as concurrent Spark
    jobs; returns the models in the order of ``algorithms``."""
    with ThreadPoolExecutor(max_workers=max(1, min(int(parallelism), len(algorithms)))) as pool:
        return list(pool.map(lambda name: train_model(train, name, task), algorithms))


@dataclass
class TuningResult:
    model: FlowModel
    grid: list[dict]
    mean_cv_metric: list[float]
    best_index: int
    fit_seconds: float


def forest_accuracies(fitted: PipelineModel, rows: DataFrame, sizes: list[int]) -> list[float]:
    """Accuracy on ``rows`` of the forests made of the first n trees of a fitted one, for each n of ``sizes``.

    A forest adds up its trees' class probabilities, so one pass over the rows scores all sizes.
    """
    forest = fitted.stages[-1]
    weight = F.col("weight") if "weight" in rows.columns else F.lit(1.0)
    scored = PipelineModel(stages=fitted.stages[:-1]).transform(rows).select(forest.getFeaturesCol(), "label", weight.alias("weight"))
    trees = forest.trees[: max(sizes)]
    for i, tree in enumerate(trees):
        scored = tree.setFeaturesCol(forest.getFeaturesCol()).setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"tree_{i}").transform(scored)
    votes = scored.select("label", "weight", F.array(*(vector_to_array(f"tree_{i}") for i in range(len(trees)))).alias("votes"))
    right = []
    for n in sizes:
        total = F.expr(f"transform(sequence(0, {forest.numClasses - 1}), c -> aggregate(slice(votes, 1, {n}), 0D, (s, v) -> s + v[c]))")
        hit = F.array_position(total, F.array_max(total)) - 1 == F.col("label")
        right.append(F.sum(F.when(hit, F.col("weight")).otherwise(0.0)) / F.sum("weight"))
    return [float(x or 0.0) for x in votes.agg(*(r.alias(f"n{i}") for i, r in enumerate(right))).first()]


def cross_validate(
    train: DataFrame,
    algorithm: str,
    grid: list[dict],
    task: str = "multiclass",
    fold_col: str = "fold",
    parallelism: int = 5,
    layout: str = "full",
    num_folds: int = 5,
) -> TuningResult:
    """Grid search by k-fold cross-validation on a stable fold column, then a refit on all rows.

    Every (grid point, fold) fit is independent, so up to ``parallelism`` of them
    run at once as concurrent Spark jobs (MLlib's own cross-validator runs only
    grid points concurrently, which leaves a one-point grid fitting fold after
    fold). Picks by accuracy (multiclass) or ROC area (binary); ties go to the
    earlier grid point. ``grid`` lists parameter overrides by MLlib name.
    """
    if task == "binary":
        train = binary_label(train)
    started = time.time()
    indexer_model, later, classifier, classes, dense = _build(train, algorithm, task, grid[0], layout)
    fitting, before, later = _fitting_rows(train, algorithm, later, classifier, layout, [fold_col])
    rows = _dense_label(fitting, classes) if dense else fitting.withColumn("label", F.col("label").cast("double"))
    indexed = indexer_model.transform(rows.withColumn(fold_col, F.col(fold_col).cast("int")))
    if task == "binary":
        evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    else:
        evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    if before:
        evaluator.setWeightCol("weight")
    estimator = Pipeline(stages=[*later, classifier])
    maps = [{classifier.getParam(k): v for k, v in point.items()} for point in grid]

    # Grid points that differ only in the number of trees share the fit of the largest forest.
    groups: dict[tuple, list[int]] = {}
    for p, point in enumerate(grid):
        shared = algorithm == "random_forest" and task != "binary"
        groups.setdefault(tuple(sorted((k, v) for k, v in point.items() if k != "numTrees")) if shared else (p,), []).append(p)

    def fit_and_score(points: list[int], fold: int) -> list[float]:
        largest = max(points, key=lambda p: grid[p].get("numTrees", 0))
        fitted = estimator.fit(indexed.where(F.col(fold_col) != fold), maps[largest])
        held_out = indexed.where(F.col(fold_col) == fold)
        if len(points) > 1:
            return forest_accuracies(fitted, held_out, [grid[p]["numTrees"] for p in points])
        return [float(evaluator.evaluate(fitted.transform(held_out)))]

    pairs = [(points, fold) for points in groups.values() for fold in range(num_folds)]
    with ThreadPoolExecutor(max_workers=max(1, int(parallelism))) as pool:
        scores = list(pool.map(lambda pair: fit_and_score(*pair), pairs))
    metrics = [0.0] * len(grid)
    for (points, _), found in zip(pairs, scores, strict=True):
        for p, score in zip(points, found, strict=True):
            metrics[p] += score / num_folds
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    refit = estimator.fit(indexed, maps[best])
    if before:
        fitting.unpersist()
    pipeline = PipelineModel(stages=[indexer_model, *before, *refit.stages])
    seconds = time.time() - started
    model = FlowModel(algorithm, task, pipeline, _output_classes(classes, dense, task), layout, {"fit_seconds": seconds, "params": grid[best]})
    return TuningResult(model, grid, metrics, best, seconds)
