"""Evaluation metrics, all derived from small aggregates computed in one pass.

The confusion counts (at most classes x classes rows) feed accuracy and the
weighted precision, recall and F1 together, instead of one pass per metric.
The ROC area is exact: scores are grouped, and the negatives ranked below
each score come from a distributed running total, not a sample or bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.classes import attack_name
from flowsentry.functions.ranking import positions, running_sums


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, flow_count) for each pair that occurs."""
    return df.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("flow_count")
    )


def per_class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support, predicted count, hits, precision, recall and F1 for every class that occurs
    as a label or a prediction."""
    pairs = confusion_counts(df, label, prediction)
    # Each pair counts for its label's class and for its prediction's, in one pass.
    count, none = F.col("flow_count"), F.lit(0).cast("long")
    hit = F.when(F.col("label") == F.col("prediction"), count).otherwise(none)
    as_label = F.struct(F.col("label").alias("label_class"), count.alias("support"), none.alias("predicted"), hit.alias("hits"))
    as_prediction = F.struct(F.col("prediction").alias("label_class"), none.alias("support"), count.alias("predicted"), none.alias("hits"))
    sides = pairs.select(F.inline(F.array(as_label, as_prediction)))
    classes = sides.groupBy("label_class").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "hits")])
    n, m, tp = F.col("support"), F.col("predicted"), F.col("hits")
    return classes.select(
        F.col("label_class").cast("int").alias("label_class"),
        attack_name(F.col("label_class")).alias("attack_name"),
        n.alias("support"),
        m.alias("predicted"),
        tp.alias("hits"),
        F.when(m > 0, tp / m).otherwise(F.lit(0.0)).alias("precision"),
        F.when(n > 0, tp / n).otherwise(F.lit(0.0)).alias("recall"),
        F.when(n + m > 0, 2 * tp / (n + m)).otherwise(F.lit(0.0)).alias("f1"),
    )


def weighted_summary(rows_name: str = "rows") -> list:
    """Aggregate columns over per-class metrics: row count, accuracy, and precision,
    recall and F1 weighted by class support."""
    rows = F.sum("support")
    return [
        rows.cast("long").alias(rows_name),
        (F.sum("hits") / rows).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / rows).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / rows).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / rows).alias("weighted_f1"),
    ]


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, and precision, recall and F1 weighted by class support."""
    return per_class_metrics(df, label, prediction).agg(*weighted_summary())


def binary_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half. One row: positives,
    negatives, auc (null when either class is empty)."""
    groups = df.groupBy(F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) != 0).cast("long").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("_neg"),
    )
    return _auc_from_groups(groups, "_score")


def binary_auc_binned(df: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000) -> DataFrame:
    """Area under the ROC curve with scores grouped into at most ``num_bins`` bins.

    As a binned evaluator does, consecutive distinct scores (in sorted order)
    are merged into equal-sized groups, and each group counts as one tie.
    Distinct scores are numbered by a distributed sort; only their count
    reaches the driver.
    """
    groups = df.groupBy(F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) != 0).cast("long").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("_neg"),
    )
    distinct_scores = groups.count()
    per_bin = max(1, -(-distinct_scores // int(num_bins)))
    numbered = positions(groups, [F.col("_score").asc()], name="_rank")
    bins = numbered.groupBy(F.floor((F.col("_rank") - 1) / F.lit(per_bin)).alias("_bin")).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")
    )
    return _auc_from_groups(bins, "_bin")


def _auc_from_groups(groups: DataFrame, order: str) -> DataFrame:
    ranked = running_sums(groups, [F.col(order).asc()], ["_neg"], prefix="below")
    won = F.col("_pos") * (F.col("below_neg") + F.col("_neg") * F.lit(0.5))
    totals = ranked.agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(won.cast("double")).alias("_won"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return totals.select("positives", "negatives", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))


def alert_thresholds(verdicts: DataFrame, step: int = 5) -> DataFrame:
    """For each confidence threshold in percent and each true class, how many flows raise an alert.

    A flow does if it is predicted as an attack, or as normal with a confidence strictly below
    the threshold. One pass counts all thresholds.
    """
    percents = range(0, 101, step)
    alerts = [F.count_if((F.col("prediction") != 0) | (F.col("probability") < F.lit(p / 100))) for p in percents]
    rows = F.array(*(F.struct(F.lit(p).alias("threshold_percent"), n.alias("alerted_flows")) for p, n in zip(percents, alerts, strict=True)))
    counts = verdicts.groupBy("label").agg(F.count(F.lit(1)).alias("holdout_flows"), rows.alias("rows")).select("label", "holdout_flows", F.inline("rows"))
    return counts.select("threshold_percent", "label", attack_name(F.col("label")).alias("attack_name"), "holdout_flows", "alerted_flows", (F.col("alerted_flows") / F.col("holdout_flows")).alias("alerted_share"))
