"""How far the features of live flows have moved from those of the training flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.features import RATE_COLUMNS, numeric_features
from flowsentry.functions.ranking import running_sums
from flowsentry.functions.state import flag_columns


def _value_counts(df: DataFrame, group: list[str], count: str) -> DataFrame:
    """How often each numeric feature has each value. Rows with equal flags are counted together first."""

    def values(rows: DataFrame, features: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return rows.select(*group, pairs.alias("x"), "n")

    rates = values(df.withColumn("n", F.lit(1).cast("long")), RATE_COLUMNS)
    flags = values(df.groupBy(*group, *flag_columns()).agg(F.count(F.lit(1)).alias("n")), flag_columns())
    return rates.unionByName(flags).groupBy(*group, "x.feature", "x.value").agg(F.sum("n").alias(count))


def feature_drift(live: DataFrame, training: DataFrame) -> DataFrame:
    """For each zone of ``live`` and each feature, the distance (0 to 1) between live and training values.

    For the protocol it is half the summed difference of shares (total variation), for a
    number the largest difference between the two cumulative shares (Kolmogorov-Smirnov).
    Rows are first reduced to counts of different values. Training values are ordered once for
    all zones, and running totals are taken in slices, so no task sees a whole feature.
    """
    rows = live.groupBy("zone").agg(F.count(F.lit(1)).alias("live_rows"))
    training_rows = training.count()
    # There are as many zones as monitored networks.
    zones = F.array(*[F.lit(r["zone"]) for r in rows.collect()]).cast("array<string>")

    def beside(live_counts: DataFrame, training_counts: DataFrame, keys: list[str]) -> DataFrame:
        per_zone = training_counts.select(F.explode(zones).alias("zone"), *keys, F.lit(0).cast("long").alias("live"), "training")
        both = live_counts.select("zone", *keys, "live", F.lit(0).cast("long").alias("training")).unionByName(per_zone)
        return both.groupBy("zone", *keys).agg(F.sum("live").alias("live"), F.sum("training").alias("training"))

    protocols = beside(
        live.groupBy("zone", "proto").agg(F.count(F.lit(1)).alias("live")), training.groupBy("proto").agg(F.count(F.lit(1)).alias("training")), ["proto"]
    )
    apart = F.abs(F.col("live") / F.col("live_rows") - F.col("training") / F.lit(training_rows))
    moved = protocols.join(rows, "zone").groupBy("zone", "live_rows").agg((F.sum(apart) / 2).alias("drift"))

    # How many training rows have less than each value, and how many at most that. Features follow
    # each other in the order, and each holds every training row once.
    counted = _value_counts(live, ["zone"], "live").where("zone is not null").select("feature", "value", F.struct("zone", "live").alias("in_zone"), F.lit(0).cast("long").alias("training"))
    trained = _value_counts(training, [], "training").select("feature", "value", F.lit(None).cast(counted.schema["in_zone"].dataType).alias("in_zone"), "training")
    values = counted.unionByName(trained).groupBy("feature", "value").agg(F.collect_list("in_zone").alias("in_zones"), F.sum("training").alias("training"))
    below = F.col("before_training") - F.array_position(F.array(*map(F.lit, sorted(numeric_features()))), F.col("feature")) * training_rows + training_rows
    values = running_sums(values, ["feature", "value"], ["training"]).select("feature", "value", below.alias("below"), (below + F.col("training")).alias("up_to"), F.inline("in_zones"))
    # Between two values of a zone its own share stands still, so the distance is largest beside one of them.
    totals = running_sums(values, ["zone", "feature", "value"], ["live"])
    starts = totals.groupBy("zone", "feature").agg(F.min("before_live").alias("start"), F.sum("live").alias("live_rows"))
    before = F.col("before_live") - F.col("start")
    gaps = [F.abs(own / F.col("live_rows") - F.col(other) / F.lit(training_rows)) for own, other in ((before, "below"), (before + F.col("live"), "up_to"))]
    shifted = totals.join(starts, ["zone", "feature"]).groupBy("zone", "feature", "live_rows").agg(F.max(F.greatest(*gaps)).alias("drift"))
    every = shifted.unionByName(moved.withColumn("feature", F.lit("proto")))
    return every.select("zone", "feature", "live_rows", F.lit(training_rows).cast("long").alias("training_rows"), "drift")
