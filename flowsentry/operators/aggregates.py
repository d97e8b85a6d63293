"""Counts over verdicts: class counts, per-zone profiles and gap-filled timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.classes import attack_name
from flowsentry.operators.verdicts import monitored_flows, one_per_flow, recent_flows

NUM_CLASSES = 10

# Buckets are filled in chunks of this many; one chunk's counts travel as one map.
FILL_CHUNK = 4096


def class_counts(df: DataFrame, by: tuple[str, ...] = ("prediction",), name: str = "flow_count") -> DataFrame:
    """Distinct flows per group. Replays are removed (a balanced shuffle on flow_id)
    before the count, which aggregates partially on the map side, so a hot zone
    or class does not land whole in one task."""
    return one_per_flow(df.select("flow_id", *by)).groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def recent_class_counts(df: DataFrame, as_of: dt.datetime | str, minutes: int = 10, inclusive: bool = False) -> DataFrame:
    """(prediction, flow_count) over the look-back window; absent classes give no row."""
    return class_counts(recent_flows(df, as_of, minutes, inclusive)).select(
        F.col("prediction"), F.col("flow_count")
    )


def zone_recent_class_counts(df: DataFrame, zones: DataFrame, as_of: dt.datetime | str, minutes: int = 10080) -> DataFrame:
    """Per registered zone and present class, distinct flows in the look-back window, with names."""
    counts = class_counts(monitored_flows(recent_flows(df, as_of, minutes), zones), by=("zone", "prediction"))
    return counts.select("zone", "prediction", attack_name(F.col("prediction")).alias("attack_name"), "flow_count")


def zone_attack_profile(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Cumulative distinct flows for each registered zone and each of the ten classes, zeros included.

    The zones x classes grid comes from exploding each registered name into
    ten rows; the counts (at most zones x classes rows) are joined onto it,
    which adaptive execution turns into a broadcast join once it sees their size.
    """
    names = zones.select(F.col("name").alias("zone")).where(F.col("zone").isNotNull()).distinct()
    grid = names.select("zone", F.explode(F.sequence(F.lit(0), F.lit(NUM_CLASSES - 1))).alias("prediction"))
    counts = class_counts(monitored_flows(df, zones), by=("zone", "prediction"))
    profile = grid.join(counts, ["zone", "prediction"], "left")
    return profile.select(
        "zone",
        "prediction",
        attack_name(F.col("prediction")).alias("attack_name"),
        F.coalesce(F.col("flow_count"), F.lit(0)).cast("long").alias("flow_count"),
    )


def _bucket_of(ts_col: str, width_us: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width_us)).cast("long")


def bucket_counts(df: DataFrame, width_us: int, ts_col: str = "ts") -> DataFrame:
    """Distinct normal and anomalous flows per zone and bucket (bucket = index of a
    width-long interval since the epoch). Empty buckets give no row."""
    flows = one_per_flow(df.select("flow_id", "zone", ts_col, "prediction"))
    return flows.groupBy("zone", _bucket_of(ts_col, width_us).alias("bucket")).agg(
        F.count_if(F.col("prediction") == 0).alias("normal_count"),
        F.count_if(F.col("prediction") != 0).alias("anomalous_count"),
    )


def fill_bucket_gaps(counts: DataFrame, width_us: int, chunk: int = FILL_CHUNK, last_n: int | None = None) -> DataFrame:
    """Gap-fills sparse (zone, bucket, counts) rows from each zone's first to last bucket.

    Counts are grouped into chunks of ``chunk`` consecutive buckets, each chunk
    carried as one bounded map. One row per (zone, chunk) is generated from the
    zone's range and joined to those maps; each chunk then expands to its
    buckets in place, so the dense output is never shuffled and no task holds
    more than one chunk of one zone. With ``last_n``, each zone keeps only its
    newest ``last_n`` buckets, numbered by ``slot`` from 0 for the newest.
    """
    counts = counts.withColumn("chunk", F.floor(F.col("bucket") / F.lit(chunk)).cast("long"))
    maps = counts.groupBy("zone", "chunk").agg(
        F.map_from_entries(
            F.collect_list(F.struct("bucket", F.struct("normal_count", "anomalous_count")))
        ).alias("filled")
    )
    ranges = counts.groupBy("zone").agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    if last_n is not None:
        ranges = ranges.withColumn("lo", F.greatest(F.col("lo"), F.col("hi") - F.lit(int(last_n) - 1)))
    chunks = ranges.select(
        "zone",
        "lo",
        "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / chunk).cast("long"), F.floor(F.col("hi") / chunk).cast("long"))).alias(
            "chunk"
        ),
    )
    # Chunks are few small rows that grow a thousandfold; a fixed number of partitions keeps them apart.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = chunks.repartition(tasks, "zone", "chunk").join(maps, ["zone", "chunk"], "left")
    first = F.greatest(F.col("lo"), F.col("chunk") * F.lit(chunk))
    last = F.least(F.col("hi"), F.col("chunk") * F.lit(chunk) + F.lit(chunk - 1))
    dense = joined.select("zone", "hi", "filled", F.explode(F.sequence(first, last)).alias("bucket"))
    hit = F.try_element_at(F.col("filled"), F.col("bucket"))
    slot = [(F.col("hi") - F.col("bucket")).cast("int").alias("slot")] if last_n is not None else []
    return dense.select(
        "zone",
        *slot,
        F.timestamp_micros(F.col("bucket") * F.lit(width_us)).alias("bucket_start"),
        F.coalesce(hit.getField("normal_count"), F.lit(0)).cast("long").alias("normal_count"),
        F.coalesce(hit.getField("anomalous_count"), F.lit(0)).cast("long").alias("anomalous_count"),
    )


def traffic_timeline(df: DataFrame, bucket_ms: int = 800, ts_col: str = "ts") -> DataFrame:
    """Normal and anomalous counts per zone per tumbling bucket, gaps filled with zeros.

    Buckets start at multiples of ``bucket_ms`` since the epoch; each zone runs
    from the bucket of its first flow to the bucket of its last.
    """
    width_us = int(bucket_ms) * 1000
    return fill_bucket_gaps(bucket_counts(df, width_us, ts_col), width_us)


def latest_buckets(timeline: DataFrame, n: int = 20, bucket_ms: int | None = None) -> DataFrame:
    """The newest ``n`` buckets of each zone, numbered from 0 for the newest.

    Each zone's newest bucket comes from a per-zone aggregate. When the
    bucket width is known, only buckets within ``n`` widths of it can qualify,
    so the ranking window sees at most ``n`` rows per zone.
    """
    newest = timeline.groupBy("zone").agg(F.max("bucket_start").alias("_newest"))
    rows = timeline.join(newest, "zone")
    if bucket_ms:
        horizon = F.expr(f"INTERVAL {int(bucket_ms) * int(n)} MILLISECONDS")
        rows = rows.where(F.col("bucket_start") > F.col("_newest") - horizon)
    slot = F.row_number().over(Window.partitionBy("zone").orderBy(F.col("bucket_start").desc())) - 1
    ranked = rows.withColumn("slot", slot.cast("int")).where(F.col("slot") < n)
    return ranked.select("zone", "slot", "bucket_start", "normal_count", "anomalous_count")


def latest_timeline(df: DataFrame, n: int = 20, bucket_ms: int = 3_600_000, ts_col: str = "ts") -> DataFrame:
    """The newest ``n`` gap-filled buckets of each zone's timeline, slot 0 the newest.

    Equal to ``latest_buckets(traffic_timeline(df, bucket_ms), n)``, but only
    the last ``n`` buckets of each zone are ever generated.
    """
    width_us = int(bucket_ms) * 1000
    return fill_bucket_gaps(bucket_counts(df, width_us, ts_col), width_us, last_n=n)


def fill_timeline(timeline: DataFrame, bucket_ms: int) -> DataFrame:
    """Gap-fills a sparse timeline (zone, bucket_start, counts) on read, such as the
    buckets a stream emits: each zone from its first to its last bucket, empty ones
    as zeros."""
    width_us = int(bucket_ms) * 1000
    counts = timeline.select(
        "zone",
        F.floor(F.unix_micros(F.col("bucket_start")) / F.lit(width_us)).cast("long").alias("bucket"),
        "normal_count",
        "anomalous_count",
    )
    return fill_bucket_gaps(counts, width_us)
