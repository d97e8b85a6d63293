"""Shuffled shards of a corpus, by a two-pass external shuffle.

Pass one scatters the records over buckets that fit in memory, by a seeded hash.
Pass two applies a Fisher-Yates shuffle to each bucket and writes it. A record's
place in the whole order is then its bucket's offset plus its place in the bucket,
and equal stretches of that order are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.llm.scratch import stored
from flowsentry.session import small_side

BUCKET_BYTES = 32 * 2**20
# Two numbers for each bucket: a hundred megabytes at most are broadcast.
MAX_BROADCAST_BUCKETS = 4_000_000


def shuffled_shards(
    df: DataFrame,
    shards: int,
    key: list[str],
    size: Column,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Every row of ``df`` once, with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in its shard).

    The shards' row counts differ by one at most. ``key`` names columns that tell
    most rows apart and ``size`` gives a row's bytes. Rows with equal or null keys
    are also spread by the input partition that they come from, so no bucket gets
    more of them than one partition holds. Rows keep their columns as they are,
    nulls included, and an empty table gives an empty result. Columns that are
    already called shard or slot are replaced.
    """
    df = df.drop("shard", "slot")
    total = df.agg(F.sum(size)).first()[0] or 0
    buckets = int(total) // bucket_bytes + 1
    scatter = F.pmod(F.xxhash64(F.lit(seed), F.spark_partition_id(), *key), F.lit(buckets))
    scattered = df.select(scatter.alias("bucket"), F.struct("*").alias("record"))
    shuffled = stored(
        scattered.groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record")),
        "shuffled_shards",
    )
    counts = shuffled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = max(shuffled.count(), 1)
    return (
        shuffled.join(small_side(offsets, MAX_BROADCAST_BUCKETS), "bucket")
        .withColumn("place", F.col("offset") + F.col("place"))
        .withColumn("shard", F.expr(f"cast(place * {shards} div {rows} as int)"))
        .withColumn("slot", F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}"))
        .select("record.*", "shard", "slot")
    )
