"""Health of the message feeds: repeats, unusable payloads and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.parsing import message_problem
from flowsentry.operators.verdicts import utc_date

# Offsets that one task puts in order at once.
BLOCK_OFFSETS = 100_000


def _with_delay(records: DataFrame) -> DataFrame:
    """Adds ``delay``: microseconds by which a record lies behind the newest one earlier in its stream partition.

    The newest time before each block of offsets comes from the blocks' maxima, so no
    task orders a whole stream partition.
    """
    blocked = records.withColumns({"block": F.floor(F.col("topic_offset") / BLOCK_OFFSETS), "at": F.unix_micros("ts")})
    earlier_blocks = Window.partitionBy("topic_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocked.groupBy("topic_partition", "block")
        .agg(F.max("at").alias("newest"))
        .select("topic_partition", "block", F.max("newest").over(earlier_blocks).alias("newest_before"))
    )
    earlier = Window.partitionBy("topic_partition", "block").orderBy("topic_offset").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("newest_before", F.max("at").over(earlier))
    joined = blocked.join(blocks, ["topic_partition", "block"])
    return joined.withColumn("delay", F.greatest(F.coalesce(newest - F.col("at"), F.lit(0)), F.lit(0)))


def feed_health(messages: DataFrame, late_seconds: int = 60) -> DataFrame:
    """For each zone and UTC day: rows delivered, different records, unusable ones, late ones and the longest delay.

    Only the verdict on a payload is shuffled, never the payload.
    """
    checked = messages.select("msg_id", "zone", "ts", "topic_partition", "topic_offset", message_problem(F.col("value")).isNotNull().alias("unusable"))
    records = checked.groupBy(checked.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    return _with_delay(records).groupBy("zone", utc_date(F.col("ts")).alias("day")).agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if("unusable").alias("unusable_count"),
        F.count_if(F.col("delay") > late_seconds * 1_000_000).alias("late_count"),
        (F.max("delay") / 1_000_000).alias("max_delay_seconds"),
    )
