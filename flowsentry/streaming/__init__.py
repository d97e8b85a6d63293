"""Structured Streaming jobs: reading feeds, scoring, archiving and live counts.

Sources and sinks are passed in (format and options), so the same code runs
on a message broker or on a landing folder. Every sink has a checkpoint, so
a restart resumes from saved offsets.

A replayed record has the id and time of the first one. Stores of single
records therefore look new rows up among those that they already hold for the
same days, and add only what is missing: however late a replay arrives, and
whether a batch runs once or again after a failure, each record is stored once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowsentry.features import scoring_frame
from flowsentry.functions.parsing import parse_extended
from flowsentry.models.training import FlowModel
from flowsentry.operators.verdicts import scored_columns, utc_date
from flowsentry.schemas import MESSAGE_SCHEMA, VERDICT_SCHEMA
from flowsentry.vocab import FLOW_FIELDS, WIRE_KEYS

# New rows of dates that have so few of them in all are looked up by their keys.
FEW_KEYS = 1000


def read_messages(spark: SparkSession, source: str = "kafka", options: dict | None = None, schema: StructType | None = None, path: str | None = None) -> DataFrame:
    """Subscribes to a message feed.

    For a broker (``source='kafka'``) the payload is cast to text and the
    record time kept as ``ts``. For a file source, ``schema`` declares the
    landed columns. No start offset is forced: a broker query started fresh
    begins at the newest records, and a restart resumes from its checkpoint.
    """
    reader = spark.readStream.format(source).options(**(options or {}))
    if source == "kafka":
        raw = reader.load()
        # A record's id comes from its position: partition in the high bits, offset
        # (below 2^40) in the low bits; the topic names the zone it was sent from.
        msg_id = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
        return raw.select(
            msg_id.alias("msg_id"),
            F.col("topic").alias("zone"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("ts"),
            F.col("value").cast("string").alias("value"),
        )
    reader = reader.schema(schema or MESSAGE_SCHEMA)
    return reader.load(path) if path else reader.load()


def read_table_stream(spark: SparkSession, folder: str, table: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Reads ``folder/table.parquet``, a file or a folder of files (and later ones of that name pattern), as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def read_json_lines(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """One message per line of the UTF-8 files arriving in a landing folder, unchanged,
    with the file's modification time as ``ts``."""
    reader = spark.readStream.format("text").option("wholetext", False).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    lines = reader.load(landing)
    return lines.select(F.col("value"), F.col("_metadata.file_modification_time").alias("ts"))


def deliver_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hands each micro-batch and its number to ``write``, for stores without a streaming sink.

    A batch is handed over again after a failure, so ``write`` must bear repeats.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def not_stored(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows of ``batch`` whose ``key`` is not stored yet; both have the date ``dt``.

    Only the dates that the batch has are read, and of them only the keys. Where the batch
    has few rows, as for late ones, the keys themselves are pushed down to the files, whose
    statistics and bloom filters then rule out nearly all of them.
    """
    counts = sorted((r["count"], r["dt"]) for r in batch.where("dt is not null").groupBy("dt").count().collect())
    few, total = [], 0
    for n, date in counts:
        total += n
        few += [date] if total <= FEW_KEYS else []
    many = [date for _, date in counts if date not in few]
    keys = [r[0] for r in batch.where(F.col("dt").isin(few)).select(key).collect()] if few else []
    known = [stored.where(F.col("dt").isin(many))] * bool(many) + [stored.where(F.col("dt").isin(few) & F.col(key).isin(keys))] * bool(few)
    for part in known:
        batch = batch.join(part.select("dt", key), ["dt", key], "left_anti")
    return batch


def store_once(stream: DataFrame, path: str, checkpoint: str, key: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends to a table partitioned by date (``dt``, from ``ts``) the rows whose ``key`` it does not hold yet.

    Rows with equal keys are copies with the same ``ts``, so one late row costs a look at
    its own date and no other (see ``not_stored``).
    """
    spark, schema = stream.sparkSession, stream.withColumn("dt", utc_date(F.col("ts"))).schema

    def add(batch: DataFrame, _: int) -> None:
        batch = batch.withColumn("dt", utc_date(F.col("ts"))).distinct().persist()
        try:
            new = batch
            try:
                new = not_stored(batch, spark.read.schema(schema).parquet(path), key)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
            bloom = {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
            # Few large files for each date, rather than one for each date from every task.
            new = new.select(schema.names).hint("rebalance", F.col("dt"))
            new.write.mode("append").options(**bloom).partitionBy("dt").parquet(path)
        finally:
            batch.unpersist()

    return deliver_batches(stream, add, checkpoint, trigger)


def score_stream(messages: DataFrame, model: FlowModel, key: str = "msg_id", layout: str = "full") -> DataFrame:
    """Parses, prepares and scores each message; returns verdict rows (flow_id = message id).

    Stored text fields use one space for a missing value, rates 0.0. Malformed
    records are still scored. The same function scores a table in batch.
    """
    prepared = scoring_frame(messages, layout=layout, key=key)
    scored = model.score(prepared, keep=[key, "zone", "ts", "src_addr", "dst_addr", "src_mac", "dst_mac", "src_port", "dst_port", "state", "proto", "src_rate", "dst_rate"])
    return scored_columns(scored.withColumnRenamed(key, "flow_id"))


def verdict_documents(verdicts: DataFrame) -> DataFrame:
    """Verdicts under the field names of the dashboard's document store."""
    names = dict(zip(FLOW_FIELDS, WIRE_KEYS)) | {"state": "state"}
    fields = [F.col(c).alias(names[c]) for c in ("src_addr", "dst_addr", "src_mac", "dst_mac", "state", "src_port", "dst_port", "proto", "src_rate", "dst_rate")]
    return verdicts.select("flow_id", "zone", F.col("ts").alias("timestamp"), *fields, "prediction", "probability")


def deliver_verdicts(messages: DataFrame, model: FlowModel, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The online scorer for an external document store: each micro-batch of verdicts goes to ``write``.

    A batch holds each flow once. ``write`` must put documents by ``flow_id``, since a batch
    comes again after a failure and a message may be repeated in a later batch.
    """
    documents = verdict_documents(score_stream(messages, model))
    return deliver_batches(documents, lambda batch, number: write(batch.distinct(), number), checkpoint, trigger)


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Appends each micro-batch to a table with a checkpoint; the file sink's commit log
    makes a replayed batch write nothing twice."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt in ("parquet", "json", "text", "csv", "orc"):
        writer = writer.option("path", path)
    writer = writer.options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def start_scoring(
    messages: DataFrame,
    model: FlowModel,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: str = "msg_id",
    partitions: int | None = None,
) -> StreamingQuery:
    """The online scorer: messages scored, and verdicts added once to the date-partitioned
    store in 10-second micro-batches (by default).

    ``partitions`` spreads each micro-batch over that many tasks before scoring,
    for feeds with fewer partitions than the cluster has cores (a broker source
    can instead be read with its ``minPartitions`` option). Replays are removed from
    the scored rows, which are much narrower than the messages.
    """
    feed = messages.repartition(int(partitions)) if partitions else messages
    return store_once(score_stream(feed, model, key=key), sink, checkpoint, "flow_id", trigger)


def resume_scoring(
    messages: DataFrame,
    model: FlowModel,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: str = "msg_id",
    partitions: int | None = None,
) -> StreamingQuery:
    """Restarts the scorer on its checkpoint: it resumes from the saved offsets, re-runs a
    batch that was planned but not committed, and adds only those of the batch's rows
    that the store lacks."""
    return start_scoring(messages, model, sink, checkpoint, trigger, key, partitions)


def archive_raw_flows(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parses extended records (nineteen text fields and a label) and stores them unscored,
    each record once."""
    return store_once(parse_extended(records), sink, checkpoint, "msg_id", trigger)


def tail_scored(spark: SparkSession, store: str, schema: StructType = VERDICT_SCHEMA) -> DataFrame:
    """Every stored verdict, then each new one as it is stored (no de-duplication)."""
    return spark.readStream.schema(schema).parquet(store)


def stream_traffic_timeline(verdicts: DataFrame, bucket: str = "1 hour", lateness: str = "3 hours") -> DataFrame:
    """Normal and anomalous distinct flows per zone per tumbling bucket, emitted once
    per bucket after the newest ts passes its end by ``lateness``.

    Replays share flow_id and ts, so they are removed by event-time state that
    the watermark bounds. Empty buckets are not emitted; fill them on read.
    """
    flows = verdicts.withWatermark("ts", lateness).dropDuplicates(["flow_id", "ts"])
    counts = flows.groupBy("zone", F.window("ts", bucket).alias("bucket")).agg(
        F.count_if(F.col("prediction") == 0).alias("normal_count"),
        F.count_if(F.col("prediction") != 0).alias("anomalous_count"),
    )
    return counts.select(
        "zone",
        F.col("bucket.start").alias("bucket_start"),
        F.col("normal_count").cast("long"),
        F.col("anomalous_count").cast("long"),
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to consume its input and stop; re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


__all__ = [
    "append_stream",
    "archive_raw_flows",
    "deliver_batches",
    "deliver_verdicts",
    "not_stored",
    "read_json_lines",
    "read_messages",
    "read_table_stream",
    "resume_scoring",
    "run_until_caught_up",
    "score_stream",
    "start_scoring",
    "store_once",
    "stream_traffic_timeline",
    "tail_scored",
    "verdict_documents",
]
