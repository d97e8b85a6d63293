"""Streaming jobs over a folder of tables, run until the input is consumed.

Each job reads its table as a file stream, writes to a checkpointed sink
under a fresh folder of the shared folder, runs with an ``availableNow``
trigger (production uses the processing-time triggers of the streaming
module), and returns the sink's content as a batch DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowsentry import streaming
from flowsentry.models.training import FlowModel
from flowsentry.operators import verdicts as ops
from flowsentry.operators.dated_table import create_dated_table, read_dated_table
from flowsentry.plans.training import registered_model
from flowsentry.schemas import EXTENDED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, VERDICT_SCHEMA
from flowsentry.session import run_dir
from flowsentry.streaming import stored
from flowsentry.vocab import VERDICT_COLUMNS

CATCH_UP = {"availableNow": True}


def _run(query) -> None:
    streaming.run_until_caught_up(query)


def _messages_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    path = f"{data_dir.rstrip('/')}/flow_messages*.parquet"
    return streaming.read_messages(spark, source="parquet", options=options, schema=MESSAGE_SCHEMA, path=path)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribes to the message feed (format and options passed to the reader) and stores
    each record's id, zone, payload text and record time, offsets tracked in a checkpoint."""
    out = run_dir(spark, "messages")
    records = _messages_stream(spark, data_dir).select("msg_id", "zone", "ts", "value")
    _run(streaming.append_stream(records, f"{out}/table", f"{out}/checkpoint", trigger=CATCH_UP))
    return spark.read.parquet(f"{out}/table")


def scoring_model(spark: SparkSession, data_dir: str) -> FlowModel:
    """The scorer's logistic model, loaded from the registry as the scorer does (fitted on
    the labelled flows and saved there first if the registry lacks it)."""
    return registered_model(spark, data_dir, reload=True)


def score_flow_stream(spark: SparkSession, data_dir: str, model: FlowModel | None = None, store: str | None = None) -> DataFrame:
    """The online scorer: messages read as a stream, parsed, prepared, scored with the saved
    logistic model, and appended to the date-partitioned verdict store, each message once."""
    model = model or scoring_model(spark, data_dir)
    out = run_dir(spark, "scoring")
    sink = store or f"{out}/verdicts"
    cores = spark.sparkContext.defaultParallelism
    query = streaming.start_scoring(_messages_stream(spark, data_dir), model, sink, f"{out}/checkpoint", trigger=CATCH_UP, partitions=cores)
    _run(query)
    return spark.read.schema(VERDICT_SCHEMA).parquet(sink).select(*VERDICT_COLUMNS)


def archive_extended_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended records parsed into nineteen text fields and a label, appended unscored to
    an archive table, each record once."""
    out = run_dir(spark, "archive")
    records = streaming.read_table_stream(spark, data_dir, "extended_messages", EXTENDED_MESSAGE_SCHEMA)
    _run(streaming.archive_raw_flows(records.select("msg_id", "ts", "value"), f"{out}/table", f"{out}/checkpoint", trigger=CATCH_UP))
    return spark.read.parquet(f"{out}/table").drop("dt")


def _verdict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.read_table_stream(spark, data_dir, "verdicts", VERDICT_SCHEMA)


def tail_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored verdict, then each new one, exactly as stored (no de-duplication)."""
    out = run_dir(spark, "tail")
    _run(streaming.append_stream(_verdict_stream(spark, data_dir), f"{out}/table", f"{out}/checkpoint", trigger=CATCH_UP))
    return spark.read.parquet(f"{out}/table")


def stream_traffic_timeline(spark: SparkSession, data_dir: str, lateness: str = "3 hours") -> DataFrame:
    """Hourly normal and anomalous counts per zone on the verdict feed; each bucket appended
    once after the feed passes its end by the lateness."""
    out = run_dir(spark, "timeline")
    counts = streaming.stream_traffic_timeline(_verdict_stream(spark, data_dir), "1 hour", lateness)
    _run(streaming.append_stream(counts, f"{out}/table", f"{out}/checkpoint", trigger=CATCH_UP))
    return spark.read.parquet(f"{out}/table")


def _flows_once(spark: SparkSession, data_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """The verdict feed stored without replays, and that store followed as a stream of single flows."""
    _run(streaming.store_once(_verdict_stream(spark, data_dir), f"{out}/store", f"{out}/store_checkpoint", "flow_id", trigger=CATCH_UP))
    reader = spark.readStream.schema(VERDICT_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(f"{out}/store")


def stream_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per zone and class over the verdict feed, never reset: every 5 seconds
    the complete totals are published, and the newest are returned."""
    out = run_dir(spark, "profile")
    query = stored.keep_attack_profile(_flows_once(spark, data_dir, out), f"{out}/totals", f"{out}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return stored.read_attack_profile(spark, f"{out}/totals")


def maintain_traffic_rollups(spark: SparkSession, data_dir: str, files_per_refresh: int = 100) -> DataFrame:
    """Flows per zone, class and minute, hour and day, kept up to date refresh by refresh as verdicts are stored."""
    out = run_dir(spark, "rollups")
    table = f"traffic_rollups_{uuid.uuid4().hex}"
    create_dated_table(spark, table, spark.createDataFrame([], stored.ROLLUP_SCHEMA).schema, f"{out}/counts")
    _run(stored.keep_rollups(_flows_once(spark, data_dir, out, files_per_refresh), table, f"{out}/checkpoint", trigger=CATCH_UP))
    return read_dated_table(spark, table).select("zone", "width", "bucket_start", "prediction", "flow_count")


def stream_suspicious_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored feed narrowed to suspicious flows and appended to an alert table, each flow once."""
    out = run_dir(spark, "alerts")
    alerts = ops.suspicious_flows(_verdict_stream(spark, data_dir))
    _run(streaming.store_once(alerts, f"{out}/table", f"{out}/checkpoint", "flow_id", trigger=CATCH_UP))
    return spark.read.schema(VERDICT_SCHEMA).parquet(f"{out}/table").drop("dt")


def watch_flow(spark: SparkSession, data_dir: str, flow_id: int) -> DataFrame:
    """Follows the verdict feed for one flow id and stores its verdict once when it appears."""
    out = run_dir(spark, "watch")
    watched = ops.watch_flow(_verdict_stream(spark, data_dir), flow_id)
    _run(streaming.store_once(watched, f"{out}/table", f"{out}/checkpoint", "flow_id", trigger=CATCH_UP))
    return spark.read.schema(VERDICT_SCHEMA).parquet(f"{out}/table").drop("dt")
