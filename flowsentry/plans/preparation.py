"""Preparation jobs over a folder of tables: parsing, casting, filling, flags, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsentry import features
from flowsentry.features.drift import feature_drift
from flowsentry.functions.parsing import cast_measures, fill_missing, parse_flows
from flowsentry.functions.state import flag_columns, state_flag_columns
from flowsentry.operators.feeds import feed_health
from flowsentry.operators.quarantine import bad_messages
from flowsentry.operators.verdicts import one_per_flow
from flowsentry.session import read_table, run_dir, spread


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "flow_messages").select("msg_id", "zone", "ts", "value"))


def parse_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message as the ten wire fields beside its id, zone and time; bad records keep null fields."""
    return parse_flows(_messages(spark, data_dir))


def cast_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two rates of each parsed message as doubles; unusable text becomes null."""
    parsed = parse_flows(spread(read_table(spark, data_dir, "flow_messages").select("msg_id", "value")))
    return cast_measures(parsed).select("msg_id", "src_rate", "dst_rate")


def fill_flow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed messages with missing rates as 0.0 and missing text as one space."""
    return fill_missing(cast_measures(parse_flows(_messages(spark, data_dir))))


def state_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen case-sensitive state flags per labelled flow."""
    flows = read_table(spark, data_dir, "labelled_flows").select("flow_id", "state")
    return state_flag_columns(flows).select("flow_id", *flag_columns("full"))


def state_flags_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen state flags in the older saved models' order."""
    flows = read_table(spark, data_dir, "labelled_flows").select("flow_id", "state")
    return state_flag_columns(flows, layout="legacy").select("flow_id", *flag_columns("legacy"))


def prepare_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows from raw messages, one per message id."""
    return features.prepare_message_features(_messages(spark, data_dir))


def prepare_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows from labelled flows; unlabelled rows dropped."""
    return features.prepare_training_flows(read_table(spark, data_dir, "labelled_flows"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Writes messages that carry no usable flow, with the reason, to a quarantine table
    and returns it. Valid messages are the rest and continue to scoring."""
    messages = _messages(spark, data_dir)
    rejected = one_per_flow(bad_messages(messages), "msg_id").select("msg_id", "zone", "ts", "value", "reason")
    target = quarantine or f"{run_dir(spark, 'quarantine')}/rejected"
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def prepare_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended records typed for training: proto, flags, eleven measures and the label."""
    archived = features.parse_extended_records(spread(read_table(spark, data_dir, "extended_messages").select("msg_id", "ts", "value")))
    return features.prepare_extended_features(archived)


def archived_extended_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended records parsed in batch, one per record id (the archive's content)."""
    return features.parse_extended_records(spread(read_table(spark, data_dir, "extended_messages").select("msg_id", "ts", "value")))


def feed_health_report(spark: SparkSession, data_dir: str, late_seconds: int = 60) -> DataFrame:
    """Daily health of each zone's feed, to notice a failing sensor and to set the lateness allowance."""
    return feed_health(spread(read_table(spark, data_dir, "flow_messages")), late_seconds)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each zone's live features are from the training flows, to see when models no longer fit a feed."""
    # Parsed once: the comparison reads the live rows several times.
    path = f"{run_dir(spark, 'feature_drift')}/live"
    prepare_message_features(spark, data_dir).write.parquet(path)
    return feature_drift(spark.read.parquet(path), prepare_training_flows(spark, data_dir))
