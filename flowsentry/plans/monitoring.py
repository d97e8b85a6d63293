"""Monitoring jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

They answer the dashboard's questions on the verdict store: recent flows,
class counts, per-zone profiles, timelines and the conversation table.
The reference time for look-backs is a parameter, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.classes import anomaly_flag, attack_name
from flowsentry.functions.ranking import positions
from flowsentry.operators import aggregates, investigation, ordering
from flowsentry.operators import verdicts as ops
from flowsentry.session import read_table
from flowsentry.vocab import VERDICT_COLUMNS

AS_OF = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
HIGH_WATER_MARK = dt.datetime(2024, 3, 28, tzinfo=dt.timezone.utc)
DASHBOARD_ZONE = "core-dc"
SEARCH_TERM = "  FLOOD "


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verdicts").select(*VERDICT_COLUMNS)


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict store as it lies, with its date partitions, for jobs that look back over a few days."""
    return read_table(spark, data_dir, "verdicts")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def name_attack_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored verdict's class name and 0/1 anomaly flag."""
    rows = ops.one_per_flow(_verdicts(spark, data_dir).select("flow_id", "prediction"))
    return rows.select(
        "flow_id", "prediction", attack_name(F.col("prediction")).alias("attack_name"), anomaly_flag(F.col("prediction")).alias("is_anomaly")
    )


def attack_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts that name an attack class, one per flow."""
    return ops.one_per_flow(ops.attacks_only(_verdicts(spark, data_dir)))


def suspicious_verdicts(spark: SparkSession, data_dir: str, min_confidence: float = 0.5) -> DataFrame:
    """Attacks, and normal verdicts below the confidence threshold, one per flow."""
    return ops.one_per_flow(ops.suspicious_flows(_verdicts(spark, data_dir), min_confidence))


def recent_verdicts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10) -> DataFrame:
    """Verdicts of the last ``minutes`` before ``as_of`` (strict), one per flow."""
    return ops.one_per_flow(ops.recent_flows(_store(spark, data_dir), as_of, minutes))


def verdicts_since(spark: SparkSession, data_dir: str, mark: dt.datetime = HIGH_WATER_MARK) -> DataFrame:
    """Incremental read: verdicts strictly after the high-water mark, one per flow."""
    return ops.one_per_flow(ops.flows_since(_store(spark, data_dir), "ts", mark))


def zone_conversation_table(spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """One zone's flows as the dashboard's table."""
    return ops.conversation_table(_verdicts(spark, data_dir), zone)


def search_conversations(spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, term: str = SEARCH_TERM) -> DataFrame:
    """Keyword search over one zone's conversation table."""
    return ops.search_flows(ops.conversation_table(_verdicts(spark, data_dir), zone), term)


def page_conversations(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, sort_by: str = "attack_name", ascending: bool = True, page: int = 2, size: int = 25
) -> DataFrame:
    """One page of a zone's conversation table, sorted by a displayed column."""
    return ordering.page_flows(ops.conversation_table(_verdicts(spark, data_dir), zone), sort_by, ascending, page, size)


def monitored_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts from zones listed in the registry, one per flow."""
    return ops.one_per_flow(ops.monitored_flows(_verdicts(spark, data_dir), _zones(spark, data_dir)))


def recent_zone_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 4, min_confidence: float = 0.5) -> DataFrame:
    """Recent suspicious flows in registered zones, newest first per zone, with class names."""
    recent = ops.recent_flows(_store(spark, data_dir), as_of, minutes=hours * 60)
    alerts = ops.one_per_flow(ops.suspicious_flows(ops.monitored_flows(recent, _zones(spark, data_dir)), min_confidence))
    ranked = positions(alerts, [F.col("ts").desc(), F.col("flow_id").desc()], name="alert_rank", group=["zone"])
    return ranked.select(
        "zone", "flow_id", "ts", "src_addr", "dst_addr", attack_name(F.col("prediction")).alias("attack_name"), "probability",
        F.col("alert_rank").cast("int").alias("alert_rank"),
    )


def recent_class_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10) -> DataFrame:
    """Flows per predicted class over the look-back window (strict cut-off)."""
    return aggregates.recent_class_counts(_store(spark, data_dir), as_of, minutes)


def recent_class_counts_inclusive(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10) -> DataFrame:
    """Flows per predicted class over the look-back window, a flow on the cut-off included."""
    return aggregates.recent_class_counts(_store(spark, data_dir), as_of, minutes, inclusive=True)


def zone_recent_class_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10080) -> DataFrame:
    """Per registered zone, flows of each named class over the last seven days."""
    return aggregates.zone_recent_class_counts(_store(spark, data_dir), _zones(spark, data_dir), as_of, minutes)


def zone_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative flows per registered zone and class, zeros included."""
    return aggregates.zone_attack_profile(_verdicts(spark, data_dir), _zones(spark, data_dir))


def traffic_timeline(spark: SparkSession, data_dir: str, bucket_ms: int = 800) -> DataFrame:
    """Normal and anomalous flows per zone in 800 ms buckets, gaps filled."""
    return aggregates.traffic_timeline(_verdicts(spark, data_dir), bucket_ms)


def hourly_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal and anomalous flows per zone per hour, gaps filled."""
    return aggregates.traffic_timeline(_verdicts(spark, data_dir), 3_600_000)


def latest_timeline_buckets(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest twenty hourly buckets of each zone, slot 0 the newest."""
    return aggregates.latest_timeline(_verdicts(spark, data_dir), n, 3_600_000)


def flow_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 4) -> DataFrame:
    """The last four hours of verdicts, oldest first."""
    return ordering.flow_history(_store(spark, data_dir), as_of, hours)


def newest_flows(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 4, limit: int = 50) -> DataFrame:
    """The newest fifty verdicts of the last four hours, newest first."""
    return ordering.newest_flows(_store(spark, data_dir), as_of, hours, limit)


def latest_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest verdict in the store."""
    return ordering.latest_flow(_verdicts(spark, data_dir))


def hot_source_hosts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, minutes: int = 10080, top: int = 10, min_confidence: float = 0.5) -> DataFrame:
    """Per registered zone, the source addresses behind the most suspicious flows of the
    look-back window: alert count, share of the zone's alerts, and rank (ties by address).

    A single host may send a large share of all traffic: the (zone, host) counts
    aggregate partially before their shuffle, and ranks come from range-partitioned
    slices, so the hot host and the hot zone never sit whole in one task.
    """
    recent = ops.recent_flows(_store(spark, data_dir), as_of, minutes)
    alerts = ops.one_per_flow(
        ops.suspicious_flows(ops.monitored_flows(recent, _zones(spark, data_dir)), min_confidence).select("flow_id", "zone", "src_addr", "prediction", "probability")
    )
    per_host = alerts.groupBy("zone", "src_addr").agg(F.count(F.lit(1)).alias("alert_count"))
    per_zone = per_host.groupBy("zone").agg(F.sum("alert_count").alias("_zone_alerts"))
    ranked = positions(per_host, [F.col("alert_count").desc(), F.col("src_addr").asc()], name="host_rank", group=["zone"])
    top_hosts = ranked.where(F.col("host_rank") <= top).join(per_zone, "zone")
    return top_hosts.select(
        "zone", F.col("host_rank").cast("int").alias("host_rank"), "src_addr", "alert_count",
        (F.col("alert_count") / F.col("_zone_alerts")).alias("alert_share"),
    )


def attack_incidents(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """The analyst's case list: attacks of one kind by one source host without a long pause."""
    return investigation.attack_incidents(_verdicts(spark, data_dir), pause_minutes)


def conversation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each two hosts of a zone talked, in which direction, when, and how much of it was an attack."""
    return investigation.conversation_statistics(_verdicts(spark, data_dir))


def trace_attacks_to_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every attack, how often its source had scanned the zone before, the newest such scan, and whether it hit this target."""
    return investigation.trace_attacks_to_scans(_verdicts(spark, data_dir))


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host seen in each zone: its MAC addresses, activity and part in attacks."""
    return investigation.host_inventory(_verdicts(spark, data_dir))
