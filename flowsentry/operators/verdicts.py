"""Filters and projections over the verdict store.

Rows that share a flow_id are identical replays. Every operator here filters
first and removes replays last, so the filter reaches the Parquet scan and
only surviving rows are shuffled to remove replays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.classes import attack_name
from flowsentry.session import small_side
from flowsentry.vocab import CONVERSATION_COLUMNS, VERDICT_COLUMNS


def one_per_flow(df: DataFrame, key: str = "flow_id") -> DataFrame:
    """Keeps one row per key. Rows sharing a key are identical replays, so removing
    repeated whole rows leaves one per key.

    Whole-row de-duplication runs as a hash aggregate (partial on the map
    side, then shuffled by the row hash); picking a first row per key would
    sort, because text columns cannot sit in a hash aggregate's buffer. ``key``
    names the identity the rows share and must be among the columns.
    """
    if key not in df.columns:
        raise ValueError(f"{key!r} is not a column")
    return df.distinct()


def _at(as_of: dt.datetime | str) -> Column:
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _with_partition_bound(df: DataFrame, bound: Column) -> DataFrame:
    """Filters on the date partition column ``dt`` when the store has one, and then drops it."""
    if "dt" in df.columns:
        return df.where(F.col("dt") >= utc_date(bound)).drop("dt")
    return df


def attacks_only(df: DataFrame) -> DataFrame:
    """Verdicts that name an attack class."""
    return df.where(F.col("prediction") != 0)


def suspicious_condition(min_confidence: float = 0.5) -> Column:
    """Attacks at any confidence, and normal verdicts strictly below the threshold."""
    return (F.col("prediction") != 0) | ((F.col("prediction") == 0) & (F.col("probability") < F.lit(min_confidence)))


def suspicious_flows(df: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    return df.where(suspicious_condition(min_confidence))


def recent_flows(df: DataFrame, as_of: dt.datetime | str, minutes: int = 10, inclusive: bool = False, ts_col: str = "ts") -> DataFrame:
    """Rows with ts after ``as_of`` minus ``minutes`` (strictly, unless ``inclusive``).

    There is no upper bound: rows after ``as_of`` are kept. On a store
    partitioned by date the partition filter prunes untouched days.
    """
    cutoff = _at(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    df = _with_partition_bound(df, cutoff)
    return df.where(F.col(ts_col) >= cutoff if inclusive else F.col(ts_col) > cutoff)


def flows_since(df: DataFrame, column: str, mark) -> DataFrame:
    """Incremental read: rows strictly above a high-water mark."""
    mark_col = _at(mark) if isinstance(mark, (str, dt.datetime)) else F.lit(mark)
    if column == "ts":
        df = _with_partition_bound(df, mark_col)
    return df.where(F.col(column) > mark_col)


def conversation_table(df: DataFrame, zone: str) -> DataFrame:
    """One zone's flows as the dashboard table: addresses, MACs, class name and confidence."""
    rows = df.where(F.col("zone") == F.lit(zone))
    rows = one_per_flow(rows.select("flow_id", "src_addr", "dst_addr", "src_mac", "dst_mac", "prediction", "probability"))
    return rows.select(*[attack_name(F.col("prediction")).alias(c) if c == "attack_name" else F.col(c) for c in CONVERSATION_COLUMNS])


def searchable_text(col: str) -> Column:
    """The displayed text of a conversation-table column; confidence has four decimals."""
    if col == "probability":
        return F.format_string("%.4f", F.col(col))
    return F.col(col).cast("string")


# The columns of a conversation table that are displayed and searched.
SEARCHED = ("src_addr", "dst_addr", "src_mac", "dst_mac", "attack_name", "probability")


def search_flows(table: DataFrame, text: str, columns=SEARCHED) -> DataFrame:
    """Keyword search: keeps rows where any displayed column contains the term.

    The term is trimmed and lower-cased and matched as a literal substring;
    case does not matter. A null column never matches; an empty term keeps all rows.
    """
    term = text.strip().lower()
    if term == "":
        return table
    hits = [F.coalesce(F.lower(searchable_text(c)).contains(F.lit(term)), F.lit(False)) for c in columns]
    condition = hits[0]
    for h in hits[1:]:
        condition = condition | h
    return table.where(condition)


def monitored_flows(df: DataFrame, zones: DataFrame, zone_col: str = "zone") -> DataFrame:
    """Keeps flows whose zone equals a registered zone name exactly.

    A semi join: a name registered twice does not duplicate rows. The registry
    is broadcast only when its size is checked to be small.
    """
    names = zones.select(F.col("name").alias("_zone_name")).where(F.col("_zone_name").isNotNull()).distinct()
    return df.join(small_side(names), F.col(zone_col) == F.col("_zone_name"), "left_semi")


def union_zones(feeds: dict[str, DataFrame], zone_col: str = "zone") -> DataFrame:
    """Tags each zone's feed with its zone name and merges them, keeping duplicates.

    Works for batch and streaming feeds alike; columns are matched by name.
    """
    tagged = [feed.withColumn(zone_col, F.lit(name)) for name, feed in feeds.items()]
    merged = tagged[0]
    for t in tagged[1:]:
        merged = merged.unionByName(t)
    return merged


def watch_flow(feed: DataFrame, flow_id: int) -> DataFrame:
    """The feed narrowed to one flow id (a table or a stream)."""
    return feed.where(F.col("flow_id") == F.lit(flow_id))


def scored_columns(df: DataFrame) -> DataFrame:
    """The stored verdict: id, zone, time, the ten flow fields, confidence and class."""
    return df.select(*VERDICT_COLUMNS)
