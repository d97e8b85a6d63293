"""Sorted reads of the verdict store: history, newest flows, pages.

Every order ends with flow_id, so ties are broken the same way on every run
and no row lands on two pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentry.functions.ranking import positions
from flowsentry.operators.verdicts import one_per_flow, recent_flows

SORTABLE = ("flow_id", "src_addr", "dst_addr", "src_mac", "dst_mac", "attack_name", "probability")


def flow_history(df: DataFrame, as_of: dt.datetime | str, hours: int = 4) -> DataFrame:
    """Flows of the last ``hours`` (strictly after the cut-off), oldest first, with ``position``.

    Positions come from a range-partitioned sort, so no single task ranks the whole window.
    """
    rows = one_per_flow(recent_flows(df, as_of, minutes=int(hours) * 60))
    return positions(rows, [F.col("ts").asc(), F.col("flow_id").asc()], name="position")


def _top(rows: DataFrame, order, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered from 1.

    The limit makes this a top-k: each task keeps at most ``limit`` rows, and
    only those are numbered.
    """
    top = rows.orderBy(*order).limit(int(limit))
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def newest_flows(df: DataFrame, as_of: dt.datetime | str, hours: int = 4, limit: int | None = 50) -> DataFrame:
    """The newest flows of the last ``hours`` (a row on the cut-off is kept), newest first."""
    rows = one_per_flow(recent_flows(df, as_of, minutes=int(hours) * 60, inclusive=True))
    order = [F.col("ts").desc(), F.col("flow_id").desc()]
    if limit is None:
        return positions(rows, order, name="position")
    return _top(rows, order, limit)


def latest_flow(df: DataFrame) -> DataFrame:
    """The one newest verdict: greatest ts, then greatest flow_id."""
    return df.orderBy(F.col("ts").desc(), F.col("flow_id").desc()).limit(1)


def page_order(sort_by: str, ascending: bool = True) -> list[Column]:
    """How a conversation table is sorted by a displayed column: nulls first when ascending,
    last when descending; ties go by flow_id in the same direction."""
    if sort_by not in SORTABLE:
        raise ValueError(f"cannot sort by {sort_by!r}")
    key = F.col(sort_by)
    return [key.asc_nulls_first(), F.col("flow_id").asc()] if ascending else [key.desc_nulls_last(), F.col("flow_id").desc()]


def page_flows(table: DataFrame, sort_by: str, ascending: bool = True, page: int = 0, size: int = 5) -> DataFrame:
    """One page of a conversation table, sorted by a displayed column, with ``position``.

    Class sorts by name text. Nulls come first when ascending and last when
    descending; ties go by flow_id in the same direction as the sort.
    """
    order = page_order(sort_by, ascending)
    if size <= 0 or page < 0:
        raise ValueError("page must be >= 0 and size > 0")
    first = int(page) * int(size)
    head = _top(table, order, first + int(size))
    return head.where(F.col("position") > first)
