"""Stores and live counts that streams keep up to date, batch by batch.

A batch comes again after a failure. Each function here therefore gives the same result
whether a batch is handled once or more often.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsentry.models.training import FlowModel
from flowsentry.operators.dated_table import dates_of, insert_rows, read_dated_table, replace_dates
from flowsentry.operators.storage import retain_newest, row_bytes, with_date_partition
from flowsentry.operators.verdicts import utc_date
from flowsentry.streaming import deliver_batches, not_stored, score_stream

PROFILE_SCHEMA = "zone string, prediction int, flow_count long"
ROLLUP_WIDTHS = ("minute", "hour", "day")
ROLLUP_SCHEMA = "zone string, width string, bucket_start timestamp, prediction int, flow_count long, last_batch long"


def _snapshot(spark: SparkSession, path: str, number: int) -> DataFrame:
    """Totals as of one batch. A batch that ran twice wrote equal rows twice."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{path}/batch={number:012d}").distinct()


def keep_attack_profile(flows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals of flows per zone and class, published every 5 seconds and never reset.

    ``flows`` must hold each flow once, like a stream of the verdict store. Each trigger
    adds its own counts to the totals before it and publishes all of them, at most zones x
    classes rows. The stream keeps no state, so nothing grows with the number of flows.
    """

    def publish(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("zone", "prediction").agg(F.count(F.lit(1)).alias("flow_count"))
        if number:
            counts = counts.union(_snapshot(batch.sparkSession, path, number - 1)).groupBy("zone", "prediction").agg(F.sum("flow_count").alias("flow_count"))
        counts.coalesce(1).write.mode("append").parquet(f"{path}/batch={number:012d}")

    return deliver_batches(flows, publish, checkpoint, trigger or {"processingTime": "5 seconds"})


def read_attack_profile(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals of ``keep_attack_profile``; none before its first trigger."""
    try:
        newest = spark.read.schema(f"{PROFILE_SCHEMA}, batch long").parquet(path).agg(F.max("batch")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return spark.createDataFrame([], PROFILE_SCHEMA) if newest is None else _snapshot(spark, path, newest)


def keep_rollups(flows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flows per zone, class and UTC minute, hour and day, kept in a dated table (``ROLLUP_SCHEMA``).

    ``flows`` must hold each flow once. A refresh counts only its own flows and adds them to
    the dates where they belong, however old. A date's rows name the last refresh in them,
    so one that comes again after a failure skips the dates that already have it.
    """

    def refresh(batch: DataFrame, number: int) -> None:
        width = F.explode(F.array(*map(F.lit, ROLLUP_WIDTHS))).alias("width")
        start = "timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), case width when 'minute' then 60000000L when 'hour' then 3600000000L else 86400000000L end))"
        counts = batch.groupBy("zone", "prediction", F.expr("timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), 60000000L))").alias("ts")).agg(F.count(F.lit(1)).alias("flow_count"))
        counts = counts.select("*", width).groupBy("zone", "width", F.expr(start).alias("bucket_start"), "prediction").agg(F.sum("flow_count").alias("flow_count"))
        counts = counts.withColumn("dt", utc_date(F.col("bucket_start"))).persist()
        try:
            stored = read_dated_table(batch.sparkSession, table)
            done = dates_of(stored.where(F.col("last_batch") >= number))
            dates = [d for d in dates_of(counts) if d not in done]
            both = counts.unionByName(stored.drop("last_batch")).where(F.col("dt").isin(dates))
            keys = ["zone", "width", "bucket_start", "prediction", "dt"]
            replace_dates(table, both.groupBy(keys).agg(F.sum("flow_count").alias("flow_count")).withColumn("last_batch", F.lit(number).cast("long")), dates)
        finally:
            counts.unpersist()

    return deliver_batches(flows, refresh, checkpoint, trigger or {"processingTime": "1 minute"})


class CappedStore:
    """Adds verdicts to a dated table and keeps only the newest that fit a budget of rows and bytes.

    Of all rows ever added, ordered by ``ts`` and then ``key``, newest first, the table holds
    the longest leading run within both limits. Rows behind the first one that did not fit can
    never return, so the table remembers that row as its floor. Totals by date are counted
    once and then carried along. Whole dates leave the table without being read; only the date
    where the budget ends is written again.
    """

    def __init__(self, table: str, max_rows: int, max_bytes: int, key: str = "flow_id"):
        self.table, self.max_rows, self.max_bytes, self.key = table, max_rows, max_bytes, key
        self.totals: dict | None = None

    def _place(self):
        return F.struct(F.unix_micros("ts").alias("at"), F.col(self.key).alias("key"))

    def _totals(self, rows: DataFrame) -> dict:
        sizes = rows.select("dt", row_bytes(rows).alias("bytes")).groupBy("dt").agg(F.count(F.lit(1)), F.sum("bytes"))
        return {r[0]: (r[1], r[2]) for r in sizes.collect()}

    def add(self, batch: DataFrame, _: int = 0) -> None:
        stored = read_dated_table(batch.sparkSession, self.table)
        floor = {r[0]: r[1] for r in batch.sparkSession.sql(f"show tblproperties {self.table}").collect()}.get("floor")
        if self.totals is None:
            self.totals = self._totals(stored)
        batch = with_date_partition(batch).distinct()
        if floor:
            at, key = map(int, floor.split(","))
            batch = batch.where(self._place() > F.struct(F.lit(at).cast("long"), F.lit(key).cast("long")))
        new = not_stored(batch.persist(), stored, self.key).select(stored.columns).persist()
        try:
            totals = dict(self.totals)
            for date, (rows, size) in self._totals(new).items():
                totals[date] = (totals.get(date, (0, 0))[0] + rows, totals.get(date, (0, 0))[1] + size)
            rows_left, bytes_left, last = self.max_rows, self.max_bytes, None
            for date in sorted(totals, reverse=True):
                if totals[date][0] > rows_left or totals[date][1] > bytes_left:
                    last = date
                    break
                rows_left, bytes_left = rows_left - totals[date][0], bytes_left - totals[date][1]
            if last:
                self._cut(stored, new, last, rows_left, bytes_left, totals)
                new = new.where(F.col("dt") > F.lit(last))
            insert_rows(self.table, new)
            self.totals = totals
        except BaseException:
            self.totals = None
            raise
        finally:
            batch.unpersist()
            new.unpersist()

    def _cut(self, stored: DataFrame, new: DataFrame, last, rows_left: int, bytes_left: int, totals: dict) -> None:
        """Drops all dates before ``last``, and what no longer fits of that one."""
        spark = stored.sparkSession
        day = stored.union(new).where(F.col("dt") == F.lit(last))
        kept = retain_newest(day, rows_left, bytes_left, key=self.key).persist()
        try:
            first_out = day.join(kept.select(self.key), self.key, "left_anti").agg(F.max(self._place())).first()[0]
            spark.sql(f"alter table {self.table} set tblproperties ('floor' = '{first_out['at']},{first_out['key']}')")
            gone = [d for d in totals if d < last]
            left = self._totals(kept)
            replace_dates(self.table, kept, [last, *gone])
        finally:
            kept.unpersist()
        for date in (last, *gone):
            totals.pop(date)
        totals.update(left)


def start_capped_scoring(messages: DataFrame, model: FlowModel, table: str, checkpoint: str, max_rows: int, max_bytes: int, trigger: dict | None = None) -> StreamingQuery:
    """The online scorer on a store that caps itself with every write, so that it can run for months."""
    return deliver_batches(score_stream(messages, model), CappedStore(table, max_rows, max_bytes).add, checkpoint, trigger)


def follow_registry(verdicts: DataFrame, registry: Callable[[], DataFrame], history: Callable[[], DataFrame], path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Shows the flows of registered zones, and follows the registry while it runs.

    ``registry`` (column ``name``) is read again for every batch. A zone that was added since
    the batch before also shows its earlier flows from ``history``; a zone that was removed
    shows nothing more. Shown flows are appended to ``path``, each once, with the
    ``registry_version`` that showed it: 1 at first, and one more after each change. The names
    of each version are kept beside them, so a restart knows what changed meanwhile.
    """
    versions, columns = f"{path}/registry", "version int, batch long, name string"

    def known(spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(columns).parquet(versions)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], columns)

    def show(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        past = known(spark)
        version, since = past.agg(F.max(F.struct("version", "batch")).alias("last")).select("last.*").first()
        names = registry().select("name").where("name is not null").distinct().persist()
        before = past.where(F.col("version") == version).where("name is not null").select("name").distinct()
        if version is None or names.exceptAll(before).union(before.exceptAll(names)).head(1):
            version, since = (version or 0) + 1, number
            # The row without a name stands for a version without zones.
            rows = names.union(spark.createDataFrame([(None,)], "name string"))
            rows.select(F.lit(version).alias("version"), F.lit(number).cast("long").alias("batch"), "name").coalesce(1).write.mode("append").parquet(versions)
        # Only the batch that found a change looks back, also when it comes again.
        added = names.join(past.where(F.col("version") == version - 1).select("name"), "name", "left_anti").where(F.lit(since == number))
        flows = batch.join(names, F.col("zone") == F.col("name"), "left_semi")
        earlier = history().select(batch.columns).join(added, F.col("zone") == F.col("name"), "left_semi")
        rows = with_date_partition(flows.union(earlier)).distinct().persist()
        try:
            try:
                shown = spark.read.schema(rows.schema).parquet(f"{path}/flows")
                new = not_stored(rows, shown, "flow_id").select(rows.columns)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                new = rows
            new.withColumn("registry_version", F.lit(version)).write.mode("append").partitionBy("dt").parquet(f"{path}/flows")
        finally:
            rows.unpersist()
            names.unpersist()

    return deliver_batches(verdicts, show, checkpoint, trigger)
