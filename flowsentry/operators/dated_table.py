"""Tables partitioned by UTC date (``dt``) whose dates are replaced one by one.

The session catalog says where the files of each date are. A new state of a date is
written to a folder of its own, and then the catalog is pointed there. So only dates that
change are written again, a reader sees a date before or after the change but never half
of it, and a run that fails leaves the table as it was. No file is deleted: storage rules
can expire the folders that the catalog no longer names.

A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.operators.storage import merge_by_key, with_date_partition

# A date's files are packed when they are more than this and smaller than TARGET_BYTES on average.
FEW_FILES = 8
TARGET_BYTES = 128 * 2**20


def create_dated_table(spark: SparkSession, table: str, schema: StructType, path: str) -> None:
    """Registers an empty table of these columns and ``dt``, with its files under ``path``."""
    rows = spark.createDataFrame([], schema).withColumn("dt", F.lit(None).cast("date"))
    rows.write.partitionBy("dt").option("path", path).saveAsTable(table)


def read_dated_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now, also when another session changed it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def insert_rows(table: str, rows: DataFrame) -> None:
    """Adds rows, which have ``dt``, to the dates where they belong, in few files for each date."""
    rows = rows.select(read_dated_table(rows.sparkSession, table).columns)
    rows.hint("rebalance", F.col("dt")).write.insertInto(table)


def replace_dates(table: str, rows: DataFrame, dates: Iterable[dt.date]) -> None:
    """Makes ``rows``, which have ``dt``, all that the table holds of ``dates``.

    Dates without rows are dropped from the table. Each date ends in files of the
    session's advisory partition size. Only the names of dates reach the driver.
    """
    spark = rows.sparkSession
    about = spark.sql(f"describe formatted {table}").where("col_name = 'Location'").first()
    folder = f"{about['data_type']}/_dates/{uuid.uuid4().hex}"
    rows = rows.select(read_dated_table(spark, table).columns)
    rows.hint("rebalance", F.col("dt")).write.partitionBy("dt").parquet(folder)
    written = {r[0] for r in spark.read.schema(rows.schema).parquet(folder).select("dt").distinct().collect()}
    for date in sorted(set(dates)):
        part = f"partition (dt = '{date}')"
        if date in written:
            spark.sql(f"alter table {table} add if not exists {part}")
            spark.sql(f"alter table {table} {part} set location '{folder}/dt={date}'")
        else:
            spark.sql(f"alter table {table} drop if exists {part}")
    spark.catalog.refreshTable(table)


def dates_of(rows: DataFrame) -> list[dt.date]:
    return [r[0] for r in rows.select("dt").distinct().collect()]


def upsert_dates(table: str, batch: DataFrame, key: str = "flow_id") -> None:
    """Merges a batch into the table: one row for each key, that of the batch where both have it.

    Rows with equal keys have the same ``ts``, so only the dates of the batch are read and
    written again. Merging the same batch once more changes nothing.
    """
    batch = with_date_partition(batch).persist()
    try:
        dates = dates_of(batch)
        stored = read_dated_table(batch.sparkSession, table).where(F.col("dt").isin(dates))
        replace_dates(table, merge_by_key(stored, batch.select(stored.columns), key), dates)
    finally:
        batch.unpersist()


def pack_dates(spark: SparkSession, table: str, few: int = FEW_FILES, target: int = TARGET_BYTES) -> list[dt.date]:
    """Writes dates that lie in many small files again as few large ones; says which dates."""
    rows = read_dated_table(spark, table)
    files = rows.select("dt", "_metadata.file_path", "_metadata.file_size").distinct().groupBy("dt")
    sizes = files.agg(F.count(F.lit(1)).alias("files"), F.avg("file_size").alias("size"))
    dates = dates_of(sizes.where((F.col("files") > few) & (F.col("size") < target / 2)))
    if dates:
        replace_dates(table, rows.where(F.col("dt").isin(dates)), dates)
    return dates
