"""A copy of a conversation table laid out for reading: any page, and keyword search.

Rows are stored in the order of one displayed column, in blocks of equal numbers of rows,
each with its position. A page then lies in one or two blocks that follow from its number.
Beside them is a list of the different texts that each block displays. It is much shorter
than the table, and tells which blocks a search has to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.functions.ranking import positions
from flowsentry.operators.ordering import page_order
from flowsentry.operators.verdicts import SEARCHED, search_flows, searchable_text
from flowsentry.session import small_side

BLOCK_ROWS = 1_000_000


def write_lookup(table: DataFrame, path: str, sort_by: str, ascending: bool = True, block_rows: int = BLOCK_ROWS) -> None:
    """Stores a conversation table for ``read_page`` and ``search_lookup`` at a new ``path``."""
    spark = table.sparkSession
    placed = positions(table, page_order(sort_by, ascending)).withColumn("block", F.floor((F.col("position") - 1) / block_rows))
    placed.repartition("block").sortWithinPartitions("block", "position").write.partitionBy("block").parquet(f"{path}/rows")
    shown = F.explode(F.array(*(F.lower(searchable_text(c)) for c in SEARCHED))).alias("text")
    texts = spark.read.parquet(f"{path}/rows").select(shown, "block").where("text is not null").distinct()
    texts.write.parquet(f"{path}/texts")
    spark.createDataFrame([(block_rows,)], "block_rows long").coalesce(1).write.parquet(f"{path}/about")


def read_page(spark: SparkSession, path: str, page: int, size: int) -> DataFrame:
    """Page ``page`` (from 0) of ``size`` rows, with ``position``; reads only the blocks that hold it."""
    block_rows = spark.read.parquet(f"{path}/about").first()[0]
    first, last = page * size + 1, (page + 1) * size
    rows = spark.read.parquet(f"{path}/rows").where(F.col("block").between((first - 1) // block_rows, (last - 1) // block_rows))
    return rows.where(F.col("position").between(first, last)).drop("block")


def search_lookup(spark: SparkSession, path: str, text: str) -> DataFrame:
    """The rows that ``search_flows`` finds, read only from blocks that display the term somewhere."""
    rows, term = spark.read.parquet(f"{path}/rows"), text.strip().lower()
    if term:
        blocks = spark.read.parquet(f"{path}/texts").where(F.col("text").contains(F.lit(term))).select("block").distinct()
        rows = search_flows(rows.join(small_side(blocks), "block", "left_semi"), text)
    return rows.drop("block", "position")
