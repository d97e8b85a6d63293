"""From raw documents to packed training sequences, one stored table after another.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it
kept, and returns documents with the same columns; the last one returns token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.decontamination import benchmark_leaks
from flowsentry.llm.jobs import judge_documents
from flowsentry.llm.lines import without_repeated_lines
from flowsentry.llm.near_duplicates import near_duplicates
from flowsentry.llm.packing import pack_documents
from flowsentry.llm.scratch import stored
from flowsentry.session import small_side, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``; documents with a null doc_id stay."""
    return docs.join(small_side(rejected.select("doc_id").distinct()), "doc_id", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely bad than good."""
    judged = judge_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return judged.where("quality >= 0.5").select(docs.columns)


def without_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that repeat an earlier line; documents of such lines only are dropped."""
    return without_repeated_lines(docs, "doc_id", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs, "doc_id", "text").where("not kept"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = benchmark_leaks(docs, "doc_id", "text", spark.read.parquet(table_path(sf_dir, "benchmark")), "item_id", "text")
    return _without(docs, leaks.select(F.col("doc").alias("doc_id")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 1024 tokens."""
    return pack_documents(docs, "doc_id", "text")


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_copied_lines),
    ("near-dedup", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
