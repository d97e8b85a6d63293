"""The corpus jobs: each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.llm.decontamination import benchmark_leaks
from flowsentry.llm.embeddings import similar_embeddings
from flowsentry.llm.language import fit_language_model, identify_language
from flowsentry.llm.linear_text import few_labels
from flowsentry.llm.lines import repeated_lines
from flowsentry.llm.near_duplicates import near_duplicates
from flowsentry.llm.packing import pack_documents
from flowsentry.llm.personal_data import KINDS, personal_data
from flowsentry.llm.quality import fit_quality_model, score_quality
from flowsentry.llm.sharding import shuffled_shards
from flowsentry.llm.token_counts import count_tokens
from flowsentry.llm.toxicity import fit_toxicity_model, toxicity
from flowsentry.session import run_dir, table_path

SHARDS = 8
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in random order over eight shards whose row counts differ by one at most.

    ``slot`` is a document's place in its shard. ``size`` is its text's bytes plus one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return shuffled_shards(_table(spark, data_dir, "documents"), SHARDS, ["doc_id"], size).select(
        "doc_id",
        size.alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    return pack_documents(_table(spark, data_dir, "documents"), "doc_id", "text").select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens.

    Without a ``cache`` folder the run starts from an empty cache of its own.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, "text", cache or run_dir(spark, "token_counts"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _share(column: str, parts: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the three quarters of documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    held_out = _share("doc_id", 4) == 2
    model = fit_language_model(documents.where(~held_out), "doc_id", "text", "lang")
    found = identify_language(documents.select("doc_id", "text"), model, "text")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their quality: hosts are the sources, and paths the language sections of a source."""
    labelled = documents.select("doc_id", "text").join(few_labels(labels.select("doc_id", "quality"), "doc_id"), "doc_id")
    model = fit_quality_model(labelled, "doc_id", "text", "quality")
    return score_quality(documents, model, "text", F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, from its text and from what its source and section are like."""
    judged = judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "quality", "text_quality", "site_quality", (F.col("quality") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the labels of the four fifths that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _share("doc_id", 5) == 0
    labels = few_labels(_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out), "doc_id")
    model = fit_toxicity_model(documents.join(labels, "doc_id"), "doc_id", "text", "toxic", documents)
    scored = documents.withColumn("score", toxicity(documents, model, "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kind = "element_at(array(" + ", ".join(f"'{k}'" for k in KINDS) + "), x.kind + 1)"
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', {kind}, x.start, x.end)), ',')")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    The counts and the digest are of what fixed patterns find; ``spans`` also has what the model adds.
    """
    found = personal_data(_table(spark, data_dir, "documents"), "doc_id", "text")
    counts = [F.expr(f"cast(size(filter(patterns, x -> x.kind = {i})) as long)").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("patterns"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles; one of each group is kept."""
    found = near_duplicates(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels that links of cosine 0.93 or more connect; one of each group is kept."""
    found = similar_embeddings(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), "kept")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that repeat a line of an earlier document or of the same one, up to a few edits."""
    found = repeated_lines(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("doc").alias("doc_id"), "line_no", F.col("first_doc").alias("first_doc_id"), "first_line_no")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    found = benchmark_leaks(_table(spark, data_dir, "documents"), "doc_id", "text", _table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "covered", "consistent")
