"""Token counts that are computed once for each different text and tokenizer.

Counts are kept in a table by the digest of the text and of the tokenizer's file. A
run looks its texts up there, encodes each different missing text once, and appends
the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.encoders import piece_counter, tokenizer_path

CACHE_SCHEMA = "text_digest string, tokenizer_digest string, n_tokens long"


def _cached(df: DataFrame, cache: str) -> DataFrame:
    spark = df.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    df: DataFrame,
    text: str,
    cache: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """``df`` with ``n_tokens``, the length of its text in tokens; new counts are appended to ``cache``.

    ``cache`` is a folder that all executors share; it is made when it is missing.
    Null texts count as empty, with 0 tokens. Repeated rows stay repeated; a column
    that is already called n_tokens is replaced; an empty table gives an empty result.
    """
    with open(tokenizer_path(tokenizer, tokenizer_dir), "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(tokenizer_path(tokenizer, tokenizer_dir))
        for batch in batches:
            counts = [count(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([version] * len(counts)), pa.array(counts, pa.int64())], names=["text_digest", "tokenizer_digest", "n_tokens"])

    content = F.coalesce(F.col(text), F.lit(""))
    known = _cached(df, cache).where(F.col("tokenizer_digest") == version)
    missing = (
        df.select(F.sha2(content, 256).alias("text_digest"), content.alias("content"))
        .join(known, "text_digest", "left_anti")
        .groupBy("text_digest")
        .agg(F.first("content").alias("content"))
    )
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs at the same time may both have added a text.
    counts = _cached(df, cache).where(F.col("tokenizer_digest") == version).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    rows = df.select(F.struct([c for c in df.columns if c != "n_tokens"]).alias("row"), F.sha2(content, 256).alias("text_digest"))
    return rows.join(counts, "text_digest").select("row.*", "n_tokens")
