"""Tables that a job writes once to the cluster's shared folder and reads again.

Cutting the lineage this way means that a lost executor costs a re-read of files,
not a recomputation, and that every later step sees exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowsentry.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder, in a folder of its own, and read back."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

