"""Where jobs keep their outputs, and size checks for broadcast sides.

Jobs write stores, checkpoints and models under the cluster's shared folder,
named by ``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so no
job ever needs to delete anything to start clean.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it provably holds at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be present. In local mode only, when it is
    unset, a folder is made and registered as the session's checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="flowsentry-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/flowsentry/{job}/{uuid.uuid4().hex}"


def model_root(spark: SparkSession) -> str:
    """Root of the model registry: models live at ``root/task/name``."""
    return f"{shared_dir(spark)}/flowsentry/models"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of a data folder, with its declared schema when it has one
    (columns bind by name; nothing is inferred from the files)."""
    from flowsentry.schemas import TABLE_SCHEMAS

    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the join falls back to a shuffle join (with adaptive skew
    handling) instead of exhausting executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's cores when it has fewer partitions.

    A small table stored as one file (one row group) is read by a single task,
    which then does all of a row-by-row job alone. A large table already has
    many partitions and is returned unchanged, so no shuffle is added where the
    scan itself is parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
