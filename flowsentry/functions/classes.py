"""Class ids to names, and the attack-or-normal flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.vocab import CLASS_NAMES


def attack_name(prediction: Column) -> Column:
    """The class name of an id 0-9; null for any other id or null."""
    return F.get(F.array(*[F.lit(n) for n in CLASS_NAMES]), prediction.cast("int"))


def anomaly_flag(prediction: Column) -> Column:
    """0 for the normal class, 1 for any other class."""
    return (prediction != 0).cast("int")


def with_attack_name(df: DataFrame, col: str = "prediction", name: str = "attack_name") -> DataFrame:
    return df.withColumn(name, attack_name(F.col(col)))


def with_anomaly_flag(df: DataFrame, col: str = "prediction", name: str = "is_anomaly") -> DataFrame:
    return df.withColumn(name, anomaly_flag(F.col(col)))
