"""Vector helpers for scored frames."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest_probability(probability: Column) -> Column:
    """The largest element of a probability vector: the verdict's confidence."""
    return F.array_max(vector_to_array(probability))


def with_confidence(df: DataFrame, col: str = "probability") -> DataFrame:
    """Replaces the per-class probability vector with its largest element."""
    return df.withColumn(col, largest_probability(F.col(col)))


def class_probability(probability: Column, index: int) -> Column:
    """One element of a probability vector, e.g. P(attack) of a binary model."""
    return F.get(vector_to_array(probability), index)
