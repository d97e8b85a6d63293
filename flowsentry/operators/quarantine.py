"""Validation of raw messages: unusable records go to a quarantine table with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.parsing import message_problem


def with_problem(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``reason``: null for a usable message, else why it carries no flow."""
    return messages.withColumn("reason", message_problem(F.col(value_col)))


def bad_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that carry no usable flow, with the reason."""
    return with_problem(messages, value_col).where(F.col("reason").isNotNull())


def good_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages with at least one known wire key; these continue to scoring."""
    return with_problem(messages, value_col).where(F.col("reason").isNull()).drop("reason")
