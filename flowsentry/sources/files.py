"""Batch sources and sinks: headed CSV files, capture replays, and the message sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsentry.schemas import CAPTURE_SCHEMA, LABELLED_SCHEMA
from flowsentry.vocab import FLOW_FIELDS, WIRE_KEYS


def read_labelled_csv(spark: SparkSession, path: str, schema: StructType = LABELLED_SCHEMA, null_value: str | None = None) -> DataFrame:
    """Reads a folder of headed CSV files with a declared schema, never inferred.

    Cells may stand in double quotes, with inner quotes doubled, and may then hold commas
    and line breaks. A file with such cells is read by one task, so large exports should
    be folders of many files.

    Columns bind by position, whatever the header says. Empty cells, short
    rows and cells that are not numbers of the declared type read as null;
    a bad cell never fails the job or drops its row. With ``null_value``,
    only that marker reads as null and an empty quoted cell stays an empty
    string.
    """
    reader = spark.read.option("nullValue", null_value) if null_value is not None else spark.read
    return (
        reader.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_capture_csv(spark: SparkSession, path: str, schema: StructType = CAPTURE_SCHEMA, null_value: str | None = None) -> DataFrame:
    """Reads a replay capture (headed CSV) with every field as text."""
    return read_labelled_csv(spark, path, schema, null_value)


def is_header_line(df: DataFrame) -> F.Column:
    """True for a repeated header line: all ten fields equal to the wire names."""
    cond = None
    for field, key in zip(FLOW_FIELDS, WIRE_KEYS):
        c = F.coalesce(F.col(field) == F.lit(key), F.lit(False))
        cond = c if cond is None else cond & c
    return cond


def capture_to_messages(capture: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One compact JSON message per capture line, with the ten wire keys in wire order.

    Each value is the field's text as a JSON string, unchanged, or JSON null.
    Repeated header lines are dropped. ``keep`` columns are carried beside ``value``.
    """
    payload = F.to_json(
        F.struct(*[F.col(field).alias(key) for field, key in zip(FLOW_FIELDS, WIRE_KEYS)]),
        {"ignoreNullFields": "false"},
    )
    rows = capture.where(~is_header_line(capture))
    return rows.select(*(keep or []), payload.alias("value"))


def publish_messages(messages: DataFrame, sink: str = "kafka", options: dict | None = None, path: str | None = None) -> None:
    """Sends string messages to a topic, unkeyed (for a broker); or appends them to a
    file sink at ``path`` with the carried columns."""
    if sink == "kafka":
        messages.select("value").write.format("kafka").options(**(options or {})).save()
        return
    writer = messages.write.format(sink).mode("append").options(**(options or {}))
    writer.save(path)
