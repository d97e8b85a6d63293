"""Feature preparation shared by training and scoring.

Training and scoring call the same functions, so a flow gets the same
protocol category, rates and state flags either way; saved pipelines hold
only stock MLlib stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    MinMaxScaler,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.functions.parsing import cast_measures, fill_missing, finite_or_null, parse_extended, parse_flows, to_rate
from flowsentry.functions.state import flag_columns, state_flag_columns
from flowsentry.operators.verdicts import one_per_flow
from flowsentry.vocab import EXTENDED_MEASURES

RATE_COLUMNS = ["src_rate", "dst_rate"]
EXTENDED_MEASURE_COLUMNS = list(EXTENDED_MEASURES.values())


def numeric_features(layout: str = "full") -> list[str]:
    """The numeric feature columns, in vector order: two rates, then the state flags."""
    return RATE_COLUMNS + flag_columns(layout)


def prepare_flows(df: DataFrame, layout: str = "full") -> DataFrame:
    """Adds the state flags, then fills gaps: missing or non-finite rates become 0.0
    and a missing protocol becomes one space. Flags are computed before the fill,
    so a missing state gives all zeros."""
    flagged = state_flag_columns(df, "state", layout)
    return fill_missing(flagged, text_cols=["proto"], numeric_cols=RATE_COLUMNS)


def prepare_training_flows(labelled: DataFrame, layout: str = "full") -> DataFrame:
    """Training rows: flow_id, proto, filled rates, state flags and label; unlabelled rows dropped."""
    rows = labelled.where(F.col("label").isNotNull())
    prepared = prepare_flows(rows, layout)
    return prepared.select("flow_id", "proto", *numeric_features(layout), F.col("label").cast("int").alias("label"))


def prepare_message_features(messages: DataFrame, layout: str = "full", key: str = "msg_id") -> DataFrame:
    """Model-ready rows from raw messages: id, zone and time, proto, filled rates and flags.

    Invalid messages yield proto ' ', zero rates and zero flags. Replayed
    records (same id) are identical and kept once; the projection is narrowed
    before the de-duplicating shuffle.
    """
    parsed = cast_measures(parse_flows(messages, keep=[key, "zone", "ts"]))
    prepared = prepare_flows(parsed, layout).select(key, "zone", "ts", "proto", *numeric_features(layout))
    return one_per_flow(prepared, key)


def scoring_frame(messages: DataFrame, layout: str = "full", key: str = "msg_id") -> DataFrame:
    """Parsed, cast, flagged and filled messages with every wire field: the input of the scorer.

    Text fields are filled with one space and rates with 0.0, as they are stored.
    Not de-duplicated, so the same function serves streams.
    """
    parsed = cast_measures(parse_flows(messages, keep=[key, "zone", "ts"]))
    flagged = state_flag_columns(parsed, "state", layout)
    return fill_missing(flagged)


def split_column(flow_id: str = "flow_id", holdout_mod: int = 5) -> F.Column:
    """'holdout' when the id is a multiple of ``holdout_mod``, else 'train': stable on every run."""
    return F.when(F.col(flow_id) % holdout_mod == 0, F.lit("holdout")).otherwise(F.lit("train"))


def fold_column(flow_id: str = "flow_id", holdout_mod: int = 5, folds: int = 5) -> F.Column:
    """The cross-validation fold of a training row: (id div holdout_mod) mod folds; null for hold-out."""
    return F.when(F.col(flow_id) % holdout_mod != 0, F.expr(f"cast(`{flow_id}` div {holdout_mod} % {folds} as int)"))


def split_holdout_keyed(df: DataFrame, key: str = "flow_id", holdout_mod: int = 5, folds: int = 5) -> DataFrame:
    """Adds ``split`` and ``fold`` from a stable key, so every run and partitioning agree."""
    return df.withColumns({"split": split_column(key, holdout_mod), "fold": fold_column(key, holdout_mod, folds)})


def split_holdout_random(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 1234) -> DataFrame:
    """Adds ``split``: each row independently 'train' or 'holdout' with the given weights.

    The draw is a seeded hash of the row's id (``rand`` over a fixed input order
    would change with partitioning), so a row's side never depends on the layout.
    """
    share = float(weights[1]) / float(sum(weights))
    draw = (F.abs(F.xxhash64(F.col("flow_id"), F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return df.withColumn("split", F.when(draw < share, F.lit("holdout")).otherwise(F.lit("train")))


def protocol_indexer(unseen: str = "keep", input_col: str = "proto", output_col: str = "proto_index") -> StringIndexer:
    """Numbers protocols by falling frequency, ties by text. ``keep`` gives unseen
    protocols index k (the vocabulary size); ``skip`` drops their rows."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, handleInvalid=unseen, stringOrderType="frequencyDesc")


def protocol_encoder(unseen: str = "keep", input_col: str = "proto_index", output_col: str = "proto_onehot") -> OneHotEncoder:
    """One-hot encodes the protocol index into k slots; an unseen protocol is all zeros.

    Under ``keep`` the indexer's metadata already counts the unseen index k as
    a (k+1)-th category, which the dropped last slot turns into all zeros.
    Under ``skip`` it counts k categories, so the encoder adds the extra one.
    """
    handle = "error" if unseen == "keep" else "keep"
    return OneHotEncoder(inputCols=[input_col], outputCols=[output_col], dropLast=True, handleInvalid=handle)


def feature_stages(
    encoding: str = "onehot",
    unseen: str = "keep",
    scale: str | None = "standard",
    layout: str = "full",
    numeric: Sequence[str] | None = None,
    output_col: str = "features",
) -> list:
    """Stock MLlib stages from prepared rows to a feature vector.

    ``encoding`` is 'onehot' (rates, flags, then k protocol slots) or 'index'
    (rates, flags, then the protocol index as a categorical feature).
    ``scale`` is 'standard' (divide by the sample standard deviation, no
    centring), 'minmax', or None.
    """
    numeric = list(numeric) if numeric is not None else numeric_features(layout)
    stages: list = [protocol_indexer(unseen)]
    if encoding == "onehot":
        stages.append(protocol_encoder(unseen))
        encoded = "proto_onehot"
    elif encoding == "index":
        encoded = "proto_index"
    else:
        raise ValueError(f"unknown encoding {encoding!r}")
    assembled = "raw_features" if scale else output_col
    stages.append(VectorAssembler(inputCols=[*numeric, encoded], outputCol=assembled, handleInvalid="keep"))
    if scale == "standard":
        stages.append(StandardScaler(inputCol=assembled, outputCol=output_col, withStd=True, withMean=False))
    elif scale == "minmax":
        stages.append(MinMaxScaler(inputCol=assembled, outputCol=output_col))
    elif scale is not None:
        raise ValueError(f"unknown scaling {scale!r}")
    return stages


def fit_features(train: DataFrame, **options) -> PipelineModel:
    """Fits the feature stages on the training rows only."""
    return Pipeline(stages=feature_stages(**options)).fit(train)


def impute_mean(df: DataFrame, cols: Sequence[str] = tuple(RATE_COLUMNS), missing: float = 0.0) -> DataFrame:
    """Replaces null, non-finite and marker values with the mean of the remaining values.

    Values are cast to double first, so the mean is never truncated.
    """
    cols = list(cols)
    cleaned = df.withColumns({c: finite_or_null(F.col(c).cast("double")) for c in cols})
    imputer = Imputer(inputCols=cols, outputCols=cols, strategy="mean", missingValue=float(missing))
    return imputer.fit(cleaned).transform(cleaned)


def prepare_extended_features(archived: DataFrame, layout: str = "full") -> DataFrame:
    """Types archived extended records for training: proto, state flags, eleven measures, label.

    A measure is the finite number of its trimmed text, else 0.0; a missing
    protocol becomes one space; the label is kept as archived.
    """
    measures = {name: F.coalesce(to_rate(F.col(src)), F.lit(0.0)) for src, name in EXTENDED_MEASURES.items()}
    flagged = state_flag_columns(archived, "state", layout)
    typed = flagged.withColumns(measures).withColumn("proto", F.coalesce(F.col("proto"), F.lit(" ")))
    return typed.select("msg_id", "proto", *flag_columns(layout), *EXTENDED_MEASURE_COLUMNS, "label")


def parse_extended_records(records: DataFrame) -> DataFrame:
    """Extended records parsed into text fields and a label, one row per record id."""
    return one_per_flow(parse_extended(records), "msg_id")


def with_label(df: DataFrame, source: str = "class", positive: str | None = None, name: str = "label") -> DataFrame:
    """Turns the class column into an integer ``label`` and drops the source column.

    With ``positive``, the label is 1 where the source equals that value and 0
    elsewhere. A value that is not an integer gives a null label, which the
    trainers drop rather than train as normal.
    """
    if positive is None:
        label = F.col(source).try_cast("int")
    else:
        label = F.when(F.col(source) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))
    out = df.withColumn(name, label)
    return out.drop(source) if source != name else out
