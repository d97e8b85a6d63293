"""Language identification for whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.linear_text import TextClassifier, fit_text_classifier, labelled_sample, prediction

# The training sample's bound: whole texts of so many documents of each language.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"


def fit_language_model(df: DataFrame, key: str, text: str, lang: str, per_language: int = SAMPLE_PER_LANGUAGE) -> TextClassifier:
    """Learns from a bounded sample of the rows whose text and language are given."""
    rows, _ = labelled_sample(df.where(F.col(text).isNotNull()).select(key, text, lang), lang, key, per_language)
    return fit_text_classifier([r[1] for r in rows], [r[2] for r in rows])


def identify_language(df: DataFrame, model: TextClassifier, text: str) -> DataFrame:
    """``df`` with ``lang_pred`` and ``lang_score`` (the calibrated probability of that language).

    A text that is null or has no letter gets "und" with score 0. Columns that are
    already called so are replaced; an empty table gives an empty result.
    """
    with_letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    found = prediction(model, with_letters, "string")
    return (
        df.withColumn("lang_pred", found)
        .withColumn("lang_score", F.coalesce("lang_pred.probability", F.lit(0.0)))
        .withColumn("lang_pred", F.coalesce("lang_pred.label", F.lit(UNDETERMINED)))
    )
