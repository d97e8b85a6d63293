"""Quality of documents by hierarchical empirical Bayes.

A text classifier gives each document's own evidence. The evidence of the other documents
of its host, and of its path on that host, says what to expect there. Each level's mean is
shrunk towards the level above, the more the fewer documents it has. How strongly follows
from how much the level's groups differ beyond what chance alone would explain.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.llm.linear_text import TextClassifier, fit_text_classifier, labelled_sample
from flowsentry.llm.scratch import stored
from flowsentry.session import small_side

# The training sample's bound: whole texts of so many documents of each label.
SAMPLE_PER_LABEL = 1500
# Evidence is kept off 0 and 1, so that no single document settles its group.
LEAST = 0.002
# Documents that the level above counts for at most, where groups don't differ.
STRONGEST = 1e6


def fit_quality_model(df: DataFrame, key: str, text: str, label: str, per_label: int = SAMPLE_PER_LABEL) -> TextClassifier:
    """Learns from a bounded sample of the rows whose text and 0/1 label are given."""
    rows, _ = labelled_sample(df.where(F.col(text).isNotNull()).select(key, text, label), label, key, per_label)
    return fit_text_classifier([r[1] for r in rows], [r[2] for r in rows], lower=False)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, parents: int, noise: float) -> float:
    """How many documents the level above counts for in a group's mean.

    ``groups`` has the number and the sum of evidence of each group (``n``, ``total``) and of
    its parent. What chance adds to the differences between groups, by the variance
    ``noise`` of documents within them, is taken off first.
    """
    gap = F.col("total") / F.col("n") - F.col("parent_total") / F.col("parent_n")
    between, spread, count = groups.agg(F.sum(F.col("n") * gap * gap), F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("parent_n")), F.count(F.lit(1))).first()
    variance = (between - (count - parents) * noise) / spread if spread else 0.0
    return min(noise / variance, STRONGEST) if variance > 0 else STRONGEST


def score_quality(df: DataFrame, model: TextClassifier, text: str, host: Column, path: Column) -> DataFrame:
    """``df`` with ``quality`` (0 to 1) and the parts it is made of: ``text_quality`` and ``site_quality``.

    The document's log-odds move by as much as its path's expected quality differs
    from that of the whole table. Null hosts or paths form a group of their own. A null
    or empty text has quality 0. A model without labels has no evidence of its own. Columns that are already called so are replaced; an
    empty table gives an empty result.
    """
    def own(value: str | None) -> float:
        if not value or model.labels == [0]:
            return 0.0
        return float(model.probabilities(value)[model.labels.index(1)]) if model.labels else 0.5

    @F.pandas_udf("double")
    def evidence(values: pd.Series) -> pd.Series:
        return pd.Series([own(v) for v in values], dtype="float64")

    row = F.struct([c for c in df.columns if c not in ("text_quality", "site_quality", "quality")]).alias("row")
    bounded = F.least(F.greatest(evidence(text), F.lit(LEAST)), F.lit(1 - LEAST)).alias("text_quality")
    judged = df.select(row, F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), bounded)
    sums = [F.count(F.lit(1)).alias("n"), F.sum("text_quality").alias("total"), F.sum(F.col("text_quality") ** 2).alias("squares")]
    paths = stored(judged.groupBy("host", "path").agg(*sums), "quality")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("parent_n"), F.sum("total").alias("parent_total"))
    groups = paths.join(hosts, "host")
    n, total, within, count = paths.agg(F.sum("n"), F.sum("total"), F.sum(F.col("squares") - F.col("total") ** 2 / F.col("n")), F.count(F.lit(1))).first()
    overall, noise = total / n if n else 0.5, max(within or 0.0, 0.0) / max((n or 0) - count, 1)
    path_strength = _strength(groups, hosts.count(), noise)
    top = hosts.select(F.col("parent_n").alias("n"), F.col("parent_total").alias("total"), F.lit(n).alias("parent_n"), F.lit(total).alias("parent_total"))
    host_strength = _strength(top, 1, noise)

    def others(group: str, strength: float, above: Column) -> Column:
        """The mean of a group without the document itself, shrunk towards the level above."""
        return (F.col(f"{group}total") - F.col("text_quality") + strength * above) / (F.col(f"{group}n") - 1 + strength)

    site = others("", path_strength, others("parent_", host_strength, F.lit(overall)))
    site = F.least(F.greatest(site, F.lit(LEAST)), F.lit(1 - LEAST)).alias("site_quality")
    known = judged.join(small_side(groups.drop("squares")), ["host", "path"]).select("row", "text_quality", site)
    odds = _logit(F.col("text_quality")) + _logit(F.col("site_quality")) - _logit(F.lit(overall))
    quality = F.when(F.length(F.col("row")[text]) > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0).alias("quality")
    return known.select("row.*", "text_quality", "site_quality", quality)
