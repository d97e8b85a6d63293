"""Connection-state flags: one 0/1 column per state character.

The character literals sit in the plan itself, so every executor computes
the same flags; training and scoring share this one function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.vocab import (
    FLAG_COLUMNS,
    LEGACY_FLAG_COLUMNS,
    LEGACY_STATE_ALPHABET,
    STATE_ALPHABET,
)

LAYOUTS = {
    "full": (STATE_ALPHABET, FLAG_COLUMNS),
    "legacy": (LEGACY_STATE_ALPHABET, LEGACY_FLAG_COLUMNS),
}


def has_char(state: Column, char: str) -> Column:
    """1 when ``char`` occurs anywhere in ``state`` (case-sensitive), else 0; null state gives 0."""
    return F.when(state.contains(F.lit(char)), F.lit(1)).otherwise(F.lit(0))


def state_multi_hot(df: DataFrame, state_col: str = "state", alphabet: Sequence[str] = STATE_ALPHABET, name: str = "state_flags") -> DataFrame:
    """Adds an array of 0/1 flags, slot i set when character i occurs in the state.

    Order and repeats do not matter; characters outside the alphabet are ignored.
    """
    return df.withColumn(name, F.array(*[has_char(F.col(state_col), c) for c in alphabet]))


def state_flag_columns(df: DataFrame, state_col: str = "state", layout: str = "full") -> DataFrame:
    """Adds one integer flag column per state character.

    ``full`` gives fifteen flags named like flag_uc_s and flag_lc_s.
    ``legacy`` gives the thirteen flags of the older saved models, in their order.
    """
    alphabet, names = LAYOUTS[layout]
    return df.withColumns({n: has_char(F.col(state_col), c) for c, n in zip(alphabet, names)})


def flag_columns(layout: str = "full") -> list[str]:
    return list(LAYOUTS[layout][1])
