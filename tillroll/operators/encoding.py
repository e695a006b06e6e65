"""Indicator (one-hot) columns for categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot(df: DataFrame, column: str, levels: Sequence[str], names: Sequence[str],
            drop: bool = True) -> DataFrame:
    """Add one 0/1 int column per level; null or unknown values give 0 in all.

    The levels are fixed by the caller, so every indicator column exists even
    when a level never occurs in ``df``.
    """
    c = F.col(column)
    out = df.withColumns({n: F.when(c == F.lit(level), 1).otherwise(0).cast("int")
                          for level, n in zip(levels, names)})
    return out.drop(column) if drop else out
