"""Repeatable train/test assignment by hashing the seed and the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_column(key: str | Column, test_size: float, seed: int) -> Column:
    """'test' when the first 32 bits of ``md5('<seed>:<key>')`` fall below ``test_size * 2**32``.

    The rule depends only on the key and the seed, never on row order or
    partitioning, so a customer keeps its side across runs and cluster sizes.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(bucket < F.lit(int(test_size * 2 ** 32)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str, test_size: float, seed: int,
                     output: str = "split") -> DataFrame:
    """Add a ``split`` column of 'train' / 'test'."""
    return df.withColumn(output, split_column(key, test_size, seed))

