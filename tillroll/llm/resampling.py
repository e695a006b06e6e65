"""Draw documents that resemble a target: importance resampling on hashed word sequences.

Documents and target are described by how often their words and word pairs fall into each of a
fixed number of buckets.  A bucket is worth the logarithm of its share of the target over its
share of all documents, and a document the mean worth of its features.  Adding Gumbel noise,
made from the document's id, and keeping the highest sums draws without replacement, with
chances that grow with the exponential of the worth.

Texts are read twice: to count all buckets, then to weigh each document.  Only the counts, one
for each bucket, pass through the driver.

Null and empty texts have no features, weight 0 and are too short to be drawn.  Repeated rows
are drawn each for itself; a null id counts as an empty one.  Further columns don't matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.words import BLOCK, word_blocks
from tillroll.session import durable
from tillroll.sources.tables import table_path

BUCKETS = 10_000
WIDTH = 2  # words in the longest feature
UNIT = 1000  # steps of a weight in one natural logarithm


def feature_buckets(text: bytes | None, width: int, buckets: int,
                    block: int = BLOCK) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and bucket of every feature, for one block of a text after another.

    A feature is a run of 1 to ``width`` words joined by spaces.  Its checksum continues that of
    the run without the last word.
    """
    before: list[bytes] = []
    for own in word_blocks(text, block):
        words = before + own
        sums = list(map(crc32, words))
        found = sums[len(before):]
        for n in range(2, width + 1):
            sums = list(map(crc32, words[n - 1:], map(crc32, repeat(b" "), sums)))
            found += sums[max(len(before) - n + 1, 0):]  # earlier ones lie in the last block
        before = words[len(words) - width + 1:] if len(words) >= width else words
        yield len(own), np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of a binary column ``text`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text, width, buckets):
                    total.update(found.tolist())
        yield pd.DataFrame({"bucket": list(total), "n": list(total.values())}, dtype="int64")

    out = np.zeros(buckets, np.int64)
    for row in (texts.mapInPandas(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket is worth; one is added to every count."""
    size = len(source)
    share = ((target + 1.0) * float(source.sum() + size)) / ((source + 1.0) * float(target.sum() + size))
    return np.floor(UNIT * np.log(share)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, width: int, text: str) -> DataFrame:
    """Replace a binary column by n_words, n_features and weight."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for i, own in enumerate(texts):
            for words, found in feature_buckets(own, width, len(gains)):
                out[i] += words, len(found), gains[found].sum()
        out[:, 2] //= np.maximum(out[:, 1], 1)
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return (docs.withColumn("_found", of(F.col(text)))
            .select(*[c for c in docs.columns if c != text], "_found.*"))


def draw(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank``, from 1, to the given share of the rows marked ``eligible``, best score first.

    Scores are whole numbers within a few ten thousand of 0, so a table of rows per score stays
    small, and by the noise no score holds more than a two-thousandth of all ids.
    """
    down = Window.orderBy(F.desc("score"))
    above = (scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
             .select("score", F.lit(True).alias("eligible"),
                     (F.sum("n").over(down) - F.col("n")).alias("above"),
                     F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("quota"))
             .where("above < quota"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("id"))
    return (scored.join(F.broadcast(above), ["score", "eligible"], "left")
            .withColumn("place", place)
            .withColumn("rank", F.when(F.col("place") <= F.col("quota"), F.col("place")).cast("long"))
            .drop("place", "above", "quota"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             seed: int = 7, width: int = WIDTH, buckets: int = BUCKETS, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Id, n_features, weight, score and rank of each document; rank is null unless it is drawn.

    ``target`` needs a column of the same name for its texts.  ``percent`` of the documents with
    at least ``min_words`` words are drawn.
    """
    text = F.col(f"`{text_column}`").cast("binary").alias("text")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text)
    gains = bucket_gains(bucket_counts(rows.select("text"), width, buckets),
                         bucket_counts(target.select(text), width, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weigh(rows, gains, width, "text").select(
        "id", "n_features", "weight", (F.col("n_words") >= min_words).alias("eligible"),
        (F.col("weight") + F.floor(-UNIT * F.log(-F.log(chance)))).alias("score"))
    return (draw(durable(scored), percent)
            .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of all documents, preferring those that resemble the benchmark's texts."""
    return resample(spark.read.parquet(table_path(tables_dir, "documents")),
                    spark.read.parquet(table_path(tables_dir, "benchmark")))
