"""Token counts of documents without encoding any document.

Texts are cut into pre-tokens that no token crosses.  The library counts the pieces of each
distinct pre-token once; a document's count is the sum over its pre-tokens of frequency times
pieces.

The most frequent pre-tokens, found in a sample, make up most of every document.  Their counts, a
table of fixed size, are sent to all workers and applied while a document is cut up.  Only its
other pre-tokens travel, each to the place where all its occurrences meet and it is counted once,
so no frequent key takes part in the shuffle.  Long pre-tokens are counted where they stand:
sending one costs more than counting it.  The sample decides what travels, never a result.

A null text counts as empty and has no tokens.  Repeated rows are counted each for itself; null
ids and further columns don't matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pieces import chunks, default_model, encoder, ship
from tillroll.sources.tables import table_path

SAMPLE = 20_000  # documents in which frequent pre-tokens are looked for
FREQUENT = 100_000  # pre-tokens sent to all workers
LONG = 64  # characters of a pre-token above which it stays where it is


def piece_counts(name: str, pretokens: list[str]) -> list[int]:
    """The number of pieces of each pre-token, by the library."""
    # The library puts a space before what it encodes; it yields nothing for "".
    found = encoder(name).library.encode([c[1:] for c in pretokens], num_threads=1)
    return [len(ids) or 1 for ids in found]


def frequent_pretokens(texts: DataFrame, name: str) -> dict[str, int]:
    """The most frequent pre-tokens of a sample of ``texts`` with their numbers of pieces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(c for text in batch["text"] for c in chunks(text) if len(c) <= LONG)
            if seen:  # Spark can't take a frame without rows that has a string column
                yield pd.DataFrame({"pretoken": list(seen), "n": list(seen.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = batch["pretoken"].tolist()
                yield pd.DataFrame({"pretoken": own, "pieces": piece_counts(name, own)})

    found = (texts.select("text").sample(min(1.0, SAMPLE / max(texts.count(), 1)), seed=7)
             .mapInPandas(cut, "pretoken string, n long")
             .groupBy("pretoken").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "pretoken").limit(FREQUENT)
             .mapInPandas(count, "pretoken string, pieces long").toPandas())
    return dict(zip(found["pretoken"], found["pieces"].tolist()))


def count_tokens(docs: DataFrame, model: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Id, bytes and tokens (without begin and end ids) of each text."""
    spark = docs.sparkSession
    name = ship(spark, model)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    known = spark.sparkContext.broadcast(frequent_pretokens(texts, name))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each document, with what is counted at once, and one for each rare pre-token."""
        common = known.value
        for batch in batches:
            rows, words, times, sums = [], [], [], []
            for row, text in zip(batch["row"].tolist(), batch["text"]):
                own = Counter(chunks(text))
                rare = [c for c in own if c not in common]
                long = [c for c in rare if len(c) > LONG]
                if long:
                    rare = [c for c in rare if len(c) <= LONG]
                sums.append(sum(n * common[c] for c, n in own.items() if c in common)
                            + sum(own[c] * n for c, n in zip(long, piece_counts(name, long))))
                rows += [row] * len(rare)
                words += rare
                times += [own[c] for c in rare]
            yield batch[["row", "id", "n_bytes"]].assign(pretoken=None, n=sums)
            if rows:
                yield pd.DataFrame({"row": rows, "id": None, "n_bytes": None, "pretoken": words,
                                    "n": times})

    @F.pandas_udf("long")
    def pieces(pretokens: pd.Series) -> pd.Series:
        place, distinct = pd.factorize(pretokens)  # -1 for the documents' own rows
        return pd.Series(np.array(piece_counts(name, list(distinct)) + [1], int)[place])

    kind = docs.schema[id_column].dataType.simpleString()
    # A row number keeps repeated rows apart.
    cut_up = (texts.select(F.monotonically_increasing_id().alias("row"), "id",
                           F.octet_length("text").cast("long").alias("n_bytes"), "text")
              .mapInPandas(cut, f"row long, id {kind}, n_bytes long, pretoken string, n long"))
    # Sorted, the occurrences of a pre-token are counted together.
    met = (cut_up.repartition(F.coalesce("pretoken", F.col("row").cast("string")))
           .sortWithinPartitions("pretoken"))
    return (met.groupBy("row").agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"),
                                   F.sum(F.col("n") * pieces("pretoken")).alias("n_tokens"))
            .drop("row"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return (count_tokens(docs, default_model())
            .withColumn("over_limit", F.col("n_tokens") > limit))
