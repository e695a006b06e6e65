"""Document fingerprints from the words that follow common words.

A common word and the two content words after it form a signature.  Running text is full of
them, while menus, tables and boilerplate have few, so the set of a document's signatures marks
what it says.  One in sixteen other words, chosen by hash, and the first word of a text are taken
as common too, so that texts in any language and without sentences have signatures.

Two fingerprints are as alike as their sets overlap (Jaccard).  Equal texts have equal
fingerprints, as have texts that differ in case or punctuation alone.

A null text counts as empty; its fingerprint is empty and equals only other empty ones.  A text
without any words has one signature, of its characters.  Rows that repeat an id are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.tables import table_path

WORD = re.compile(r"\w+")
BIN = 5000  # documents put in order together, as far as MAX_BINS allows
MAX_BINS = 2000
# Frequent function words of English, German, French and Spanish.
COMMON = frozenset("""
the of and to in is that for was on with he be by at this from are it as
der die das und den von zu mit sich des auf ist im dem nicht ein eine als auch
de la le et les un du une que est pour qui dans par plus pas au sur
el en y los del se las por con no su al lo como para
""".split())


@lru_cache(maxsize=200_000)
def is_anchor(word: str) -> bool:
    return word in COMMON or crc32(word.encode()) % 16 == 0


@lru_cache(maxsize=4)  # a document is met as the next one, then as itself
def fingerprint(text: str | None) -> str:
    """The sorted 32-bit signatures of a text, base64."""
    found, first, second = set(), "", ""
    words = WORD.findall((text or "").lower())
    for word in reversed(words):
        if is_anchor(word):
            found.add(crc32(f"{word} {first} {second}".encode()))
        if word not in COMMON:
            first, second = word, first
    if words:
        found.add(crc32(f"^{words[0]} {first}".encode()))
    elif text:
        found.add(crc32(text.encode()))
    return base64.b64encode(np.array(sorted(found), "<u4").tobytes()).decode()


def signatures(own: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(own), "<u4")


def likeness(a: str, b: str) -> float:
    """The overlap of two fingerprints: 1 for equal ones."""
    if a == b:
        return 1.0
    x, y = signatures(a), signatures(b)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def add_fingerprints(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as column ``name``."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return docs.withColumn(name, of(F.col(f"`{text_column}`")))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add the ``columns`` (as next_...) of the row with the next smaller ``id``.

    The row with the smallest id gets those of the largest.  The rows are put in order in
    ranges of ids; the last row of a range is lent to the range after it.
    """
    keyed = rows.withColumn("at", F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63))))
    bins = min(MAX_BINS, keyed.count() // BIN + 1)
    cuts = keyed.approxQuantile(
        "at", [i / (bins + 1) for i in range(1, bins + 1)], 0.2 / (bins + 1)) or [0.0]
    binned = (Bucketizer(splits=[-np.inf, *sorted(set(cuts)), np.inf], inputCol="at", outputCol="bin")
              .transform(keyed))
    ends = binned.groupBy("bin").agg(F.max("at").alias("end")).orderBy("bin").collect()
    follow = [(r["bin"], r["end"], ends[(i + 1) % len(ends)]["bin"]) for i, r in enumerate(ends)]
    # At most MAX_BINS + 1 rows.
    last = F.broadcast(rows.sparkSession.createDataFrame(
        follow, "bin double, end long, after double"))
    places = F.when(F.col("at") == F.col("end"), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    placed = (binned.join(last, "bin").withColumn("lent", F.explode(places))
              .withColumn("bin", F.when(F.col("lent"), F.col("after")).otherwise(F.col("bin"))))
    order = Window.partitionBy("bin").orderBy("lent", F.desc("at"), *columns)
    return (placed.select(*rows.columns, "lent", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("NOT lent").drop("lent"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its second half replaced by the beginning of the next document, in
    descending order of ids.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, after in zip(batch["text"], batch["next_text"]):
                half = len(text) // 2
                edited = text[:len(text) - half] + after[:half]
                own, other, changed = fingerprint(text), fingerprint(after), fingerprint(edited)
                out.append((len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                            likeness(own, changed), likeness(own, other)))
            if out:
                yield pd.DataFrame(out, columns=names).assign(id=batch["id"].to_numpy())

    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    # Texts alone are moved; fingerprints are made where neighbours have met.
    return (with_next(texts, ["text"])
            .mapInPandas(compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_column))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of half the text."""
    return compare_with_edits(spark.read.parquet(table_path(tables_dir, "documents")))
