"""From raw documents to a training corpus: screen, deduplicate, pseudonymise, mix and encode.

Each stage takes the documents that the one before it kept and has a table of its own, from which
an interrupted run can go on.
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_duplicates, pieces, pseudonyms, toxicity
from tillroll.session import run_dir
from tillroll.sources.sinks import output_base, write_table
from tillroll.sources.tables import table_path

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return (toxicity.score(rows, toxicity.learn(docs, labels)).where(F.col("score") < TOXIC)
            .select("doc.*"))


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row (``doc``) with its row_number, from its place in its file: the same at each reading.

    Numbers rise in the order in which the files were written.
    """
    rows = docs.select(F.struct("*").alias("doc"), "_metadata.file_path", "_metadata.row_index")
    files = rows.select("file_path").distinct().select("file_path", F.row_number().over(
        Window.orderBy(F.length("file_path"), "file_path")).alias("file"))
    number = F.shiftleft(F.col("file").cast("long"), 40) + F.col("row_index")
    # One short row per file, of which Spark's driver lists all anyway; so texts stay where they are.
    return rows.join(F.broadcast(files), "file_path").select("doc", number.alias("row_number"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id if any has one, of each class of near duplicates."""
    rows = number_rows(docs)
    classes = near_duplicates.near_duplicates(rows.select("row_number", "doc.text"), "row_number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number"))
    kept = (classes.join(rows.select("row_number", "doc.doc_id"), "row_number")
            .groupBy("class_id").agg(first.alias("first")).select("first.row_number"))
    return rows.join(kept, "row_number", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and their new length."""
    return (pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
            .withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: small sources come more often than their share."""
    mixed = mixing.mix(docs)
    return (mixed.repartitionByRange(F.col("position")).sortWithinPartitions("position")
            .select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, as little-endian 32-bit integers, and the text they stand for.

    Its position, which is different for each document, keeps the order of the mix.
    """
    rows = number_rows(docs).select("doc.doc_id", "doc.text", F.col("row_number").alias("position"))
    return pieces.encode_documents(rows, pieces.default_model(), keep=["position"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def is_there(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents; each is written and read again.

    A run that is given the ``folder`` of an interrupted one over the same documents goes on after
    the last stage that was finished there.  What an unfinished stage left is not used.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = folder or run_dir(output_base(spark), "corpus")
    for name, stage in STAGES:
        attempts = (f"{folder}/{name}-{n}" for n in count(1))
        path = next(p for p in attempts if is_there(spark, f"{p}/_SUCCESS") or not is_there(spark, p))
        if not is_there(spark, path):
            write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
