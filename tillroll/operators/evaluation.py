"""Classification metrics from a (label, prediction) table.

Everything is derived from the confusion counts ``groupBy(label, prediction)``,
a table of at most classes-squared rows, so the metrics cost one pass over
the predictions whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, label: str, prediction: str,
             by: list[str] | None = None) -> DataFrame:
    """``customers``, ``correct`` and ``accuracy`` (null when empty), per ``by`` groups."""
    correct = (F.col(label) == F.col(prediction)).cast("int")
    aggs = [F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum(correct), F.lit(0)).cast("bigint").alias("correct")]
    out = predictions.groupBy(*by).agg(*aggs) if by else predictions.agg(*aggs)
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                   F.col("customers").cast("double")))


def confusion(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    return predictions.groupBy(F.col(label).alias("label"),
                               F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy, macro and weighted rows.

    Classes are those occurring as label or prediction.  Any 0/0 gives 0.
    """
    conf = confusion(predictions, label, prediction)
    n = F.col("n")
    contrib = conf.select(F.explode(F.array(
        F.struct(F.col("label").alias("cls"),
                 F.when(F.col("label") == F.col("prediction"), n).otherwise(0).alias("tp"),
                 n.alias("actual"), F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("tp"),
                 F.lit(0).cast("bigint").alias("actual"), n.alias("predicted")),
    )).alias("x")).select("x.*")
    per_class = contrib.groupBy("cls").agg(
        F.sum("tp").alias("tp"), F.sum("actual").alias("actual"),
        F.sum("predicted").alias("predicted"))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("actual"))
    classes = per_class.select(
        F.col("cls").cast("string").alias("label"), p.alias("precision"), r.alias("recall"),
        "tp", F.col("actual").alias("support"))
    classes = classes.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                              F.col("precision") + F.col("recall")))
    totals = classes.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _ratio(F.col("tp"), F.col("n"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
                 _ratio(F.col("wr"), F.col("n")).alias("recall"),
                 _ratio(F.col("wf"), F.col("n")).alias("f1"), F.col("n").alias("support")),
    )).alias("x")).select("x.*")
    cols = ["label", "precision", "recall", "f1", "support"]
    return classes.select(*cols).unionByName(summary.select(*cols)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
