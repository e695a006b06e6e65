"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import durable


def components(links: DataFrame) -> DataFrame:
    """The least member (``root``) of the component of each linked ``id``.

    ``links`` has columns a and b.  Each pass hangs every node's neighbours onto the least of
    them, first the larger neighbours, then the smaller, until only stars are left.  Links are
    shuffled once for either half of a pass, since many passes leave many files behind.
    """
    near = Window.partitionBy("a")
    links = links.where("a <> b").select("a", "b")
    while True:
        both = (links.selectExpr("inline(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))")
                .repartition("a").distinct())
        larger = (both.withColumn("m", F.least("a", F.min("b").over(near))).where("b > a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b"), (F.col("m") < F.col("a")).alias("moved"))
                  .repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved")))
        # The least neighbour stands for the node itself, which hangs on it already.
        links = durable(larger.withColumn("m", F.min("b").over(near)).select(
            F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"),
            F.col("m").alias("b"), (F.col("moved") | (F.col("b") > F.col("m"))).alias("moved")))
        if links.where("moved").first() is None:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
