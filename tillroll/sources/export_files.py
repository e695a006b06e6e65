"""Read export CSV files from storage as raw lines.

Each file becomes rows of ``(file_name, line_no, received_at, raw_line)``,
the same shape as the ``invoice_feed`` table, so the feed parser and every
load step apply unchanged.  ``received_at`` is the file's modification time,
as UTC wall-clock time.

Large files are read in several pieces by several tasks.  A first pass counts
the lines of every piece; running sums over these counts, one row per piece,
give the number at which each piece begins.  No line is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Raw lines of every export file under ``path`` matching ``glob``."""
    text = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .option("lineSep", "\n").text(path))
    # Ids ascend within a piece without gaps, and are the same in every scan of these files.
    lines = text.select("value", F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("start"),
                        F.col("_metadata.file_modification_time").alias("modified"),
                        F.monotonically_increasing_id().alias("id"))
    pieces = lines.groupBy("path", "start").agg(F.min("id").alias("first_id"),
                                                F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = pieces.select("path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                             - F.col("first_id") + 1).alias("shift"))
    # The text source keeps the bytes of a line as they are.
    raw = F.col("value").cast("binary")
    ends = F.hex(F.substring(raw, -1, 1)) == "0D"
    return lines.join(begins, ["path", "start"]).select(
        F.url_decode(F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B")))
        .alias("file_name"),
        (F.col("id") + F.col("shift")).cast("int").alias("line_no"),
        F.timestamp_add("MICROSECOND", F.unix_micros("modified"),
                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("received_at"),
        F.when(ends, F.substring(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw).alias("raw_line"))
