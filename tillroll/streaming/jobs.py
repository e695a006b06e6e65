"""Structured Streaming jobs over export files landing in a folder.

Each job reads a landing folder of Parquet files with an explicit schema
(``readStream``), processes files oldest first (files are arrivals, so
modification time is arrival order), and checkpoints its progress so a
restart resumes where it stopped.

Results are written as append-only logs keyed by micro-batch id.  A batch
that is replayed after a failure reads the same files (Spark's offset log)
and writes the same rows again, so readers that drop exact repeats per
``(batch_id, key)`` see every batch exactly once; nothing is ever deleted.
The ``*_result`` readers turn a log into the current table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import HOME_MARKET, is_market, line_revenue, ts_value, whole_days
from tillroll.plans import feed as feed_plan
from tillroll.sources.csv_feed import rejected_lines, typed_lines
from tillroll.sources.sinks import append_to_table
from tillroll.sources.tables import INVOICE_FEED, INVOICE_LINES

DEFAULT_LATENESS_DAYS = 2
QUARANTINE_SCHEMA = ("file_name string, line_no int, received_at timestamp_ntz, "
                     "raw_text string, reason string")


def _path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)


def arrivals(spark: SparkSession, landing: str, schema, files_per_trigger: int = 100) -> DataFrame:
    """Stream of rows from files landing under ``landing``, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _start(df: DataFrame, name: str | None, checkpoint: str, handler, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a log folder, or an empty frame of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ late-aware daily aggregates

class _LatestSeen:
    """Latest invoice time of all batches before the current one.

    Read once per run from the progress log, restricted to batch ids below
    the first batch this run handles (a replayed batch sees exactly what it
    saw before), then carried forward in memory; each batch appends its own
    latest time to the log before the next batch starts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.value = None
        self.loaded = False

    def before(self, batch_id: int):
        if not self.loaded:
            log = _read_log(self.spark, self.path, "batch_id bigint, max_ts timestamp_ntz")
            self.value = log.filter(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]
            self.loaded = True
        return self.value

    def record(self, batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("invoice_ts")).first()[0]
        if latest is not None:
            append_to_table(self.spark.createDataFrame(
                [(batch_id, latest)], "batch_id bigint, max_ts timestamp_ntz"), self.path)
            self.value = latest if self.value is None else max(self.value, latest)


def _flag_late(batch: DataFrame, latest_before, lateness_days: int) -> DataFrame:
    """Mark rows whose invoice day ended at or before the watermark of their arrival.

    The watermark of an arrival (a ``received_at`` value) is the latest
    ``invoice_ts`` of all earlier arrivals minus the allowed lateness:
    ``latest_before`` covers earlier batches, and a running maximum over the
    batch's arrivals (one row each) covers earlier arrivals of this batch.
    """
    per_arrival = batch.groupBy("received_at").agg(F.max("invoice_ts").alias("_mx"))
    running = F.max("_mx").over(Window.orderBy("received_at")
                                .rowsBetween(Window.unboundedPreceding, -1))
    prev = ts_value(latest_before)
    marks = per_arrival.select("received_at", F.greatest(running, prev).alias("_latest"))
    watermark = F.col("_latest") - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    day_end = F.to_date("invoice_ts").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAYS")
    return (batch.join(marks, "received_at")
            .withColumn("late", F.coalesce(day_end <= watermark, F.lit(False))))


def daily_revenue_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         lateness_days: int = DEFAULT_LATENESS_DAYS,
                         files_per_trigger: int = 100, available_now: bool = True,
                         processing_time: str | None = None,
                         query_name: str | None = None) -> StreamingQuery:
    """Daily revenue and line counts of invoice lines, setting late lines aside.

    Writes ``<output>/daily`` (per batch: date, revenue, lines of on-time
    rows), ``<output>/late`` (per batch: date, late lines) and
    ``<output>/progress`` (per batch: latest invoice time).
    """
    seen = _LatestSeen(spark, _path(output, "progress"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged = _flag_late(batch, seen.before(batch_id), lateness_days)
        day = F.to_date("invoice_ts").alias("invoice_date")
        on_time = flagged.filter(~F.col("late")).groupBy(day).agg(
            F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        late = flagged.filter(F.col("late")).groupBy(day).agg(
            F.count(F.lit(1)).alias("late_lines"))
        bid = F.lit(batch_id).cast("bigint").alias("batch_id")
        append_to_table(on_time.select(bid, "*"), _path(output, "daily"))
        append_to_table(late.select(bid, "*"), _path(output, "late"))
        seen.record(batch, batch_id)
        batch.unpersist()

    stream = arrivals(spark, landing, INVOICE_LINES, files_per_trigger)
    return _start(stream, query_name, checkpoint, handle, available_now, processing_time)


def daily_revenue_result(spark: SparkSession, output: str) -> DataFrame:
    """Current daily revenue: the sum of every batch's on-time contribution."""
    daily = _read_log(spark, _path(output, "daily"),
                      "batch_id bigint, invoice_date date, revenue double, lines bigint")
    return (daily.dropDuplicates(["batch_id", "invoice_date"]).groupBy("invoice_date")
            .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))


def late_lines_result(spark: SparkSession, output: str) -> DataFrame:
    """Lines set aside as late, per invoice date."""
    late = _read_log(spark, _path(output, "late"),
                     "batch_id bigint, invoice_date date, late_lines bigint")
    return (late.dropDuplicates(["batch_id", "invoice_date"]).groupBy("invoice_date")
            .agg(F.sum("late_lines").alias("late_lines")))


def daily_active_customers_stream(spark: SparkSession, landing: str, output: str,
                                  checkpoint: str, market: str = HOME_MARKET,
                                  lateness_days: int = DEFAULT_LATENESS_DAYS,
                                  files_per_trigger: int = 100, available_now: bool = True,
                                  processing_time: str | None = None,
                                  query_name: str | None = None) -> StreamingQuery:
    """Distinct known customers per day in one market, late lines set aside.

    Lateness is judged on every line (all markets move the watermark); each
    batch writes its distinct on-time (date, customer) pairs.
    """
    seen = _LatestSeen(spark, _path(output, "progress"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged = _flag_late(batch, seen.before(batch_id), lateness_days)
        pairs = (flagged.filter(~F.col("late") & is_market(market)
                                & F.col("customer_id").isNotNull())
                 .select(F.to_date("invoice_ts").alias("invoice_date"), "customer_id").distinct())
        append_to_table(pairs.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*"),
                        _path(output, "pairs"))
        seen.record(batch, batch_id)
        batch.unpersist()

    stream = arrivals(spark, landing, INVOICE_LINES, files_per_trigger)
    return _start(stream, query_name, checkpoint, handle, available_now, processing_time)


def daily_active_customers_result(spark: SparkSession, output: str) -> DataFrame:
    pairs = _read_log(spark, _path(output, "pairs"),
                      "batch_id bigint, invoice_date date, customer_id bigint")
    return (pairs.select("invoice_date", "customer_id").distinct().groupBy("invoice_date")
            .agg(F.count(F.lit(1)).alias("active_customers")))


# ------------------------------------------------------------------ per-customer RFM state

def customer_rfm_state_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              market: str = HOME_MARKET, files_per_trigger: int = 100,
                              available_now: bool = True,
                              processing_time: str | None = None,
                              query_name: str | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Per-customer last purchase, line count and revenue, kept in Spark's state store.

    A streaming aggregation in update mode keeps one state row per customer
    (checkpointed with the query); each batch appends the customers it
    changed, with their full current values, to ``<output>/state``.  No line
    is ever dropped for lateness: the aggregation has no watermark.

    ``state_partitions`` sizes the state store on the query's first start
    (later restarts keep the checkpoint's count); by default the session's
    shuffle partitions apply.
    """
    stream = arrivals(spark, landing, INVOICE_LINES, files_per_trigger)
    state = (stream.filter(is_market(market) & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(
                 F.max("invoice_ts").alias("last_purchase_ts"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum(line_revenue()).alias("revenue")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_to_table(batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*"),
                        _path(output, "state"))

    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def customer_rfm_state_result(spark: SparkSession, output: str) -> DataFrame:
    """Latest state per customer, with recency against the latest purchase of all."""
    log = _read_log(spark, _path(output, "state"),
                    "batch_id bigint, customer_id bigint, last_purchase_ts timestamp_ntz, "
                    "frequency bigint, revenue double")
    latest = log.groupBy("customer_id").agg(
        F.max_by(F.struct("last_purchase_ts", "frequency", "revenue"), "batch_id").alias("s"))
    current = latest.select("customer_id", "s.*")
    anchor = ts_value(current.agg(F.max("last_purchase_ts")).first()[0])
    return current.select(
        "customer_id", "last_purchase_ts",
        whole_days("last_purchase_ts", anchor).alias("recency"), "frequency", "revenue")


# ------------------------------------------------------------------ continuous feed loading

def feed_ingest_stream(spark: SparkSession, landing: str, target: str, quarantine: str,
                       checkpoint: str, files_per_trigger: int = 20,
                       available_now: bool = True,
                       processing_time: str | None = None,
                       query_name: str | None = None) -> StreamingQuery:
    """Load arriving export-file lines into the invoice-line table at ``target``.

    Each batch parses its lines and appends only keys the table lacks, looked
    up for the batch's files alone (a literal file list, pushed down to the
    Parquet scan).  A replayed batch or a later copy of a file therefore
    appends nothing.  Rejected lines go to ``quarantine`` once each, the same
    way.
    """
    def new_keys(rows: DataFrame, path: str, files: list[str], schema) -> DataFrame:
        existing = _read_log(spark, path, schema).filter(F.col("file_name").isin(files))
        fresh = rows.join(existing.select(*feed_plan.KEY).distinct(), feed_plan.KEY, "left_anti")
        return fresh.select(*rows.columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = [r.file_name for r in batch.select("file_name").distinct().collect()]
        if files:
            parsed = feed_plan.parse_feed(batch).persist()
            lines = typed_lines(parsed).select(*INVOICE_LINES.fieldNames())
            append_to_table(new_keys(lines, target, files, INVOICE_LINES), target)
            append_to_table(new_keys(rejected_lines(parsed), quarantine, files,
                                     QUARANTINE_SCHEMA), quarantine)
            parsed.unpersist()
        batch.unpersist()

    stream = arrivals(spark, landing, INVOICE_FEED, files_per_trigger)
    return _start(stream, query_name, checkpoint, handle, available_now, processing_time)
