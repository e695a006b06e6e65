"""Loading the daily CSV export files into the invoice-line table, and its checks.

The unit of work is a file line, keyed by ``(file_name, line_no)``.  Only lines of
files that arrived more than once are shuffled, on that key, which spreads
evenly however large one file is; per-file facts (earliest arrival,
last load attempt, rows present) are small aggregates keyed by file.  The names of
the files that a step touches are found first and sent to all workers, so that lines of
other files are not shuffled.  Every load step is an
anti-join on the line key, so running it again inserts nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import durable, listed
from tillroll.sources.csv_feed import (header_columns, parse_lines, parse_lines_by_header,
                                       rejected_lines, typed_lines)
from tillroll.sources.sinks import append_to_table
from tillroll.sources.tables import INVOICE_LINE_COLUMNS, INVOICE_LINES

KEY = ["file_name", "line_no"]
LOADED = "loaded"


def arrivals(feed: DataFrame) -> DataFrame:
    """Per file: its earliest arrival, and whether lines may be there more than once."""
    last = F.max("line_no").cast("bigint")
    once = ((F.min("received_at") == F.max("received_at")) & (F.count(F.lit(1)) == last)
            & (F.sum("line_no") * 2 == last * (last + 1)))
    return feed.groupBy("file_name").agg(F.min("received_at").alias("first_received_at"),
                                         (~F.coalesce(once, F.lit(False))).alias("repeated"))


def parse_feed(feed: DataFrame, by_header: bool = False) -> DataFrame:
    """Data lines (header skipped), one per (file_name, line_no), with ``reason`` for failures.

    A line that arrived several times is taken from the earliest copy that parses, or from the
    earliest one if none does.  ``received_at`` is the file's earliest arrival.  With
    ``by_header``, columns are found by the names in each copy's own line 1.
    """
    lines = feed.filter(F.col("line_no") > 1).join(arrivals(feed), "file_name")
    headers = header_columns(feed) if by_header else None

    def parse(some: DataFrame) -> DataFrame:
        return parse_lines_by_header(some, headers) if by_header else parse_lines(some)

    best = Window.partitionBy(*KEY).orderBy(F.col("reason").isNotNull(), "received_at", "raw_line")
    repeated = (parse(lines.filter("repeated")).withColumn("_place", F.row_number().over(best))
                .filter(F.col("_place") == 1).drop("_place"))
    return (parse(lines.filter("NOT repeated")).unionByName(repeated)
            .withColumn("received_at", F.col("first_received_at"))
            .drop("first_received_at", "repeated"))


def ingest_invoice_feed(feed: DataFrame) -> DataFrame:
    """Typed invoice lines, one per parsed (file_name, line_no)."""
    return typed_lines(parse_feed(feed)).select(*INVOICE_LINE_COLUMNS)


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Every distinct data line that fails to parse, with the first failing check."""
    return rejected_lines(parse_feed(feed))


def last_attempts(loads: DataFrame) -> DataFrame:
    """Status and attempt number of each file's highest attempt."""
    return loads.groupBy("file_name").agg(
        F.max("attempt").alias("last_attempt"),
        F.max_by("status", "attempt").alias("last_status"))


def pending_files(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Delivered files with no attempt, or whose highest attempt did not load."""
    files = feed.select("file_name").distinct()
    last = last_attempts(loads)
    return (files.join(last, "file_name", "left")
            .filter(F.col("last_status").isNull() | (F.col("last_status") != LOADED))
            .select("file_name", "last_attempt",
                    F.coalesce("last_status", F.lit("never")).alias("last_status")))


def insert_new_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed lines whose key is not in ``lines`` yet (what an append should write)."""
    return parsed.join(lines.select(*KEY).distinct(), KEY, "left_anti")


def _split_by_files(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the listed files, and all other rows; neither are shuffled."""
    names = listed(files.select("file_name"))
    return (lines.join(names, "file_name", "left_semi"),
            lines.join(names, "file_name", "left_anti"))


def changed_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed lines that ``lines`` lacks, holds more than once or holds with other values."""
    held = lines.join(listed(parsed.select("file_name")), "file_name", "left_semi")
    values = F.struct(*[c for c in INVOICE_LINE_COLUMNS if c not in KEY])
    held = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), F.min(values).alias("_held"))
    return (parsed.join(held, KEY, "left")
            .filter(F.col("_n").isNull() | (F.col("_n") > 1) | ~F.col("_held").eqNullSafe(values))
            .select(*INVOICE_LINE_COLUMNS))


def merge_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed lines replace every row of their key; other rows stay as they are.

    Only rows of the parsed lines' files are shuffled by line key; rows of other
    files pass straight through.
    """
    touched, untouched = _split_by_files(lines, parsed)
    kept = touched.join(parsed.select(*KEY), KEY, "left_anti")
    return (untouched.select(*INVOICE_LINE_COLUMNS)
            .unionByName(kept.select(*INVOICE_LINE_COLUMNS)).unionByName(parsed))


def upsert_feed_into_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """:func:`merge_lines` with the lines of a feed that parse."""
    return merge_lines(lines, durable(ingest_invoice_feed(feed)))


def restart_interrupted_loads(lines: DataFrame, loads: DataFrame, feed: DataFrame) -> DataFrame:
    """Reload every pending file whole, replacing its partial rows.

    Rows of files that are not pending stay untouched, repeats included.
    """
    pending = listed(pending_files(feed, loads).select("file_name"))
    kept = lines.join(pending, "file_name", "left_anti").select(*INVOICE_LINE_COLUMNS)
    reloaded = ingest_invoice_feed(feed.join(pending, "file_name", "left_semi"))
    return kept.unionByName(reloaded)


def load_log_entries(parsed: DataFrame, loads: DataFrame, files: DataFrame,
                     run_id: str) -> DataFrame:
    """One finished 'loaded' attempt per file in ``files``.

    ``rows_loaded`` is the file's number of rows in ``parsed``, the lines the
    table holds for that file once the load is done.
    """
    counts = (parsed.join(files.select("file_name").distinct(), "file_name", "left_semi")
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")))
    prev = loads.groupBy("file_name").agg(F.max("attempt").alias("_prev"))
    now = F.localtimestamp().cast("timestamp_ntz")
    return (files.select("file_name").distinct()
            .join(prev, "file_name", "left").join(counts, "file_name", "left")
            .select("file_name", (F.coalesce("_prev", F.lit(0)) + 1).cast("int").alias("attempt"),
                    now.alias("started_at"), now.alias("finished_at"),
                    F.lit(LOADED).alias("status"),
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.lit(run_id).alias("run_id")))


def line_counts(lines: DataFrame) -> DataFrame:
    """Rows and distinct lines of every 64 line numbers of each file: ``(file_name, rows, distinct_lines)``.

    Each line number sets one bit of a 64-bit integer.  So tasks hold a number for many lines, not
    an entry for each.
    """
    number = F.col("line_no")
    bits = F.bit_or(F.expr("shiftleft(1L, line_no & 63)"))
    return (lines.groupBy("file_name", F.shiftright(number, 6).alias("_numbers"))
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_count(bits), F.lit(1)).alias("distinct_lines"))
            .drop("_numbers"))


def dedupe_double_loaded_files(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); rows sharing a key are identical copies.

    A first pass over the keys finds the files holding
    repeated keys; only those files' rows are shuffled to drop the copies.
    Repeated lines with different ``line_no`` are real lines and stay.
    """
    repeated = line_counts(lines).filter(F.col("rows") > F.col("distinct_lines"))
    touched, untouched = _split_by_files(lines, repeated)
    return (untouched.select(*INVOICE_LINE_COLUMNS)
            .unionByName(touched.dropDuplicates(KEY).select(*INVOICE_LINE_COLUMNS)))


def feed_backlog(feed: DataFrame, loads: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending files with arrivals, data lines, last status and rows already present.

    The feed and the load log are each aggregated once per file; the
    invoice-line table is only counted for the pending files.
    """
    facts = feed.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"),
        F.count_distinct("received_at").alias("copies"),
        F.count_distinct(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("data_lines"))
    last = last_attempts(loads)
    pending = (facts.join(last, "file_name", "left")
               .filter(F.col("last_status").isNull() | (F.col("last_status") != LOADED))
               .withColumn("last_status", F.coalesce("last_status", F.lit("never"))))
    present = (lines.select("file_name").join(listed(pending.select("file_name")), "file_name", "left_semi")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_present")))
    return pending.join(present, "file_name", "left").select(
        "file_name", "first_received_at", "copies", "data_lines", "last_status",
        F.coalesce("rows_present", F.lit(0)).cast("bigint").alias("rows_present"))


def reconcile_loaded_files(loads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each successfully loaded file's log entry with the rows in the table."""
    loaded = loads.filter(F.col("status") == LOADED).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded_attempts"),
        F.max_by("rows_loaded", "attempt").alias("logged_rows"))
    per_file = line_counts(lines).groupBy("file_name").agg(
        F.sum("rows").alias("table_rows"), F.sum("distinct_lines").alias("distinct_lines"))
    joined = loaded.join(per_file, "file_name", "left").select(
        "file_name", "loaded_attempts", "logged_rows",
        F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"))
    t, d, g = F.col("table_rows"), F.col("distinct_lines"), F.col("logged_rows")
    status = (F.when((t == g) & (t == d), F.lit("ok"))
              .when(t > d, F.lit("duplicated")).otherwise(F.lit("mismatch")))
    return joined.withColumn("status", status)


def late_lines_by_delivery(lines: DataFrame) -> DataFrame:
    """Lines, late lines and the largest lateness in days per delivery date."""
    days_late = F.datediff(F.to_date("received_at"), F.to_date("invoice_ts"))
    return lines.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(days_late >= 1, F.lit(1))).alias("late_lines"),
        F.max(days_late).cast("int").alias("max_days_late"))


def append_feed_to_table(spark: SparkSession, feed: DataFrame, target_path: str) -> int:
    """Load a feed into the invoice-line table at ``target_path`` by appending new keys.

    Only lines whose ``(file_name, line_no)`` is not in the table yet are
    written, and existing keys are looked up only for the feed's files, so a
    rerun or a replayed file appends nothing and the table is never rewritten.
    Returns the number of rows appended.
    """
    fresh = durable(ingest_invoice_feed(feed))
    try:
        existing = spark.read.schema(INVOICE_LINES).parquet(target_path)
        existing = existing.join(listed(fresh.select("file_name")), "file_name", "left_semi")
        new_rows = durable(insert_new_lines(existing, fresh))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        new_rows = fresh  # no table yet: the append creates it
    count = new_rows.count()
    if count:
        append_to_table(new_rows, target_path)
    return count


def load_export_csv(files: DataFrame) -> DataFrame:
    """Typed invoice lines from export files read with ``read_export_files``."""
    return ingest_invoice_feed(files)


# The same queries in SQL (DuckDB dialect), used by the tests as oracles.
DEDUPE_DOUBLE_LOADED_FILES_SQL = """
SELECT DISTINCT ON (file_name, line_no) invoice_no, stock_code, description, quantity, invoice_ts,
       unit_price, customer_id, country, file_name, line_no, received_at
FROM invoice_lines
"""

_PENDING_SQL = """
SELECT f.file_name, l.last_status
FROM (SELECT DISTINCT file_name FROM invoice_feed) f
LEFT JOIN (SELECT file_name, arg_max(status, attempt) AS last_status FROM feed_loads GROUP BY 1) l
  USING (file_name)
WHERE l.last_status IS NULL OR l.last_status <> 'loaded'
"""

FEED_BACKLOG_SQL = f"""
WITH p AS ({_PENDING_SQL}),
f AS (SELECT file_name, MIN(received_at) AS first_received_at,
             COUNT(DISTINCT received_at) AS copies,
             COUNT(DISTINCT line_no) FILTER (WHERE line_no > 1) AS data_lines
      FROM invoice_feed GROUP BY 1),
r AS (SELECT file_name, COUNT(*) AS rows_present FROM invoice_lines GROUP BY 1)
SELECT p.file_name, f.first_received_at, f.copies, f.data_lines,
       COALESCE(p.last_status, 'never') AS last_status,
       CAST(COALESCE(r.rows_present, 0) AS BIGINT) AS rows_present
FROM p JOIN f USING (file_name) LEFT JOIN r USING (file_name)
"""

RECONCILE_LOADED_FILES_SQL = """
WITH l AS (SELECT file_name, COUNT(*) AS loaded_attempts, arg_max(rows_loaded, attempt) AS logged_rows
           FROM feed_loads WHERE status = 'loaded' GROUP BY 1),
t AS (SELECT file_name, COUNT(*) AS table_rows, COUNT(DISTINCT line_no) AS distinct_lines
      FROM invoice_lines GROUP BY 1)
SELECT l.file_name, l.loaded_attempts, l.logged_rows,
       CAST(COALESCE(t.table_rows, 0) AS BIGINT) AS table_rows,
       CAST(COALESCE(t.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CASE WHEN COALESCE(t.table_rows, 0) = l.logged_rows
                 AND COALESCE(t.table_rows, 0) = COALESCE(t.distinct_lines, 0) THEN 'ok'
            WHEN COALESCE(t.table_rows, 0) > COALESCE(t.distinct_lines, 0) THEN 'duplicated'
            ELSE 'mismatch' END AS status
FROM l LEFT JOIN t USING (file_name)
"""

LATE_LINES_BY_DELIVERY_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE CAST(received_at AS DATE) - CAST(invoice_ts AS DATE) >= 1) AS late_lines,
       CAST(MAX(CAST(received_at AS DATE) - CAST(invoice_ts AS DATE)) AS INTEGER) AS max_days_late
FROM invoice_lines GROUP BY 1
"""
