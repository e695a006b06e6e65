"""Parse raw export-file lines into typed invoice lines, with reasons for rejects.

Export files are comma-separated, Latin-1 encoded, with double-quote quoting
and doubled quotes inside quoted fields.  Lines arrive as raw bytes, one row
per line, so the whole parse is a projection of built-in expressions: decode,
regex field split, pattern checks and ``try_`` casts.  It never leaves the
JVM and parallelises over lines, whatever the size of a file.

Columns go by position, or by the names in the header of each delivered copy of
a file, in which case their order doesn't matter and further columns are ignored.

Each data line passes, or fails with the first of these checks:
``header`` (by name only: the header has all 8 names), ``field_count`` (exactly
8 fields, or by name as many as the header), ``invoice_no`` (non-empty), ``date``
('M/D/YYYY H:MM' or 'YYYY-MM-DD HH:MM:SS', a real date and time),
``quantity`` (optional minus, digits), ``price`` (optional minus, digits,
optional point and digits) and ``customer`` (empty, digits, or digits and '.0').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"
# Field order of the export header.
HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]
FIELD_COUNT = len(HEADER)

# One CSV field after a separating comma.  A field opening with a quote runs
# to its closing quote (doubled quotes inside stand for one quote), and any
# text after the closing quote up to the next comma is kept; an unclosed
# quote runs to the line end.  Any other field runs to the next comma.  The
# line is prefixed with a comma, so every field has one.  Possessive
# quantifiers keep the regex engine from stacking a frame per character, so
# fields thousands of characters long are fine.
FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)(?:"([^,]*+)|\z)|([^,]*+))'

US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
QUANTITY = r"^-?\d+\z"
PRICE = r"^-?\d+(\.\d+)?\z"
CUSTOMER = r"^(\d+)(\.0)?\z"

# Patterns end in \z: $ would let a line-break character at the end pass.
REASONS = ("header", "field_count", "invoice_no", "date", "quantity", "price", "customer")


def decode_line(raw: str | Column = "raw_line") -> Column:
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.decode(r, ENCODING)


def split_fields(text: Column) -> Column:
    """CSV fields of a line as an array of strings, quotes removed and unescaped."""
    prefixed = F.concat(F.lit(","), text)
    whole = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 0)
    quoted = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 1)
    tail = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 2)
    plain = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 3)

    def field(m: Column, i: Column) -> Column:
        unescaped = F.concat(F.regexp_replace(F.get(quoted, i), '""', '"'), F.get(tail, i))
        return F.when(F.substring(m, 2, 1) == F.lit('"'), unescaped).otherwise(F.get(plain, i))

    return F.transform(whole, field)


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def parse_timestamp(s: Column) -> Column:
    """Timestamp from either export date format; null unless a real date and time."""
    us = F.try_make_timestamp_ntz(
        years=_part(s, US_DATE, 3), months=_part(s, US_DATE, 1), days=_part(s, US_DATE, 2),
        hours=_part(s, US_DATE, 4), mins=_part(s, US_DATE, 5), secs=F.lit(0))
    iso = F.try_make_timestamp_ntz(
        years=_part(s, ISO_DATE, 1), months=_part(s, ISO_DATE, 2), days=_part(s, ISO_DATE, 3),
        hours=_part(s, ISO_DATE, 4), mins=_part(s, ISO_DATE, 5),
        secs=_part(s, ISO_DATE, 6))
    return (F.when(s.rlike(US_DATE) & (_part(s, US_DATE, 3) >= 1), us)
            .when(s.rlike(ISO_DATE) & (_part(s, ISO_DATE, 1) >= 1), iso))


def _with_fields(feed: DataFrame) -> DataFrame:
    return (feed.withColumn("raw_text", decode_line("raw_line"))
            .withColumn("_f", split_fields(F.col("raw_text"))))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (null when the line parses).

    Expects ``raw_line`` (binary); keeps every input column and adds ``raw_text``.
    """
    return _check_fields(_with_fields(feed),
                         F.when(F.size("_f") != FIELD_COUNT, F.lit("field_count")))


def header_columns(feed: DataFrame) -> DataFrame:
    """Where each arrival (file_name, received_at) has the expected columns, by its line 1.

    ``positions`` follows the order of HEADER, with -1 for missing columns.
    """
    names = F.min_by("_f", "raw_text")  # one header for each arrival
    return (_with_fields(feed.filter(F.col("line_no") == 1))
            .groupBy("file_name", "received_at").agg(names.alias("names"))
            .select("file_name", "received_at", F.size("names").alias("width"),
                    F.array(*[(F.array_position("names", F.lit(c)) - 1).cast("int") for c in HEADER])
                    .alias("positions")))


def incomplete_headers(feed: DataFrame) -> DataFrame:
    """Arrivals whose header lacks expected columns, with the names of these."""
    missing = F.filter(F.transform("positions", lambda at, i: F.when(
        at < 0, F.element_at(F.array(*map(F.lit, HEADER)), i + 1))), lambda name: name.isNotNull())
    arrivals = feed.select("file_name", "received_at").distinct()
    return (arrivals.join(header_columns(feed), ["file_name", "received_at"], "left")
            .select("file_name", "received_at",
                    F.coalesce(missing, F.array(*map(F.lit, HEADER))).alias("missing_columns"))
            .filter(F.size("missing_columns") > 0))


def parse_lines_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Like :func:`parse_lines`, with fields found by name through :func:`header_columns`."""
    found = _with_fields(lines.join(headers, ["file_name", "received_at"], "left"))
    problem = (F.when(F.col("positions").isNull() | F.exists("positions", lambda at: at < 0),
                      F.lit("header"))
               .when(F.size("_f") != F.col("width"), F.lit("field_count")))
    ordered = F.transform("positions", lambda at: F.get(F.col("_f"), at))
    return _check_fields(found.withColumn("_problem", problem).withColumn("_f", ordered),
                         F.col("_problem")).drop("_problem", "positions", "width")


def _check_fields(with_fields: DataFrame, problem: Column) -> DataFrame:
    """Type the fields in ``_f``; ``problem`` is the reason found so far."""
    f = F.col("_f")
    qty_s, price_s, cust_s, date_s = F.get(f, 3), F.get(f, 5), F.get(f, 6), F.get(f, 4)
    ts = parse_timestamp(date_s)
    qty = F.when(qty_s.rlike(QUANTITY), qty_s.try_cast("bigint"))
    price = F.when(price_s.rlike(PRICE), price_s.try_cast("double"))
    cust = F.when(cust_s.rlike(CUSTOMER),
                  F.regexp_extract(cust_s, CUSTOMER, 1).try_cast("bigint"))
    typed = with_fields.withColumns({
        "_ts": ts, "_qty": qty, "_price": price, "_cust": cust})
    reason = (F.when(problem.isNotNull(), problem)
              .when(F.get(f, 0) == "", F.lit("invoice_no"))
              .when(F.col("_ts").isNull(), F.lit("date"))
              .when(F.col("_qty").isNull(), F.lit("quantity"))
              .when(F.col("_price").isNull(), F.lit("price"))
              .when((cust_s != "") & F.col("_cust").isNull(), F.lit("customer")))
    return typed.withColumn("reason", reason)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Invoice-line columns of the lines that parse."""
    f = F.col("_f")
    description = F.get(f, 2)
    return parsed.filter(F.col("reason").isNull()).select(
        F.get(f, 0).alias("invoice_no"), F.get(f, 1).alias("stock_code"),
        F.when(description != "", description).alias("description"),
        F.col("_qty").alias("quantity"),
        F.col("_ts").alias("invoice_ts"), F.col("_price").alias("unit_price"),
        F.col("_cust").alias("customer_id"), F.get(f, 7).alias("country"),
        "file_name", "line_no", "received_at")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that fail, with the first failing check."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "received_at", "raw_text", "reason")
