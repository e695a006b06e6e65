"""Schemas and readers for the invoice tables.

Every table is read with an explicit schema, so a file with a drifted type
fails loudly instead of being silently re-inferred, and Parquet scans get
column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per loaded invoice line.
INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# One row per raw text line of a delivered export file.
INVOICE_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("raw_line", T.BinaryType()),
])

# One row per attempt to load a delivered file.
FEED_LOADS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("run_id", T.StringType()),
])

# One row per customer of the last stored segmentation run.
CUSTOMER_PROFILES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("recency", T.LongType()),
    T.StructField("recency_cluster", T.IntegerType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("frequency_cluster", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("revenue_cluster", T.IntegerType()),
    T.StructField("overall_score", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_feed": INVOICE_FEED,
    "feed_loads": FEED_LOADS,
    "customer_profiles": CUSTOMER_PROFILES,
}

INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_LINES.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    if "://" in tables_dir:
        return f"{tables_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the invoice tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def read_invoice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_feed")


def read_feed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_loads")


def read_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_profiles")
