"""Table sinks.

Writes never delete anything: each run writes a fresh snapshot folder, and a
table name in the session catalog is then pointed at the newest snapshot.
Readers of the name see either the old or the new snapshot, never a half
written one, and a failed run leaves the previous snapshot in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import _join, run_dir, warehouse_dir

OUTPUT_ROOT = "tillroll"
DATABASE = "tillroll"  # of published tables


def output_base(spark: SparkSession, base: str | None = None) -> str:
    """Where run snapshots go: ``base`` if given, else under the warehouse."""
    return base if base else _join(warehouse_dir(spark), OUTPUT_ROOT)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(spark: SparkSession, df: DataFrame, name: str,
                   base: str | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new snapshot folder of table ``name``; return its path."""
    return write_table(df, run_dir(output_base(spark, base), name), partition_by)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The newest snapshot of a published table."""
    return spark.table(f"{DATABASE}.{name}")


def publish_table(spark: SparkSession, df: DataFrame, name: str,
                  base: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot of ``df`` and make table ``name`` of the library's database read it.

    Tables outside that database are never touched.  Inside it, the previous snapshot's files
    stay where they are; only the catalog entry (an external table, whose drop never deletes
    data) moves.  An entry that is not an external table was made by someone else and stays.
    """
    path = write_snapshot(spark, df, name, base, partition_by)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    table = f"{DATABASE}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} was not made by this library and is not replaced")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return published(spark, name)


def append_to_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created if missing); never deletes."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
