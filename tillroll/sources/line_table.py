"""The maintained table of invoice lines: one partition per delivery date, and a load log.

Loads replace or append whole files' lines, which lie in the partition of their delivery date.
The new content of a changed date is written to a fresh folder, and the table's partition is then
pointed there.  Other dates are neither read nor written, and nothing is deleted: readers see a
date as it was before or after a load.

Both tables are kept in the session's catalog, one pair for each folder of source tables, from
which they start.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import durable, listed, run_dir
from tillroll.sources.sinks import DATABASE, output_base, write_table
from tillroll.sources.tables import INVOICE_LINE_COLUMNS, read_feed_loads, read_invoice_lines

DATE = "delivery_date"


def _dated(lines: DataFrame) -> DataFrame:
    return lines.select(*INVOICE_LINE_COLUMNS, F.to_date("received_at").alias(DATE))


def _by_date(lines: DataFrame) -> DataFrame:
    """Lines of a date together, in several tasks where there are many."""
    return lines.hint("rebalance", F.col(DATE))


class LineTable:
    """The lines and load log that loads of one folder of source tables keep up to date."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        own = f"{crc32(tables_dir.encode()):08x}"
        self.lines_name, self.log_name = f"loaded_lines_{own}", f"load_log_{own}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        if not spark.catalog.tableExists(f"{DATABASE}.{self.lines_name}"):
            self._create(self.lines_name, _by_date(_dated(read_invoice_lines(spark, tables_dir))), [DATE])
            self.spark.sql(f"MSCK REPAIR TABLE {DATABASE}.{self.lines_name}")
        if not spark.catalog.tableExists(f"{DATABASE}.{self.log_name}"):
            self._create(self.log_name, read_feed_loads(spark, tables_dir))

    def _folder(self, name: str) -> str:
        return run_dir(output_base(self.spark), name)

    def _create(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        path = write_table(rows, self._folder(name), partition_by)
        self.spark.catalog.createTable(f"{DATABASE}.{name}", path=path, source="parquet")

    @property
    def lines(self) -> DataFrame:
        """All lines, with their delivery date as a further column."""
        return self.spark.table(f"{DATABASE}.{self.lines_name}")

    @property
    def log(self) -> DataFrame:
        return self.spark.table(f"{DATABASE}.{self.log_name}")

    def add_log_entries(self, entries: DataFrame) -> None:
        durable(entries).select(self.log.columns).write.insertInto(f"{DATABASE}.{self.log_name}")

    def replace(self, rows: DataFrame, replaced: DataFrame | None = None) -> list:
        """Put ``rows`` in place of the lines that match ``replaced`` on all of its columns.

        One of these is ``file_name``.  Without ``replaced``, lines with the keys of ``rows`` go.

        Returns the delivery dates that changed.  Only as many dates as were ever delivered come
        to the driver.
        """
        rows = durable(_dated(rows))
        replaced = rows.select("file_name", "line_no") if replaced is None else replaced
        on = replaced.columns
        files = listed(replaced.select("file_name"))
        found = self.lines.join(files, "file_name", "left_semi").join(replaced, on, "left_semi").select(DATE)
        dates = sorted(r[0] for r in found.union(rows.select(DATE)).distinct().collect())
        if not dates:
            return []
        kept = self.lines.filter(F.col(DATE).isin(dates)).join(replaced, on, "left_anti")
        new = kept.select(rows.columns).union(rows)
        path = write_table(_by_date(new), self._folder(self.lines_name), [DATE])
        left = {r[0] for r in self.spark.read.schema(new.schema).parquet(path).select(DATE).distinct().collect()}
        for date in dates:
            part = f"ALTER TABLE {DATABASE}.{self.lines_name} %s PARTITION ({DATE} = '{date}')"
            self.spark.sql(part % "ADD IF NOT EXISTS")
            if date in left:
                self.spark.sql(f"{part % ''} SET LOCATION '{path}/{DATE}={date}'")
            else:  # the table is external, so its files stay
                self.spark.sql(part % "DROP")
        self.spark.catalog.refreshTable(f"{DATABASE}.{self.lines_name}")
        return dates
