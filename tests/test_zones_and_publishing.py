"""Results don't depend on the machine's time zone, and publishing leaves other tables alone."""

from __future__ import annotations

import os
import time

import pytest

from tillroll import jobs
from tillroll.sources.csv_feed import parse_lines
from tillroll.sources.sinks import publish_table


def test_recency_is_the_same_in_any_machine_zone(spark, sf0001, monkeypatch):
    utc = sorted(tuple(r) for r in jobs.customer_recency(spark, sf0001).collect())
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        away = sorted(tuple(r) for r in jobs.customer_recency(spark, sf0001).collect())
    finally:
        monkeypatch.undo()
        os.environ.setdefault("TZ", "UTC")
        time.tzset()
    assert away == utc


def test_publishing_keeps_tables_of_the_same_name(spark):
    spark.range(3).write.saveAsTable("monthly_totals")
    publish_table(spark, spark.range(5), "monthly_totals")
    assert spark.table("monthly_totals").count() == 3
    assert publish_table(spark, spark.range(7), "monthly_totals").count() == 7


def test_publishing_refuses_to_replace_a_managed_table(spark):
    publish_table(spark, spark.range(1), "anything")  # makes the database
    spark.range(4).write.saveAsTable("tillroll.kept_by_hand")
    with pytest.raises(ValueError, match="not replaced"):
        publish_table(spark, spark.range(5), "kept_by_hand")
    assert spark.table("tillroll.kept_by_hand").count() == 4


@pytest.mark.parametrize("date,customer,reason", [
    ("2011-01-02 10:00:59", "12345", None), ("2011-01-02 10:00:60", "12345", "date"),
    ("2011-01-02 10:00:00\x85", "12345", "date"), ("1/2/2011 10:00", "12345\x85", "customer")])
def test_parser_is_strict_about_ends_and_seconds(spark, date, customer, reason):
    # Lines made up for this test; \x85 is a line-break character of ISO-8859-1.
    line = f"536365,85123A,LAMP,6,{date},2.55,{customer},United Kingdom"
    feed = spark.createDataFrame([("f", 2, bytearray(line, "latin-1"))],
                                 "file_name string, line_no int, raw_line binary")
    assert parse_lines(feed).first()["reason"] == reason
