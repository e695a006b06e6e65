"""Export-feed parsing and loading, against a brute-force Python parser and DuckDB."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from tillroll import jobs
from tillroll.plans import feed as feed_plan
from tillroll.sources.line_table import LineTable
from tillroll.sources.tables import INVOICE_FEED, read_invoice_feed, read_invoice_lines

US = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")


def ref_timestamp(s):
    m = US.fullmatch(s)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        args = (y, mo, d, h, mi, 0)
    else:
        m = ISO.fullmatch(s)
        if not m:
            return None
        args = tuple(map(int, m.groups()))
    try:
        return dt.datetime(*args)
    except ValueError:
        return None


def ref_parse(text):
    """Brute-force parser: Python's csv module and plain checks, first failure wins."""
    f = next(csv.reader([text])) if text else [""]
    if len(f) != 8:
        return "field_count", None
    if f[0] == "":
        return "invoice_no", None
    ts = ref_timestamp(f[4])
    if ts is None:
        return "date", None
    if not re.fullmatch(r"-?\d+", f[3]):
        return "quantity", None
    if not re.fullmatch(r"-?\d+(\.\d+)?", f[5]):
        return "price", None
    if f[6] != "" and not re.fullmatch(r"\d+(\.0)?", f[6]):
        return "customer", None
    cust = int(f[6].split(".")[0]) if f[6] else None
    return None, (f[0], f[1], f[2] or None, int(f[3]), ts, float(f[5]), cust, f[7])


def brute_force(tables):
    _, rows = duck_rows(tables, "SELECT file_name, line_no, received_at, raw_line FROM invoice_feed")
    first = {}
    text = {}
    for f, ln, ra, raw in rows:
        first[f] = min(first.get(f, ra), ra)
        text[(f, ln)] = bytes(raw).decode("latin-1")
    good, bad = {}, {}
    for (f, ln), t in text.items():
        if ln <= 1:
            continue
        reason, vals = ref_parse(t)
        if reason:
            bad[(f, ln)] = (first[f], t, reason)
        else:
            good[(f, ln)] = vals + (f, ln, first[f])
    return good, bad


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_ingest_and_quarantine_match_brute_force(spark, request, where):
    tables = request.getfixturevalue(where)
    good, bad = brute_force(tables)
    got = {(r.file_name, r.line_no): tuple(r) for r in jobs.ingest_invoice_feed(spark, tables).collect()}
    assert got.keys() == good.keys()
    for k, v in good.items():
        assert got[k] == v, (k, got[k], v)
    q = {(r.file_name, r.line_no): (r.received_at, r.raw_text, r.reason)
         for r in jobs.quarantine_feed_rows(spark, tables).collect()}
    assert q == bad
    assert {"field_count", "date", "quantity", "price"} <= {v[2] for v in bad.values()}


def test_parser_edge_cases(spark):
    # made-up lines for the test, including deliberately broken ones
    lines = [
        'A1,1,"say ""hi"", ok",2,1/2/2011 9:05,1.5,17850.0,X',
        "A2,1,,2,2011-02-30 10:00:00,1.5,,X",
        "A3,1,d,2,00/00/0000 0:00,1.5,,X",
        "A4,1,d,2,12/31/2011 23:59,-0.5,12a,X",
        ",1,d,2,12/31/2011 23:59,1,,X",
        "A6,1,d,2,12/31/2011 24:00,1,,X",
        "A7,1,d,2,12/31/2011 23:59,1,,",
        "",
        'A9,1,"unterminated,2,12/31/2011 23:59,1,,X',
        "A10,1,Ã\xa9t\xe9,99999999999999999999,12/31/2011 23:59,1,,X",
    ]
    rows = [("f.csv", i + 2, dt.datetime(2011, 1, 1), s.encode("latin-1")) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, INVOICE_FEED)
    parsed = {r.line_no: r for r in feed_plan.parse_feed(df).collect()}
    for i, s in enumerate(lines):
        want_reason, vals = ref_parse(s)
        if want_reason == "quantity" or s.startswith("A10"):
            want_reason = "quantity"
        assert parsed[i + 2].reason == want_reason, (s, parsed[i + 2].reason, want_reason)
    typed = {r.line_no: r for r in feed_plan.ingest_invoice_feed(df).collect()}
    assert typed[2].description == 'say "hi", ok' and typed[2].customer_id == 17850
    assert typed[2].invoice_ts == dt.datetime(2011, 1, 2, 9, 5)
    assert typed[8].country == "" and typed[8].customer_id is None


ORACLES = [
    ("dedupe_double_loaded_files", feed_plan.DEDUPE_DOUBLE_LOADED_FILES_SQL, ["file_name", "line_no"]),
    ("feed_backlog", feed_plan.FEED_BACKLOG_SQL, ["file_name"]),
    ("reconcile_loaded_files", feed_plan.RECONCILE_LOADED_FILES_SQL, ["file_name"]),
    ("late_lines_by_delivery", feed_plan.LATE_LINES_BY_DELIVERY_SQL, ["received_date"]),
]


@pytest.mark.parametrize("name,sql,key", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_feed_oracles(spark, request, where, name, sql, key):
    tables = request.getfixturevalue(where)
    assert assert_same(getattr(jobs, name)(spark, tables), tables, sql, key) > 0


def _key_counts(df):
    out = {}
    for r in df.select("file_name", "line_no").collect():
        out[(r.file_name, r.line_no)] = out.get((r.file_name, r.line_no), 0) + 1
    return out


def test_upsert_and_restart_laws(spark, sf001):
    good, _ = brute_force(sf001)
    lines = read_invoice_lines(spark, sf001)
    before = _key_counts(lines)
    merged = jobs.upsert_feed_into_lines(spark, sf001)
    after = _key_counts(merged)
    for k in good:
        assert after[k] == 1
    for k, n in before.items():
        if k not in good:
            assert after[k] == n
    again = feed_plan.upsert_feed_into_lines(merged, read_invoice_feed(spark, sf001))
    assert again.count() == merged.count()

    restarted = jobs.restart_interrupted_loads(spark, sf001)
    _, pend = duck_rows(sf001, "SELECT file_name FROM (" + feed_plan._PENDING_SQL + ")")
    pending = {p[0] for p in pend}
    got = _key_counts(restarted)
    for k, n in before.items():
        if k[0] not in pending:
            assert got.get(k) == n
    for k in good:
        if k[0] in pending:
            assert got[k] == 1
    assert all(n == 1 for k, n in got.items() if k[0] in pending)
    log = LineTable(spark, sf001).log
    second = feed_plan.restart_interrupted_loads(restarted, log, read_invoice_feed(spark, sf001))
    assert _key_counts(second) == got


def test_append_feed_is_idempotent(spark, sf001, scratch):
    target = os.path.join(scratch, "lines_target")
    feed = read_invoice_feed(spark, sf001)
    first = feed_plan.append_feed_to_table(spark, feed, target)
    assert first > 0
    assert feed_plan.append_feed_to_table(spark, feed, target) == 0
    table = spark.read.parquet(target)
    assert table.count() == first
    assert table.groupBy("file_name", "line_no").count().filter(F.col("count") > 1).count() == 0


def test_loads_keep_each_others_work_and_touch_only_changed_dates(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")  # the same tables under a name that no other test loads
    os.symlink(sf001, tables)
    target, before = LineTable(spark, tables), read_invoice_lines(spark, tables)
    good, _ = brute_force(tables)

    def places():
        return {r[0]: r[1] for r in target.lines.select(
            "delivery_date", F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).distinct().collect()}

    old = places()
    jobs.ingest_invoice_feed(spark, tables)
    loaded = _key_counts(target.lines)
    assert loaded.keys() == _key_counts(before).keys() | good.keys()
    now = places()
    assert {d for d in old if now[d] == old[d]} >= {d for d in old if d < dt.date(2011, 11, 21)}
    report = {r.file_name: r for r in feed_plan.reconcile_loaded_files(target.log, target.lines).collect()}
    new = {f for f, _ in good.keys() - _key_counts(before).keys()}
    assert new and all(report[f].logged_rows == report[f].distinct_lines for f in new)
    entries = target.log.count()
    jobs.ingest_invoice_feed(spark, tables)  # nothing new
    assert places() == now and target.log.count() == entries and _key_counts(target.lines) == loaded

    jobs.upsert_feed_into_lines(spark, tables)
    jobs.restart_interrupted_loads(spark, tables)
    both, entries, now = _key_counts(target.lines), target.log.count(), places()
    assert all(both[k] == 1 for k in good) and both.keys() == loaded.keys()
    assert {k: n for k, n in both.items() if k not in good} == {k: n for k, n in loaded.items() if k not in good}
    assert feed_plan.pending_files(read_invoice_feed(spark, tables), target.log).count() == 0
    jobs.upsert_feed_into_lines(spark, tables)
    jobs.restart_interrupted_loads(spark, tables)
    assert places() == now and target.log.count() == entries and _key_counts(target.lines) == both


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_counted_without_an_entry_for_each(spark):
    # Made-up lines: two files, in the first of which lines 3 to 9 are there twice.
    rows = [("a", n) for n in (*range(1, 641), *range(3, 10))] + [("b", n) for n in range(1, 65)]
    counts = feed_plan.line_counts(spark.createDataFrame(rows, "file_name string, line_no int")).collect()
    assert len(counts) == 11 + 2
    for name, total, distinct in (("a", 647, 640), ("b", 64, 64)):
        assert sum(r["rows"] for r in counts if r.file_name == name) == total
        assert sum(r.distinct_lines for r in counts if r.file_name == name) == distinct


def test_lines_of_other_files_are_not_shuffled(spark, sf0001):
    lines = read_invoice_lines(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(feed_plan.dedupe_double_loaded_files(lines))
        merged = feed_plan.upsert_feed_into_lines(lines, read_invoice_feed(spark, sf0001))
        assert plan_of(merged).count("SortMergeJoin") == 1  # by line, within the files of the feed
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
