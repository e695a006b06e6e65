"""Streaming jobs on small made-up arrivals: late rows, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillroll.plans import rfm
from tillroll.sources.tables import INVOICE_FEED, INVOICE_LINES
from tillroll.streaming import jobs as sj

T = dt.datetime


def _line(cust, ts, qty, price, country, received, n):
    return ("1", "1", None, qty, ts, price, cust, country, "f.csv", n, received)


# Made-up arrivals: (received_at, rows).  The third arrival carries a line
# for 2020-01-01 after the first two pushed the latest invoice time to
# 2020-01-05 12:00, so its day ended before the watermark (01-03 12:00).
ARRIVALS = [
    (T(2020, 1, 2, 20), [(1, T(2020, 1, 1, 10), 2, 5.0, "United Kingdom"),
                         (None, T(2020, 1, 2, 9), 1, 3.0, "United Kingdom")]),
    (T(2020, 1, 5, 20), [(2, T(2020, 1, 5, 12), 1, 7.0, "France"),
                         (1, T(2020, 1, 3, 23), 1, 1.0, "United Kingdom")]),
    (T(2020, 1, 6, 20), [(3, T(2020, 1, 1, 8), 4, 1.0, "United Kingdom"),
                         (3, T(2020, 1, 3, 13), 1, 2.0, "United Kingdom"),
                         (1, T(2020, 1, 6, 9), 1, 1.0, "United Kingdom")]),
    (T(2020, 1, 9, 20), [(2, T(2020, 1, 9, 9), 2, 1.0, "United Kingdom"),
                         (4, T(2020, 1, 6, 9), 1, 1.0, "United Kingdom")]),
]


def brute_daily(arrivals, lateness=2):
    latest = None
    revenue, lines, late = {}, {}, {}
    for received, rows in sorted(arrivals):
        wm = latest - dt.timedelta(days=lateness) if latest else None
        for cust, ts, q, p, c in rows:
            day = ts.date()
            end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
            if wm is not None and end <= wm:
                late[day] = late.get(day, 0) + 1
                continue
            revenue[day] = revenue.get(day, 0.0) + q * p
            lines[day] = lines.get(day, 0) + 1
        mx = max(r[1] for r in rows)
        latest = mx if latest is None else max(latest, mx)
    return revenue, lines, late


def _land(spark, landing, arrivals, start):
    """Write each arrival as one file, with modification times in arrival order."""
    n = 0
    for i, (received, rows) in enumerate(arrivals):
        data = [_line(c, ts, q, p, m, received, k + 2) for k, (c, ts, q, p, m) in enumerate(rows)]
        path = os.path.join(landing, f"arrival-{start + i:04d}")
        spark.createDataFrame(data, INVOICE_LINES).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            t = 1_600_000_000 + start + i
            os.utime(os.path.join(path, name), (t, t))
        n += 1
    return start + n


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_daily_revenue_late_rows_and_restart(spark, per_trigger):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "out", "ck"))
    nxt = _land(spark, landing, ARRIVALS[:2], 0)
    sj.daily_revenue_stream(spark, landing, out, ck, files_per_trigger=per_trigger).awaitTermination()
    _land(spark, landing, ARRIVALS[2:], nxt)
    sj.daily_revenue_stream(spark, landing, out, ck, files_per_trigger=per_trigger).awaitTermination()
    revenue, lines, late = brute_daily(ARRIVALS)
    got = {r.invoice_date: (r.revenue, r.lines) for r in sj.daily_revenue_result(spark, out).collect()}
    assert got == {d: (revenue[d], lines[d]) for d in revenue}
    got_late = {r.invoice_date: r.late_lines for r in sj.late_lines_result(spark, out).collect()}
    assert got_late == late == {dt.date(2020, 1, 1): 1}
    # a replay of a committed batch adds nothing: run again over the same files
    sj.daily_revenue_stream(spark, landing, out, ck).awaitTermination()
    again = {r.invoice_date: (r.revenue, r.lines) for r in sj.daily_revenue_result(spark, out).collect()}
    assert again == got


def test_daily_active_customers(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "out", "ck"))
    _land(spark, landing, ARRIVALS, 0)
    sj.daily_active_customers_stream(spark, landing, out, ck, files_per_trigger=2).awaitTermination()
    got = {r.invoice_date: r.active_customers
           for r in sj.daily_active_customers_result(spark, out).collect()}
    assert got == {dt.date(2020, 1, 1): 1, dt.date(2020, 1, 3): 2, dt.date(2020, 1, 6): 2,
                   dt.date(2020, 1, 9): 1}


def test_customer_rfm_state_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "out", "ck"))
    nxt = _land(spark, landing, ARRIVALS[:3], 0)
    sj.customer_rfm_state_stream(spark, landing, out, ck, files_per_trigger=1).awaitTermination()
    _land(spark, landing, ARRIVALS[3:], nxt)
    sj.customer_rfm_state_stream(spark, landing, out, ck, files_per_trigger=1).awaitTermination()
    got = {tuple(r) for r in sj.customer_rfm_state_result(spark, out).collect()}
    lines = spark.read.schema(INVOICE_LINES).option("recursiveFileLookup", "true").parquet(landing)
    want = {tuple(r) for r in rfm.rfm_features(lines).collect()}
    assert got == want and len(got) == 4


def test_feed_ingest_skips_replayed_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, quar, ck = (os.path.join(base, x) for x in ("landing", "out", "q", "ck"))
    # made-up export file lines, one of them broken
    text = ["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
            "5001,A1,\"MUG, BLUE\",2,1/2/2011 9:05,1.50,17850.0,United Kingdom",
            "5001,A2,CUP,3pcs,1/2/2011 9:05,1.50,17850,United Kingdom"]
    for i, received in enumerate([T(2011, 1, 2, 21), T(2011, 1, 4, 21)]):
        rows = [("export_20110102_000_1.csv", n + 1, received, s.encode("latin-1"))
                for n, s in enumerate(text)]
        path = os.path.join(landing, f"copy-{i}")
        spark.createDataFrame(rows, INVOICE_FEED).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i,) * 2)
    for _ in range(2):
        sj.feed_ingest_stream(spark, landing, out, quar, ck, files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert len(got) == 1 and got[0].received_at == T(2011, 1, 2, 21)
    assert got[0].description == "MUG, BLUE" and got[0].customer_id == 17850
    q = spark.read.parquet(quar).collect()
    assert [(r.line_no, r.reason) for r in q] == [(3, "quantity")]


def _uncommitted_copy(checkpoint: str) -> str:
    """A copy of a checkpoint whose last batch was written but never committed."""
    import shutil

    commits = sorted((int(n) for n in os.listdir(os.path.join(checkpoint, "commits"))
                      if n.isdigit()))
    last = str(commits[-1])
    copy = tempfile.mkdtemp(prefix="ck-copy-")
    target = os.path.join(copy, "ck")
    shutil.copytree(checkpoint, target,
                    ignore=lambda d, names: [n for n in names
                                             if d.endswith("commits") and n in (last, f".{last}.crc")])
    return target


def test_replayed_batch_is_counted_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = (os.path.join(base, x) for x in ("landing", "out", "ck"))
    _land(spark, landing, ARRIVALS, 0)
    sj.daily_revenue_stream(spark, landing, out, ck, files_per_trigger=1).awaitTermination()
    before = {tuple(r) for r in sj.daily_revenue_result(spark, out).collect()}
    sj.daily_revenue_stream(spark, landing, out, _uncommitted_copy(ck),
                            files_per_trigger=1).awaitTermination()
    assert {tuple(r) for r in sj.daily_revenue_result(spark, out).collect()} == before
    log = spark.read.parquet(os.path.join(out, "daily"))
    assert log.count() > log.dropDuplicates(["batch_id", "invoice_date"]).count()  # replayed
    late = {r.invoice_date: r.late_lines for r in sj.late_lines_result(spark, out).collect()}
    assert late == {dt.date(2020, 1, 1): 1}

    rfm_out, rfm_ck = os.path.join(base, "rfm_out"), os.path.join(base, "rfm_ck")
    sj.customer_rfm_state_stream(spark, landing, rfm_out, rfm_ck, files_per_trigger=2).awaitTermination()
    first = {tuple(r) for r in sj.customer_rfm_state_result(spark, rfm_out).collect()}
    sj.customer_rfm_state_stream(spark, landing, rfm_out, _uncommitted_copy(rfm_ck),
                                 files_per_trigger=2).awaitTermination()
    assert {tuple(r) for r in sj.customer_rfm_state_result(spark, rfm_out).collect()} == first
