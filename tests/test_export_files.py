"""Reading export files from storage as raw lines."""

from __future__ import annotations

import os
import tempfile

from tillroll import jobs
from tillroll.plans import feed as feed_plan
from tillroll.sources.export_files import read_export_files


def test_read_export_files_lines_and_bytes(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # made-up export files: CRLF and LF line ends, Latin-1 bytes, no final line end
    header = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    one = header + b"\r\n" + b'7,A,"CR\xc8ME, POT",2,1/2/2011 9:05,1.50,17850.0,United Kingdom\r\n'
    two = header + b"\n" + b"8,B,JUG,1,2011-01-03 10:00:00,2,,France\n8,B,JUG,x,bad\n"
    three = header + b"\n" + b"9,C,CUP,1,2011-01-03 10:00:00,2,,France"
    for name, data in [("export_1.csv", one), ("export_2.csv", two), ("export_3.csv", three),
                       ("notes.txt", b"ignored")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    raw = {(r.file_name, r.line_no): bytes(r.raw_line) for r in read_export_files(spark, folder).collect()}
    assert raw[("export_1.csv", 2)] == b'7,A,"CR\xc8ME, POT",2,1/2/2011 9:05,1.50,17850.0,United Kingdom'
    assert sorted(raw) == [("export_1.csv", 1), ("export_1.csv", 2), ("export_2.csv", 1),
                           ("export_2.csv", 2), ("export_2.csv", 3), ("export_3.csv", 1),
                           ("export_3.csv", 2)]
    lines = {(r.file_name, r.line_no): r for r in
             feed_plan.load_export_csv(read_export_files(spark, folder)).collect()}
    assert lines[("export_1.csv", 2)].description == "CRÈME, POT"
    assert lines[("export_2.csv", 2)].customer_id is None
    assert ("export_2.csv", 3) not in lines and ("export_3.csv", 2) in lines


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _write(folder, name, lines, modified):
    path = os.path.join(folder, str(modified), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write("\n".join(lines).encode("latin-1"))
    os.utime(path, (modified, modified))


def test_lines_of_files_read_in_pieces_keep_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    want = {}
    for name, n in [("a b+c.csv", 3000), ("two.csv", 777), ("empty.csv", 0), ("short.csv", 1)]:
        lines = [f"{name} {i} " + "é" * (i % 50) for i in range(1, n + 1)]
        _write(folder, name, lines, 86_400)
        want |= {(name, i): line for i, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        read = read_export_files(spark, folder)
        got = {(r.file_name, r.line_no): bytes(r.raw_line).decode("latin-1") for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == want


def test_report_finds_columns_by_name(spark):
    def export(order, rows):
        return [",".join([first] + [row.split(",")[i] for i in order])
                for first, row in [("Till", HEADER), *(("7", row) for row in rows)]]

    # made-up invoice lines
    rows = ["1,A,POT,2,1/2/2011 9:05,1.5,17,United Kingdom", "2,B,JUG,1,2/3/2011 9:05,4,,France",
            "3,C,CUP,3,2/4/2011 9:05,2,18,United Kingdom"]
    reports = []
    for order in (range(8), [7, 3, 0, 5, 1, 6, 4, 2]):
        folder = tempfile.mkdtemp(prefix="exports-")
        _write(folder, "one.csv", export(order, rows), 86_400)
        # The first copy of this file has a line that fails; the second copy counts for it.
        _write(folder, "two.csv", export(order, [rows[0].replace(",2,", ",2pcs,"), rows[1]]), 86_400)
        _write(folder, "two.csv", export(order[::-1], [rows[0], rows[1].replace("4,,", "9,,")]), 172_800)
        _write(folder, "three.csv", [HEADER.replace("Country", "country"), rows[0]], 86_400)
        reports.append([tuple(r) for r in jobs.monthly_report_from_exports(spark, folder).collect()])
        (problem,) = spark.table("tillroll.export_header_problems").collect()
        assert (problem.file_name, problem.missing_columns) == ("three.csv", ["Country"])
        quarantine = spark.table("tillroll.export_quarantine").collect()
        assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [("three.csv", 2, "header")]
    assert reports[0] == reports[1] == [(201101, 6.0, None, 1, 4, 3.0), (201102, 14.0, 14 / 6 - 1, 1, 3, 6.0)]
