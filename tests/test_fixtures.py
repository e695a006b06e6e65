"""Small hand-computed cases: quantiles, thresholds, the monthly fixture, joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_rfm import fixture_lines
from tillroll.functions.columns import gap_class, segment_label
from tillroll.operators.stats import exact_quantiles, grouped_summary
from tillroll.plans import monthly


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    (q,) = exact_quantiles(df, "x", [0.99, 0.25, 0.5, 0.75]).collect()
    assert q._q == pytest.approx([9.79, 1.75, 2.5, 4.75])
    summary = grouped_summary(df.withColumn("g", F.lit(1)), "g", "x").first()
    assert (summary["count"], summary["min"], summary["max"]) == (4, 1.0, 10.0)
    assert summary["q75"] == pytest.approx(4.75) and summary["mean"] == pytest.approx(4.0)


def test_repeated_values_count_as_frequencies(spark):
    df = spark.createDataFrame([(v,) for v in [5.0] * 7 + [1.0, 9.0]], "x double")
    (q,) = exact_quantiles(df, "x", [0.0, 0.1, 0.5, 0.95, 1.0]).collect()
    xs = sorted([5.0] * 7 + [1.0, 9.0])

    def interp(p):
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)

    assert q._q == pytest.approx([interp(p) for p in [0.0, 0.1, 0.5, 0.95, 1.0]])


def test_thresholds(spark):
    df = spark.createDataFrame([(2, 20), (3, 21), (4, 50), (5, 51), (None, None)],
                               "score int, gap long")
    rows = df.select(segment_label("score").alias("s"), gap_class("gap").alias("c")).collect()
    assert [r.s for r in rows] == ["Low-Value", "Mid-Value", "Mid-Value", "High-Value", None]
    assert [r.c for r in rows] == [2, 1, 1, 0, 0]


def test_monthly_fixture_revenue_and_growth(spark):
    t = dt.datetime
    lines = fixture_lines(spark)
    # horizon lines made up for the test
    extra = spark.createDataFrame(
        [("1", "1", None, q, ts, p, c, "A", "f", 90 + i, ts)
         for i, (c, ts, q, p) in enumerate([
             (2, t(2020, 4, 1, 0), 1, 30.0), (1, t(2020, 4, 21, 22), 2, 10.0),
             (4, t(2020, 5, 5, 10), 1, 9.0), (999, t(2020, 7, 1, 0), 1, 1.0)])],
        lines.schema)
    all_lines = lines.unionByName(extra)
    got = {r.year_month: r.revenue for r in monthly.monthly_revenue(all_lines).collect()}
    assert got == pytest.approx({202001: 25.0, 202002: 10.0, 202003: 172.0, 202004: 50.0,
                                 202005: 9.0, 202007: 1.0})
    growth = {r.year_month: r.growth for r in monthly.monthly_growth(all_lines, 999999).collect()}
    assert growth[202007] == pytest.approx(1.0 / 9.0 - 1.0)


@pytest.mark.parametrize("ranges", [None, 1, 7, 60])
def test_exact_quantiles_match_numpy(spark, ranges):
    import random

    import numpy as np

    rnd = random.Random(ranges)
    rows = []
    for g, n in [(0, 1), (1, 2), (2, 500), (3, 3000)]:
        for _ in range(n):
            x = 0.0 if rnd.random() < 0.3 else round(rnd.lognormvariate(3, 2), 2)
            rows.append((g, x))
    df = spark.createDataFrame(rows, "g int, x double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r._q for r in exact_quantiles(df, "x", qs, ["g"], ranges=ranges).collect()}
    for g in range(4):
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g] == pytest.approx(list(np.quantile(xs, qs)), rel=1e-12, abs=1e-12)


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from tillroll.__main__ import available_jobs, main
    assert "monthly_business_report" in available_jobs()
    assert main(["--list"]) == 0
    assert "customer_segmentation" in capsys.readouterr().out
    assert main(["monthly_growth", sf0001, "--show", "2"]) == 0
