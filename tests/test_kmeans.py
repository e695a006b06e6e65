"""1-D k-means: fixed-point laws, separated groups, degenerate inputs."""

from __future__ import annotations

import random

import pytest

from tillroll.operators.kmeans import elbow, fit_kmeans_1d


def brute_check(values, fit):
    """Every value is nearest its own centre (ties lower) and centres are member means."""
    cs = list(fit.centres)
    members = {i: [] for i in range(len(cs))}
    for v in values:
        best = min(range(len(cs)), key=lambda i: (abs(v - cs[i]), i))
        members[best].append(v)
    for i, c in enumerate(cs):
        assert members[i], f"empty cluster {i}"
        assert c == pytest.approx(sum(members[i]) / len(members[i]), rel=1e-9, abs=1e-9)
        assert fit.sizes[i] == len(members[i])
        sse = sum((v - c) ** 2 for v in members[i])
        assert fit.sse[i] == pytest.approx(sse, rel=1e-6, abs=1e-6)
    assert cs == sorted(cs)


def test_separated_groups(spark):
    xs = [1, 2, 3, 101, 102, 103, 201, 202, 203, 301, 302, 303]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x long")
    (fit,) = fit_kmeans_1d(df, [("x", 4)])
    assert fit.centres == (2.0, 102.0, 202.0, 302.0)
    assert sum(fit.sse) == pytest.approx(8.0)


def test_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "id long, x long")
    (fit,) = fit_kmeans_1d(empty, [("x", 4)])
    assert fit.centres == ()
    const = spark.createDataFrame([(i, 5) for i in range(10)], "id long, x long")
    (fit,) = fit_kmeans_1d(const, [("x", 4)])
    assert fit.centres == (5.0,) and fit.sizes == (10,)
    few = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None)], "id long, x long")
    (fit,) = fit_kmeans_1d(few, [("x", 4)])
    assert fit.centres == (1.0, 9.0) and fit.sizes == (1, 2)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_values_reach_fixed_point(spark, seed):
    rnd = random.Random(seed)
    xs = [rnd.choice([rnd.randint(0, 30), rnd.randint(0, 400), int(rnd.expovariate(0.01))])
          for _ in range(300)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x long")
    fits = elbow(df, "x", range(1, 10))
    for fit in fits:
        assert len(fit.centres) == min(fit.k, len(set(xs)))
        brute_check(xs, fit)
    assert fits[0].centres[0] == pytest.approx(sum(xs) / len(xs))


def test_assignment_ties_go_lower(spark):
    df = spark.createDataFrame([(0,), (10,)], "x long")
    (fit,) = fit_kmeans_1d(df, [("x", 2)])
    probe = spark.createDataFrame([(5.0,), (5.0000001,)], "x double")
    got = [r[0] for r in probe.select(fit.assign("x")).collect()]
    assert got == [0, 1]


def test_skewed_values_reach_an_exact_fixed_point(spark):
    rnd = random.Random(7)
    xs = [round(rnd.lognormvariate(5, 2) * rnd.choice([1, 1, 1, -1]), 2) for _ in range(400)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x double")
    for fit in fit_kmeans_1d(df, [("x", 4), ("x", 3)]):
        assert len(fit.centres) == fit.k
        brute_check(xs, fit)


def test_mllib_alternative_orders_centres(spark):
    from tillroll.operators.kmeans import fit_kmeans_mllib
    xs = [1, 2, 3, 101, 102, 103, 201, 202, 203, 301, 302, 303]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x long")
    fit = fit_kmeans_mllib(df, "x", 4)
    assert fit.centres == (2.0, 102.0, 202.0, 302.0)
    got = [r[0] for r in df.orderBy("x").select(fit.assign("x")).collect()]
    assert got == sorted(got) and set(got) == {0, 1, 2, 3}
