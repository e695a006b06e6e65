"""One-dimensional k-means as Spark aggregates.

Every tiering in the library clusters a single numeric column (days, line
counts, money).  For one column, Lloyd's algorithm needs only the distinct
values and their multiplicities, so the input is first reduced to
``(feature, value, weight)`` rows and persisted; each iteration is then a
single aggregate over that small table that returns ``k`` sums per problem to
the Spark driver.  Several problems -- the three RFM features, or every ``k`` of an
elbow sweep -- are solved in the same passes.

Assignment uses the midpoints between adjacent sorted centres, with a value
on a midpoint going to the lower centre.  That makes the final labelling a
plain column expression with literal boundaries: no join, no UDF, and the
cluster ids already ascend with the centres.

Each iteration is a Spark job, so the centres are first brought close to
their final place on a bounded summary of the data, as MLlib's k-means
initialisation does with its candidate set: the distinct values themselves
when there are at most ``SUMMARY_LIMIT`` of them, else weighted buckets on
a sign-preserving log scale (a few thousand at most, whatever the data
size).  Lloyd's algorithm runs on that summary in the Spark driver, starting from
the summary points at quantiles ``(2i + 1) / 2k``; the exact Spark
iterations then continue from its centres until a fixed point, usually
after one or two passes.

A cluster that empties is re-seeded at the farthest member of the cluster
with the largest squared error, so a result always has ``min(k, d)``
non-empty clusters for ``d`` distinct values.  Iteration stops at a fixed
point, where every centre is the mean of its members.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ITER = 300
# Bucket width on the asinh scale: a thousandth of large values, and single whole numbers
# below a thousand.  Doubles span some 1.4 million buckets; real features a few thousand.
BUCKET_WIDTH = 0.001


@dataclass(frozen=True)
class Clustering:
    """A fitted 1-D clustering: ascending centres of non-empty clusters."""

    feature: str
    k: int
    centres: tuple[float, ...]
    sizes: tuple[int, ...] = ()
    sse: tuple[float, ...] = ()
    iterations: int = 0

    @property
    def boundaries(self) -> tuple[float, ...]:
        c = self.centres
        return tuple((c[i] + c[i + 1]) / 2.0 for i in range(len(c) - 1))

    def assign(self, value: str | Column) -> Column:
        """Cluster id (0 = lowest centre) of ``value`` as an int column."""
        v = F.col(value) if isinstance(value, str) else value
        expr = F.lit(0)
        for b in self.boundaries:
            expr = expr + (v > F.lit(b)).cast("int")
        return F.when(v.isNull(), F.lit(None)).otherwise(expr).cast("int")


def _assign_expr(value: Column, centres: Sequence[float]) -> Column:
    expr = F.lit(0)
    for i in range(len(centres) - 1):
        expr = expr + (value > F.lit((centres[i] + centres[i + 1]) / 2.0)).cast("int")
    return expr


def reduce_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long table ``(feature, value, weight)`` of distinct non-null values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("fv")).select("fv.feature", "fv.value")
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("weight")))


def _summaries(reduced: DataFrame, features: Sequence[str]) -> tuple[dict, dict]:
    """Per feature: the number of distinct values and a bounded weighted summary.

    The summary is ``(points, weights)``: the weighted means of log-scale buckets.
    """
    v, w = F.col("value"), F.col("weight")
    rows = (reduced.groupBy("feature", F.floor(F.asinh(v) / F.lit(BUCKET_WIDTH)).alias("b"))
            .agg(F.count(F.lit(1)).alias("d"), F.sum(w).alias("n"), F.sum(v * w).alias("s"))
            .collect())
    distinct = {f: sum(r.d for r in rows if r.feature == f) for f in features}
    out: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for f in features:
        pts = sorted((r.s / r.n, float(r.n)) for r in rows if r.feature == f)
        out[f] = (np.array([p for p, _ in pts]), np.array([n for _, n in pts]))
    return distinct, out


def _local_lloyd(points: np.ndarray, weights: np.ndarray, k: int,
                 max_iter: int = 1000) -> list[float]:
    """Weighted 1-D Lloyd iterations on a small sorted summary, in the Spark driver."""
    n = len(points)
    target = min(k, n)
    if target == 0:
        return []
    ranks = [min(n - 1, int((2 * i + 1) * n / (2 * target))) for i in range(target)]
    centres = sorted(set(float(points[r]) for r in ranks))
    for _ in range(max_iter):
        bounds = [(centres[i] + centres[i + 1]) / 2.0 for i in range(len(centres) - 1)]
        label = np.searchsorted(np.array(bounds), points, side="left")
        st = {}
        for c in range(len(centres)):
            m = label == c
            if m.any():
                pw, ww = points[m], weights[m]
                tot = float(ww.sum())
                mean = float((pw * ww).sum() / tot)
                st[c] = (tot, mean * tot, float((ww * (pw - mean) ** 2).sum()),
                         float(pw.min()), float(pw.max()))
        new = _update(centres, st, target)
        if _same(new, centres):
            return new
        centres = new
    return centres


def _labelled(reduced: DataFrame, problems, centres, active) -> DataFrame:
    """Rows ``(value, weight, p, c, centre)`` for every active problem ``p``."""
    v = F.col("value")
    pairs = []
    for p in active:
        f = problems[p][0]
        pairs.append(F.when(F.col("feature") == f, F.struct(
            F.lit(p).alias("p"), _assign_expr(v, centres[p]).alias("c"),
            F.array(*[F.lit(float(x)) for x in centres[p]]).alias("cs"))))
    exploded = reduced.select(
        "value", "weight",
        F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("pc"))
    return exploded.select("value", "weight", "pc.p", "pc.c",
                           F.element_at("pc.cs", F.col("pc.c") + 1).alias("centre"))


def _cluster_stats(reduced: DataFrame, problems, centres, active) -> dict:
    """Per (problem, cluster): weight, sum, squared error, min and max member."""
    v, w = F.col("value"), F.col("weight")
    rows = (_labelled(reduced, problems, centres, active).groupBy("p", "c").agg(
        F.sum(w).alias("n"), F.sum(v * w).alias("s"),
        F.sum(w * (v - F.col("centre")) * (v - F.col("centre"))).alias("sse"),
        F.min(v).alias("lo"), F.max(v).alias("hi")).collect())
    stats: dict[int, dict[int, tuple]] = {}
    for r in rows:
        stats.setdefault(r.p, {})[r.c] = (int(r.n), float(r.s), float(r.sse), r.lo, r.hi)
    return stats


def _update(centres: list[float], st: dict, target: int) -> list[float]:
    """New centres: member means, plus re-seeds for clusters that emptied."""
    new = set()
    splittable = []
    for c in range(len(centres)):
        if c in st:
            n, s, sse, lo, hi = st[c]
            mean = s / n
            new.add(mean)
            if hi > lo:
                splittable.append((sse, lo, hi, mean))
    splittable.sort(reverse=True)
    for sse, lo, hi, mean in splittable:
        if len(new) >= target:
            break
        # Re-seed at the member farthest from the widest cluster's centre.
        new.add(lo if (mean - lo) >= (hi - mean) else hi)
    return sorted(new)


def _same(a: list[float], b: list[float]) -> bool:
    return len(a) == len(b) and all(
        abs(x - y) <= 1e-12 * max(1.0, abs(x)) for x, y in zip(a, b))


def fit_kmeans_1d(df: DataFrame, problems: Sequence[tuple[str, int]],
                  max_iter: int = DEFAULT_MAX_ITER) -> list[Clustering]:
    """Fit one clustering per ``(column, k)`` problem over the columns of ``df``.

    Nulls are ignored.  Returns clusterings in the order of ``problems``; a
    column with no values gets an empty clustering.
    """
    problems = [(f, int(k)) for f, k in problems]
    reduced = reduce_values(df, sorted({f for f, _ in problems})).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        distinct, summaries = _summaries(reduced, sorted({f for f, _ in problems}))
        target = [min(k, distinct[f]) for f, k in problems]
        centres = [_local_lloyd(*summaries[f], k) if target[p] else []
                   for p, (f, k) in enumerate(problems)]
        active = [p for p in range(len(problems)) if target[p] > 0]
        iterations = [0] * len(problems)
        final: dict[int, dict] = {}
        for _ in range(max_iter):
            if not active:
                break
            stats = _cluster_stats(reduced, problems, centres, active)
            still = []
            for p in active:
                st = stats.get(p, {})
                new = _update(centres[p], st, target[p])
                iterations[p] += 1
                if _same(new, centres[p]) and len(st) == len(centres[p]):
                    final[p] = st  # a fixed point: these are its statistics
                else:
                    still.append(p)
                    centres[p] = new
            active = still
        if active:
            raise RuntimeError(f"no fixed point after {max_iter} passes: "
                               f"{[problems[p] for p in active]}")
        out = []
        for p, (f, k) in enumerate(problems):
            st = final.get(p, {})
            keep = [c for c in range(len(centres[p])) if c in st]
            out.append(Clustering(
                f, k, tuple(centres[p][c] for c in keep),
                tuple(st[c][0] for c in keep), tuple(st[c][2] for c in keep), iterations[p]))
        return out
    finally:
        reduced.unpersist()


def elbow(df: DataFrame, column: str, ks: Sequence[int] = range(1, 10),
          max_iter: int = DEFAULT_MAX_ITER) -> list[Clustering]:
    """Clusterings of one column for each ``k`` in ``ks``, fitted in shared passes."""
    return fit_kmeans_1d(df, [(column, k) for k in ks], max_iter)


def fit_kmeans_mllib(df: DataFrame, column: str, k: int, seed: int = 1,
                     max_iter: int = 100) -> Clustering:
    """Alternative fit with MLlib's ``KMeans`` (k-means|| start, distributed Lloyd).

    For columns with very many distinct values.  Centres come back sorted, so
    :meth:`Clustering.assign` numbers clusters by centre as the default method
    does; MLlib may return fewer than ``k`` centres when values are few.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=[column], outputCol="_x").transform(
        df.select(F.col(column).cast("double").alias(column)).filter(F.col(column).isNotNull()))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_x").fit(points)
    centres = tuple(sorted({float(c[0]) for c in model.clusterCenters()}))
    return Clustering(column, k, centres)
