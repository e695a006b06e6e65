"""Boosted-tree classifiers: a separable fixture and the prediction jobs' laws."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.models import fit_classifier, holdout_fit, predict, save_model
from tillroll.plans import next_purchase, rfm
from tillroll.session import durable
from tillroll.sources.tables import read_invoice_lines


def test_separable_classes_are_learned(spark):
    df = spark.createDataFrame([(i, float(i), i // 30) for i in range(90)],
                               "id long, x double, label int")
    model = fit_classifier(df, ["x"], "label", max_iter=5)
    out = predict(model, df, "pred")
    acc = out.select(F.avg((F.col("label") == F.col("pred")).cast("double"))).first()[0]
    assert acc > 0.9


def test_holdout_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(i, float(i % 17), i % 3) for i in range(200)],
                               "id long, x double, label int")
    res = holdout_fit(df, "id", ["x"], "label", "pred", 0.2, 44, max_iter=3)
    rows = res.predictions.collect()
    assert len(rows) == 200 and len({r.id for r in rows}) == 200
    assert {r.split for r in rows} == {"train", "test"}
    assert {r.split for r in res.accuracy.collect()} == {"train", "test"}


def _check_prediction(rows, label, pred):
    train = [r for r in rows if r.split == "train"]
    share = max(Counter(getattr(r, label) for r in train).values()) / len(train)
    acc = sum(getattr(r, label) == getattr(r, pred) for r in train) / len(train)
    assert acc > share
    assert {getattr(r, pred) for r in rows} <= {0, 1, 2}


def test_lifetime_value_prediction(spark, sf001):
    rows = jobs.lifetime_value_prediction(spark, sf001).collect()
    trimmed = {r.customer_id for r in jobs.trim_outliers(spark, sf001).collect()}
    assert {r.customer_id for r in rows} == trimmed
    _check_prediction(rows, "ltv_cluster", "predicted_cluster")
    tables = {t.name for t in spark.catalog.listTables("tillroll")}
    assert {"ltv_accuracy", "ltv_report", "ltv_label_correlations"} <= tables


def test_next_purchase_prediction(spark, sf001):
    rows = jobs.next_purchase_prediction(spark, sf001).collect()
    cad = {r.customer_id for r in jobs.purchase_cadence(spark, sf001).collect()}
    assert {r.customer_id for r in rows} == cad
    _check_prediction(rows, "next_purchase_class", "predicted_class")


def test_scoring_uses_the_registered_model(spark, sf001):
    first = jobs.score_current_customers_ltv(spark, sf001)
    registry = spark.table("tillroll.ltv_models").filter(F.col("trained_on") == sf001).count()
    second = jobs.score_current_customers_ltv(spark, sf001)
    assert spark.table("tillroll.ltv_models").filter(F.col("trained_on") == sf001).count() == registry
    a = {r.customer_id: r.predicted_cluster for r in first.collect()}
    b = {r.customer_id: r.predicted_cluster for r in second.collect()}
    assert a == b and a
    assert set(a.values()) <= {0, 1, 2}


def test_saved_tiers_equal_those_of_the_training_table(spark, sf001):
    features = durable(next_purchase.history_features(read_invoice_lines(spark, sf001)))
    fits = rfm.fit_rfm_tiers(features)
    stage = PipelineModel([rfm.tier_stage(fits)])
    path = save_model(stage, tempfile.mkdtemp(prefix="models-"), "tiers")
    odd = features.limit(1).select("customer_id", "last_purchase_ts", F.lit(None).cast("bigint").alias("recency"),
                                   "frequency", "revenue")
    features = features.unionByName(odd)
    want = next_purchase.segment_indicators(rfm.assign_rfm_tiers(features, fits))
    got = PipelineModel.load(path).transform(features).select(*want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_regular_customers_are_scored_with_the_saved_model(spark, sf001):
    rows = jobs.score_current_customers_next_purchase(spark, sf001).collect()
    lines = [(r.customer_id, r.invoice_ts) for r in read_invoice_lines(spark, sf001).filter(
        "country = 'United Kingdom' AND customer_id IS NOT NULL").collect()]
    last = max(ts for _, ts in lines)
    assert (last.month, last.day) == (12, 9)  # so the window starts on 10 June
    days = {}
    for customer, ts in lines:
        if ts >= datetime(last.year, 6, 10):
            days.setdefault(customer, set()).add(ts.date())
    assert {r.customer_id for r in rows} == {c for c, own in days.items() if len(own) >= 4}
    for r in rows:
        own = sorted(days[r.customer_id])
        assert (r.day_diff, r.day_diff3) == ((own[-1] - own[-2]).days, (own[-1] - own[-4]).days)
        assert r.predicted_class in (0, 1, 2)
    again = jobs.score_current_customers_next_purchase(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_backtest_sees_nothing_of_the_tested_horizon(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    found = {r.customer_id: r for r in next_purchase.backtest(lines).collect()}
    actual = {r.customer_id: r for r in jobs.next_purchase_dataset(spark, sf001).collect()}
    assert {c: r.next_purchase_class for c, r in found.items()} == {
        c: r.next_purchase_class for c, r in actual.items()}
    assert all(r.baseline_class == (2 if actual[c].day_diff <= 20 else 1 if actual[c].day_diff <= 50 else 0)
               for c, r in found.items())
    # The same customers without anything they bought later.
    cut = {r.customer_id: r for r in next_purchase.backtest(lines.filter("invoice_ts < '2011-09-01'")).collect()}
    assert {c: r.predicted_class for c, r in cut.items()} == {c: r.predicted_class for c, r in found.items()}
    assert {r.next_purchase_class for r in cut.values()} == {0}
