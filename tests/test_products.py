"""Returns and baskets against the same questions in SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from tillroll import jobs
from tillroll.operators.ranking import running_totals
from tillroll.plans import products


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returns_match_the_last_purchase(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert assert_same(jobs.match_returns_to_purchases(spark, tables), tables,
                       products.MATCH_RETURNS_TO_PURCHASES_SQL, ["file_name", "line_no"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert assert_same(jobs.products_bought_together(spark, tables), tables,
                       products.PRODUCTS_BOUGHT_TOGETHER_SQL, ["product_a", "product_b"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_by_revenue(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert assert_same(jobs.products_by_revenue(spark, tables), tables,
                       products.PRODUCTS_BY_REVENUE_SQL, ["stock_code"])


def test_running_totals_cross_ranges(spark):
    rows = running_totals(spark.range(1000).repartition(7), [F.desc("id")], "place", {"so_far": "id"}).collect()
    for r in rows:
        assert r.place == 1000 - r.id and r.so_far == sum(range(r.id, 1000))
