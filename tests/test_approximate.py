"""Approximate counts stay within their stated error of the exact counts."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import approximate, journeys, reports


@pytest.fixture(scope="module")
def ev(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/shop_events.parquet")


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.02 * exact, 2)


def test_distinct_entities(ev):
    est = approximate.approx_distinct_entity_counts(ev).first().asDict()
    exact = journeys.distinct_entity_counts(ev).first().asDict()
    assert est.keys() == exact.keys()
    assert all(close(est[k], exact[k]) for k in exact)


def test_daily_active_users(ev):
    est = {r.event_date: r.users for r in approximate.approx_daily_active_users(ev).collect()}
    exact = {r.d: r.u for r in ev.groupBy(F.to_date("event_time").alias("d")).agg(F.count_distinct("user_id").alias("u")).collect()}
    assert est.keys() == exact.keys()
    assert all(close(est[d], exact[d]) for d in exact)


def test_avg_purchases(ev):
    est = approximate.approx_avg_purchases_per_customer(ev).first()
    exact = reports.avg_purchases_per_customer(ev).first()
    assert close(est.purchase_sessions, exact.purchase_sessions)
    assert close(est.customers, exact.customers)


def test_top_products_are_the_true_ones(ev):
    bought = ev.where("event_type = 'purchase'").groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    exact = sorted((-r.c, r.product_id) for r in bought.collect())[:10]
    top = approximate.approx_top_purchased_products(ev, 10).collect()
    assert [(-r.purchase_count, r.product_id) for r in top] == exact


def test_equally_sold_products_are_not_lost(spark):
    ev = spark.range(3000).selectExpr("'purchase' AS event_type", "id AS product_id").coalesce(1)
    top = approximate.approx_top_purchased_products(ev, 10)
    assert [tuple(r) for r in top.collect()] == [(i, 1) for i in range(10)]
    assert "Python" not in top._jdf.queryExecution().toString()
