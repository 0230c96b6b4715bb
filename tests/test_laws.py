"""Identities the queries must satisfy on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from brewstat.plans import approx, attribution, demand, marts, quality, retention, rfm
from brewstat.plans.workspace import Workspace
from tests.conftest import data_root

ROOT = "sf0.01"


def test_ingest_counts_add_up(spark):
    rows = {r.table_name: r for r in quality.ingest_raw_sources(spark, data_root(ROOT)).collect()}
    assert len(rows) == 12
    for r in rows.values():
        assert r.rows_kept + r.rows_quarantined == r.rows_distinct <= r.rows_read
        assert r.rows_quarantined == 0
    repeated = {name for name, r in rows.items() if r.rows_read > r.rows_distinct}
    assert repeated <= {"payments", "shop_order_lines", "marketing_touchpoints"}


def test_lifecycle_invariants_hold(spark):
    assert all(r.violations == 0 for r in quality.lifecycle_violations(spark, data_root(ROOT)).collect())


def test_amortised_revenue_equals_collected_cash(spark):
    root = data_root(ROOT)
    revenue = marts.amortize_revenue(spark, root).agg(F.sum("recognized_revenue_eur")).first()[0]
    cash = marts.stage_payments(spark, root).where("is_collected").agg(F.sum("amount_eur")).first()[0]
    assert math.isclose(revenue, cash, rel_tol=1e-4)


def test_order_grain_inflation(spark):
    r = marts.order_grain_check(spark, data_root(ROOT)).first()
    assert math.isclose(r.line_revenue, r.dedup_order_revenue) and r.inflation_factor >= 1


def test_credit_models_sum_to_100_and_markov_matches_conversions(spark):
    root = data_root(ROOT)
    sums = attribution.heuristic_attribution(spark, root).groupBy("model").agg(F.sum("credit").alias("s")).collect()
    assert all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in sums)
    markov = attribution.markov_removal_credit(spark, root)
    assert math.isclose(markov.agg(F.sum("markov_credit")).first()[0], 100.0, rel_tol=1e-9)
    paths = attribution.journey_paths(spark, root).agg(F.avg(F.col("converts").cast("double"))).first()[0]
    assert math.isclose(markov.first().p, paths, rel_tol=1e-6)
    trans = attribution.markov_transitions(spark, root).groupBy("src").agg(F.sum("p").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in trans)


def test_reliable_curves_never_rise(spark):
    curve = retention.reliable_retention_curve(spark, data_root(ROOT)).collect()
    by = {}
    for r in curve:
        by.setdefault(r.acquisition_channel, {})[r.age] = r.retention
    for ages in by.values():
        values = [ages[a] for a in sorted(ages)]
        assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_segments_cover_every_buyer(spark):
    root = data_root(ROOT)
    n = rfm.rfm_scores(spark, root).count()
    seg = rfm.rfm_segments(spark, root).collect()
    assert sum(r.customers for r in seg) == n
    assert math.isclose(sum(r.customer_share for r in seg), 1.0, rel_tol=1e-9)


def test_approximate_buyers_are_exact_when_small(spark):
    root = data_root(ROOT)
    ws = Workspace.of(spark, root)
    exact = {r.month: r.n for r in ws.shop_orders.groupBy(F.col("order_month").alias("month")).agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    for r in approx.approx_monthly_buyers(spark, root).collect():
        truth = exact.get(r.month, 0)
        assert r.buyers == truth if truth < 100 else abs(r.buyers - truth) <= 0.05 * truth


def test_approximate_quantiles_are_group_values_near_rank(spark):
    root = data_root(ROOT)
    ws = Workspace.of(spark, root)
    amounts = ws.lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("v"))
    orders = ws.shop_orders.join(amounts, "order_id", "left").select(
        F.col("order_month").alias("month"), "sales_channel", F.coalesce("v", F.lit(0.0)).alias("v"))
    values = {}
    for r in orders.collect():
        values.setdefault((r.month, r.sales_channel), []).append(r.v)
    for r in approx.approx_order_value_quantiles(spark, root).collect():
        vals = sorted(values[(r.month, r.sales_channel)])
        assert r.orders == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            slack = max(1, math.ceil(0.01 * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
