"""Catalogue audit, acquisition cost by group and small inputs without a denominator, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewstat.operators import attribution, catalogue, economics, timeseries
from brewstat.plans import attribution as queries
from brewstat.plans import marts
from tests.conftest import data_root

D = dt.date


def test_broken_sku_chains_are_named(spark):
    day = D(2024, 3, 10)
    rows = [("A1", "a", "A2", day), ("A2", "a", None, None), ("B1", "b", "gone", day), ("B2", "b", "", None),
            ("C1", "c", "C2", day), ("C2", "c", "C3", day), ("C3", "c", "C2", None),
            ("D1", "d", "D3", day), ("D2", "d", "D3", None), ("D3", "d", None, None),
            ("E1", "e", "E2", day), ("E2", None, None, None), ("F1", None, "F2", None), ("F2", None, None, None),
            ("G1", "g", "G1", day)]
    products = spark.createDataFrame([(*r, D(2024, 3, 15)) for r in rows],
                                     "product_sku string, flavor string, replaced_by_sku string, discontinue_date date, launch_date date")
    got = {r.product_sku: (r.replaced_by_sku, r.fault, r.days_off_sale) for r in catalogue.sku_chain_audit(products).collect()}
    assert got == {
        "A1": ("A2", None, 4), "B1": ("gone", "missing", None), "B2": ("", "missing", None), "C1": ("C2", "cycle", 4),
        "C2": ("C3", "cycle", 4), "C3": ("C2", "cycle", None), "D1": ("D3", "shared", 4), "D2": ("D3", "shared", None),
        "E1": ("E2", "other_flavour", 4), "F1": ("F2", None, None), "G1": ("G1", "cycle", 4)}


def test_every_product_has_its_chain_when_no_link_is_broken(spark):
    root = data_root("sf0.01")
    assert marts.sku_chain_audit(spark, root).where("fault IS NOT NULL").count() == 0
    assert marts.sku_continuity(spark, root).select("product_sku").distinct().count() == \
        spark.read.parquet(f"{root}/products.parquet").count()


def test_regions_add_up_to_their_channel(spark):
    root = data_root("sf0.01")
    regions = queries.cac_ltv_by_region(spark, root)
    got = {r.channel: (r.s, r.c) for r in regions.groupBy("channel").agg(F.sum("spend_eur").alias("s"), F.sum("conversions").alias("c")).collect()}
    want = {r.channel: (r.channel_spend, r.conversions) for r in queries.cac_by_channel(spark, root).where("model = 'linear'").collect()}
    assert set(want) <= set(got)
    for channel, pair in want.items():
        assert got[channel] == pytest.approx(pair)
    rows = regions.collect()
    assert len({(r.channel, r.region) for r in rows}) == len(rows) and {"no_store", "unidentified"} < {r.region for r in rows}
    assert all((r.ratio is None) == (r.ltv_12 is None or r.cac_eur is None) for r in rows)


@pytest.fixture
def window(spark):
    # Person P subscribes after the touches a and b and sees c later; Q never converts.
    at = [D(2024, m, 5) for m in (1, 2, 4)]
    rows = [("1", "P", "a", at[0], True, False, True, True, 1 / 3, 10.0), ("2", "P", "b", at[1], False, False, True, True, 1 / 3, 20.0),
            ("3", "P", "c", at[2], False, True, False, True, 1 / 3, 5.0), ("4", "Q", "a", at[2], True, True, False, False, 1.0, 30.0),
            ("5", None, "a", at[1], False, False, False, False, None, 7.0)]
    return spark.createDataFrame(rows, "touchpoint_id string, customer_key string, channel string, touchpoint_date date, "
                                 "is_first_touch boolean, is_last_touch boolean, is_pre_conversion boolean, converted boolean, "
                                 "linear_credit double, weighted_cost_eur double").withColumn("touchpoint_at", F.col("touchpoint_date"))


def test_late_touches_take_no_credit_once_ranks_are_renewed(spark, window):
    rows = attribution.late_touch_effect(window, attribution.heuristic_credit(window)).collect()
    got = {(r.model, r.channel): (round(r.credit, 9), round(r.reranked_credit, 9)) for r in rows}
    assert got == {("first_touch", "a"): (100, 100), ("first_touch", "b"): (0, 0), ("last_touch", "a"): (0, 0),
                   ("last_touch", "b"): (0, 100), ("linear", "a"): (50, 50), ("linear", "b"): (50, 50)}


def test_budget_steps_fill_months_without_touches(spark, window):
    gap = spark.createDataFrame([(1,)], "attributed long")
    monthly = attribution.monthly_cost(window, gap)
    got = sorted((r.channel, r.month.month, r.spend_eur, r.conversions) for r in monthly.collect())
    assert got == [("a", 1, 10, 0.5), ("a", 2, 7, 0), ("a", 3, 0, 0), ("a", 4, 30, 0), ("b", 2, 20, 0.5), ("c", 4, 5, 0)]
    steps = {(r.channel, r.budget_step): tuple(r)[2:] for r in attribution.marginal_cac(monthly).collect()}
    assert steps["a", 1] == (1, 0, 0, None, None) and steps["a", 3] == (1, 10, 0.5, 20, 6) and steps["a", 4][-2:] == (None, None)


def test_creators_of_the_feeds_share_the_channel(spark):
    root = data_root("sf0.01")
    rows = queries.creator_audit(spark, root).collect()
    assert rows and all(0 <= (r.retention_12 or 0) <= 1 and r.mature_persons <= r.persons for r in rows)
    channel = queries.cac_by_channel(spark, root).where("model = 'linear' AND channel = 'influencer_code'").first()
    assert sum(r.conversions for r in rows) <= channel.conversions * (1 + 1e-9)


def test_missing_denominators_give_null(spark):
    ltv = spark.createDataFrame([("a", 0.0, 0.0, 3.0), ("b", 90.0, 9.0, 10.0)],
                                "acquisition_channel string, projected_ltv double, arpu double, expected_months double")
    drivers = economics.ltv_drivers(ltv).first()
    assert (drivers.best_channel, drivers.worst_channel, drivers.arpu_part) == ("b", "a", None)
    cross = spark.createDataFrame([("a", 0.0, 5.0, "review")], "channel string, projected_ltv double, loaded_cac double, verdict string")
    assert {r.break_even_margin for r in economics.margin_sensitivity(cross).collect()} == {None}
    weekend = spark.createDataFrame([(D(2024, 1, 6), 5.0), (D(2024, 1, 14), 5.0)], "ds date, value double")
    assert {r.weekend_ratio for r in timeseries.weekday_profile(weekend).collect()} == {None}
    month = spark.createDataFrame([(D(2024, 1, 1), 5.0, 10.0, True, 1)], "month_start date, collected_eur double, "
                                  "contracted_mrr_eur double, is_active_eom boolean, payments_collected long")
    assert [(r.cash_to_mrr, r.neighbour_mean) for r in timeseries.payment_gap(month).collect()] == [(0.5, None)]
