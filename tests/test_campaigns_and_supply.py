"""Stockout alerts, purchase planning, campaign lists, failed charges and attribution by campaign."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from brewstat.operators import attribution as a
from brewstat.operators import campaigns, demand, retention, staging
from brewstat.plans import attribution, campaigns as campaign_plans, demand as demand_plans, retention as retention_plans
from brewstat.sources.raw import RAW_SCHEMAS
from tests.conftest import data_root

D, TS = dt.date, dt.datetime
GRID = "flavor string, day date, alive boolean, shop_lines bigint, shop_units bigint, shop_eur double, sub_units bigint"


def grid_of(spark, silent, days=120, start=D(2024, 1, 1), flavor="f"):
    """``flavor`` sells 5 lines a day but on the ``silent`` days; g sells 50 every day."""
    rows = []
    for k in range(days):
        day, sold = start + dt.timedelta(days=k), 0 if k in silent else 5
        rows += [(flavor, day, True, sold, sold, 2.0 * sold, 3), ("g", day, True, 50, 50, 50.0, 30)]
    return spark.createDataFrame(rows, GRID)


def test_alert_comes_on_the_first_day_that_chance_cannot_explain(spark):
    alert = demand.stockout_alerts(grid_of(spark, range(50, 60))).collect()
    # Five lines a day are expected: twenty are reached on the fourth silent day.
    assert [(r.flavor, r.run_start, r.alert_date, r.days_to_alert, r.sub_units, r.run_end) for r in alert] == [
        ("f", D(2024, 2, 20), D(2024, 2, 23), 3, 12, D(2024, 2, 29))]
    assert math.isclose(alert[0].expected_lines, 20.0)


def test_alert_needs_no_later_days_and_leaves_the_end_open(spark):
    alert = demand.stockout_alerts(grid_of(spark, range(50, 60), days=54)).collect()
    assert [(r.alert_date, r.run_end) for r in alert] == [(D(2024, 2, 23), None)]
    assert demand.stockout_alerts(grid_of(spark, range(10, 20))).count() == 0  # only ten days to compare with


def test_closed_season_is_not_alive(spark):
    # Silent all February (days 31 to 59), which is then a closed season of the seasonal flavour only.
    seasonal = demand.in_season(grid_of(spark, range(31, 60), flavor="seasonal_x"))
    closed = seasonal.where(~F.col("alive")).agg(F.min("day"), F.max("day"), F.count("*")).first()
    assert tuple(closed) == (D(2024, 2, 1), D(2024, 2, 29), 29)
    assert demand.in_season(grid_of(spark, range(31, 60))).where(~F.col("alive")).count() == 0


def test_lost_sales_return_to_their_own_month_and_set_the_purchase(spark):
    grid = grid_of(spark, range(55, 65))  # 25 February to 5 March
    tests = demand.run_tests(grid, demand.zero_runs(grid))
    monthly = demand.corrected_monthly_demand(grid, demand.impute_lost_sales(grid, tests))
    rows = {(r.flavor, r.month.month): r for r in monthly.collect()}
    assert rows["f", 2].observed_units == 24 * 5 + 29 * 3 and math.isclose(rows["f", 2].lost_units, 25)
    assert math.isclose(rows["f", 3].lost_units, 25) and math.isclose(rows["f", 3].lost_eur, 50)
    assert not rows["f", 1].has_stockout and not rows["g", 2].has_stockout and rows["f", 3].has_stockout
    plan = {r.flavor: r for r in demand.purchase_plan(grid, monthly, months=3).collect()}["f"]
    # February, March and April with 8 units a day.
    assert (plan.months, plan.peak_month) == (3, D(2024, 3, 1))
    assert math.isclose(plan.mean_units, (29 * 8 + 31 * 8 + 29 * 8) / 3) and math.isclose(plan.peak_units, 248)


def test_detection_score(spark):
    log = spark.createDataFrame([
        ("1", "A", "f", TS(2024, 1, 10), TS(2024, 1, 19), 20), ("2", "B", "f", TS(2024, 1, 10), TS(2024, 1, 18), 5),
        ("3", "A", "f", TS(2024, 5, 1), TS(2024, 5, 9), 4)],
        "stockout_id string, warehouse_id string, flavor string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "lost_lines bigint")
    found = spark.createDataFrame([("f", D(2024, 1, 10), D(2024, 1, 20), 30.0), ("g", D(2024, 1, 10), D(2024, 1, 20), 9.0)],
                                  "flavor string, run_start date, run_end date, expected_lines double")
    score = {(r.flavor, r.status): r for r in demand.score_detection(found, demand.known_stockouts(log)).collect()}
    assert set(score) == {("f", "true_positive"), ("f", "miss"), ("g", "false_positive")}
    hit = score["f", "true_positive"]
    assert (hit.lost_lines, hit.days_error) == (25, 1) and math.isclose(hit.size_error, 0.2)


def test_failed_charges_end_with_a_retry_a_cancellation_or_stay_open(spark):
    def event(n, sub, kind, day):
        return (f"E{n}", sub, kind, TS(2024, 3, day), None, None)

    events = staging.stage_subscription_events(spark.createDataFrame([
        event(1, "S1", "payment_failed", 1), event(2, "S1", "payment_failed", 1), event(3, "S1", "payment_retried_ok", 1),
        event(4, "S1", "payment_failed", 5), event(5, "S1", "payment_failed", 9),
        event(6, "S2", "payment_retried_ok", 2), event(7, "S2", "payment_failed", 4)], RAW_SCHEMAS["subscription_events"]))
    subs = spark.createDataFrame([("S1", "P1", "classic", D(2024, 3, 12), True), ("S2", "P2", "classic", D(2024, 3, 4), False)],
                                 "subscription_id string, customer_key string, tier string, cancel_date date, "
                                 "is_involuntary_churn boolean")
    state = spark.createDataFrame([("S1", D(2024, 3, 1), "monthly")],
                                  "subscription_id string, month_start date, plan_at_month string")
    prices = spark.createDataFrame([("classic", "monthly", 20.0)], "tier string, plan string, monthly_price_eur double")
    cases = campaigns.payment_recovery(events, subs, state, prices).orderBy("subscription_id", "failed_date").collect()
    assert [(r.subscription_id, r.case_number, r.outcome, r.days_to_outcome, r.monthly_price_eur) for r in cases] == [
        ("S1", 1, "recovered", 0, 20.0), ("S1", 2, "open", None, 20.0), ("S1", 3, "payment_churn", 3, 20.0),
        ("S2", 1, "other_churn", 0, 0.0)]


def test_outage_is_measured_against_pooled_controls(spark):
    def touches(channel, day, n, flagged):
        return [(channel, day, k < flagged) for k in range(n)]

    inside, outside = D(2025, 2, 1), D(2025, 8, 1)
    rows = touches("paid", inside, 10, 1) + touches("paid", outside, 10, 5) + touches("a", inside, 30, 15)
    rows += touches("a", outside, 10, 5) + touches("b", inside, 10, 1)
    out = {r.channel: r for r in a.outage_effect(spark.createDataFrame(
        rows, "channel string, touchpoint_date date, is_resolved_to_conversion boolean"),
        "2025-01-15", "2025-06-30", ("a", "b")).collect()}
    assert math.isclose(out["paid"].change, -0.8) and out["b"].change is None and out["b"].rate_outside is None
    assert math.isclose(out["paid"].control_change, 0.4 / 0.5 - 1) and not out["paid"].is_control


def test_apparent_cac_drop_without_months_is_one_empty_row(spark):
    schema = "month date, apparent_cac double, first_subscriptions bigint, is_censored boolean, touches bigint"
    months = [(D(2026, 1, 1), 10.0, 1, False, 2), (D(2026, 2, 1), 20.0, 9, False, 2), (D(2026, 3, 1), 99.0, 1, False, 0),
              (D(2026, 8, 1), 6.0, 1, True, 2), (D(2026, 9, 1), None, 0, True, 2)]
    row = a.apparent_cac_drop(spark.createDataFrame(months, schema), "2026-01-01", "2026-04-01").first()
    assert tuple(row)[:5] == (D(2026, 8, 1), 6.0, True, 2, 15.0) and math.isclose(row.change, -0.6)
    assert tuple(a.apparent_cac_drop(spark.createDataFrame([], schema), "2026-01-01", "2026-04-01").first()) == (
        None, None, None, 0, None, None)


def test_start_years_are_compared_at_equal_age(spark):
    rows = []
    for year, price in ((2022, 10.0), (2023, 12.0)):
        for s in range(10):
            for k in range(12 * (2024 - year) + 1):
                rows.append(("c", f"{year}-{s}", D(year, 1, 1), D(year + k // 12, k % 12 + 1, 1), k, True, price))
    panel = spark.createDataFrame(rows, "channel string, subscription_id string, cohort_month date, month_start date, "
                                        "months_since_start int, is_active_eom boolean, recognized_revenue_eur double")
    old, new = retention.ltv_by_start_year(panel, "channel").orderBy("start_year").collect()
    assert (old.subscriptions, old.arpu, old.ltv_6, old.ltv_12, old.ltv_24, old.drift_12) == (10, 10, 60, 120, 240, None)
    assert (new.ltv_12, new.ltv_24) == (144, None) and math.isclose(new.drift_12, 0.2)
    # Nobody leaves: the curve falls only behind its last age, by the least hazard.
    assert math.isclose(new.projected_ltv, 12 * (13 + sum(0.999 ** k for k in range(1, 24))))


def test_campaigns_add_up_to_their_channels(spark):
    root = data_root("sf0.01")
    sums = attribution.campaign_cac(spark, root).groupBy("model", "channel").agg(
        *[F.sum(c).alias(c) for c in ("conversions", "identified_spend", "campaign_spend")]).collect()
    channels = {(r.model, r.channel): r for r in attribution.cac_by_channel(spark, root).collect()}
    assert len(sums) == 3 * len({r.channel for r in sums})
    for r in sums:
        c = channels[r.model, r.channel]
        assert (r.conversions, r.identified_spend, r.campaign_spend) == pytest.approx(
            (c.conversions, c.identified_spend, c.channel_spend))


def test_gap_and_journeys_add_up(spark):
    root = data_root("sf0.01")
    per = attribution.attribution_gap_by_channel(spark, root).agg(F.sum("total_cost"), F.sum("orphan_cost")).first()
    gap = attribution.attribution_gap(spark, root).first()
    assert tuple(per) == pytest.approx((gap.total_cost, gap.gap_cost))
    paths = attribution.journey_paths(spark, root).groupBy("path_length").agg(
        F.count("*").alias("persons"), F.count_if("converts").alias("converting"))
    lengths = attribution.journey_lengths(spark, root).select("path_length", "persons", "converting")
    assert sorted(paths.collect()) == sorted(lengths.collect())


def test_each_person_is_once_in_a_contact_list(spark, tmp_path):
    lists = campaign_plans.campaign_audiences(spark, data_root("sf0.01"), str(tmp_path / "lists"))
    assert {p.name for p in (tmp_path / "lists").iterdir() if p.is_dir()} == {
        f"audience={r.audience}" for r in lists.select("audience").distinct().collect()}
    keyed = lists.withColumn("mailbox", staging.email_identity_key(F.col("email")))
    assert lists.count() == keyed.select("audience", "mailbox").distinct().count() > 0


def test_demand_by_version_and_active_definitions(spark):
    root = data_root("sf0.01")
    versions = demand_plans.sku_version_demand(spark, root)
    assert versions.where("version_number > 1").count() > 0
    totals = demand_plans.demand_grid(spark, root).groupBy("flavor").agg(F.sum("shop_units").alias("all"))
    per = versions.groupBy("flavor").agg(F.sum("shop_units").alias("units")).join(totals, "flavor").collect()
    assert per and all(r.units == r["all"] for r in per)
    first = retention_plans.retention_active_definitions(spark, root).where("age = 0").first()
    assert (first.retention_eom, first.retention_net, first.gap) == (1.0, 1.0, 0.0)
