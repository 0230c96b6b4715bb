"""Operators on small hand-built inputs whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from brewstat.functions.stats import chi2_survival
from brewstat.functions.stl import mstl, stl
from brewstat.operators import attribution, catalogue, demand, identity, marts, retention, rfm, staging
from brewstat.operators import subscriptions as subs_ops
from brewstat.operators import timeseries
from brewstat.sources.raw import RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_identity_merges_spellings_and_keeps_null_emails_apart(spark):
    # Made-up addresses: one mailbox spelt two ways, and two records without email.
    customers = raw(spark, "customers", [
        ("C1", TS(2024, 1, 5), "Paid-Social ", None, " Ana.Ruiz+club@GoogleMail.com"),
        ("C2", TS(2024, 1, 2), None, None, "anaruiz@gmail.com"),
        ("C3", TS(2024, 1, 1), "  ", None, None),
        ("C4", TS(2024, 1, 1), "organic", None, None),
    ])
    staged = staging.stage_customers(customers)
    ids = {r.customer_id: r for r in identity.resolve_identity(staged).collect()}
    assert ids["C1"].customer_key == "C2" and ids["C2"].customer_key == "C2"
    assert ids["C1"].identity_rank == 2 and ids["C1"].is_duplicate_record
    assert ids["C1"].match_rule == "normalized_match" and ids["C2"].match_rule == "exact_match"
    assert ids["C3"].customer_key == "C3" and ids["C4"].customer_key == "C4"
    assert ids["C3"].match_rule == "no_match"
    assert ids["C1"].acquisition_channel == "paid_social"
    assert ids["C3"].acquisition_channel == "direct_unknown" and not ids["C3"].has_unknown_acquisition_channel
    assert ids["C2"].has_unknown_acquisition_channel


def test_consolidate_order_lines(spark):
    lines = raw(spark, "shop_order_lines", [("O1", "S", 2, 5.0), ("O1", "S", 1, 2.0), ("O2", "S", 0, 3.0)])
    out = {r.order_id: r for r in staging.consolidate_order_lines(lines).collect()}
    assert (out["O1"].quantity, out["O1"].line_amount_eur, out["O1"].unit_price_eur) == (3, 12.0, 4.0)
    assert out["O1"].was_consolidated and out["O1"].order_line_id == "O1::S"
    assert out["O2"].unit_price_eur is None


def test_sku_chain_and_cycle(spark):
    products = raw(spark, "products", [
        ("A", "capsule", "f", TS(2020, 1, 1), None, "B", 1.0),
        ("B", "capsule", "f", TS(2021, 1, 1), None, "C", 1.0),
        ("C", "capsule", "f", TS(2022, 1, 1), None, None, 1.0),
        ("R", "capsule", "g", TS(2020, 1, 1), None, "X", 1.0),
        ("X", "capsule", "g", TS(2020, 1, 1), None, "Y", 1.0),
        ("Y", "capsule", "g", TS(2020, 1, 1), None, "X", 1.0),
    ])
    rows = {(r.product_sku, r.canonical_sku): r for r in catalogue.sku_continuity(products).collect()}
    assert [rows[(s, "A")].version_number for s in "ABC"] == [1, 2, 3]
    assert rows[("B", "A")].has_successor and not rows[("C", "A")].has_successor
    assert rows[("Y", "R")].version_number == 3 and ("X", "X") not in rows


def _subscription(spark, start, cancel, plan="quarterly", discount=False):
    subs = raw(spark, "subscriptions", [
        ("S1", "C1", plan, "classic", start, "cancelled" if cancel else "active", cancel,
         "price" if cancel else None, discount, False)])
    return staging.stage_subscriptions(subs)


def test_monthly_state_pause_and_cancel(spark):
    subs = _subscription(spark, TS(2024, 1, 15), TS(2024, 6, 30))
    events = staging.stage_subscription_events(raw(spark, "subscription_events", [
        ("E1", "S1", "created", TS(2024, 1, 15), None, "quarterly"),
        ("E2", "S1", "paused", TS(2024, 3, 31), None, None),
        ("E3", "S1", "resumed", TS(2024, 5, 2), None, None),
        ("E4", "S1", "cancelled", TS(2024, 6, 30), None, None),
    ]))
    pays = staging.stage_payments(raw(spark, "payments", [("P1", "S1", TS(2024, 1, 15), 90.0, "success")]))
    horizon = spark.createDataFrame([(D(2024, 8, 1),)], "horizon_month date")
    tl = subs_ops.subscription_timeline(subs, events, pays, horizon)
    state = subs_ops.monthly_state(tl).orderBy("month_start").collect()
    assert len(state) == 6
    assert [r.is_paused for r in state] == [False, False, True, True, False, False]
    assert state[-1].is_churn_month and not state[-1].is_active_eom
    assert [r.plan_at_month for r in state] == ["quarterly"] * 6
    assert state[2].pause_events == 1
    revenue = {r.revenue_month: r.recognized_revenue_eur
               for r in subs_ops.amortize_revenue(subs_ops.charges_with_plan(tl)).collect()}
    assert revenue == {D(2024, 1, 1): 30.0, D(2024, 2, 1): 30.0, D(2024, 3, 1): 30.0}


def test_panel_keeps_only_revenue_inside_life(spark):
    subs = _subscription(spark, TS(2024, 1, 10), TS(2024, 2, 20)).withColumn("customer_key", F.lit("C1")).withColumn(
        "acquisition_channel", F.lit("organic"))
    events = staging.stage_subscription_events(raw(spark, "subscription_events", [
        ("E1", "S1", "created", TS(2024, 1, 10), None, "quarterly")]))
    pays = staging.stage_payments(raw(spark, "payments", [
        ("P1", "S1", TS(2024, 1, 10), 90.0, "success"), ("P1", "S1", TS(2024, 1, 10), 90.0, "success")]))
    ships = staging.stage_shipments(raw(spark, "shipments", []))
    horizon = spark.createDataFrame([(D(2024, 6, 1),)], "horizon_month date")
    carry = (*subs_ops.SUBSCRIPTION_ATTRIBUTES, "customer_key", "acquisition_channel")
    tl = subs_ops.subscription_timeline(subs, events, pays, horizon, carry)
    charges = subs_ops.charges_with_plan(tl)
    panel = subs_ops.subscriptions_monthly(subs_ops.monthly_state(tl), subs_ops.plan_price_list(charges), pays,
                                           subs_ops.amortize_revenue(charges), ships).orderBy("month_start").collect()
    assert [r.recognized_revenue_eur for r in panel] == [30.0, 30.0]
    assert panel[0].collected_eur == 90.0 and panel[0].payments_collected == 1
    assert panel[1].is_voluntary_churn_month


def test_trial_conversion_window(spark):
    customers = staging.stage_customers(raw(spark, "customers", [
        (f"C{i}", TS(2024, 1, 1), "organic", None, f"user{i}@mail.example") for i in range(4)]))
    ident = identity.resolve_identity(customers)
    order_day = TS(2024, 2, 1)
    orders = staging.stage_machine_orders(raw(spark, "machine_orders", [
        (f"M{i}", f"C{i}", "MDL01", order_day, "web", None, 99.0, True) for i in range(4)]))
    subs = staging.stage_subscriptions(raw(spark, "subscriptions", [
        (f"S{i}", f"C{i}", "monthly", "classic", order_day + dt.timedelta(days=lag), "active", None, None, False, False)
        for i, lag in enumerate([0, 1, 120, 121])]))
    conv = {r.order_id: r for r in marts.trial_conversions(orders, subs, ident).collect()}
    assert conv["M0"].was_already_subscriber and conv["M0"].same_day_match and not conv["M0"].is_converted
    assert conv["M1"].is_converted and conv["M1"].days_to_subscription == 1
    assert conv["M2"].is_converted and conv["M2"].days_to_subscription == 120
    assert not conv["M3"].is_converted


def test_shared_claim_weights(spark):
    journeys = spark.createDataFrame([
        ("T1", "P1", D(2024, 3, 1), "CODE", "ANA", 4.0), ("T2", "P1", D(2024, 3, 1), "CODE", "BEA", 4.0),
        ("T3", "P2", D(2024, 3, 1), "CODE", "ANA", 4.0)],
        "touchpoint_id string, customer_key string, touchpoint_date date, influencer_code string, "
        "influencer_creator string, cost_eur double")
    out = {r.touchpoint_id: r for r in marts.shared_claim_weights(journeys).collect()}
    assert set(out) == {"T1", "T2"}
    assert out["T1"].claim_weight == 0.5 and out["T1"].weighted_cost_eur == 2.0


def test_retention_curve_example(spark):
    rows = []
    for cohort, actives in ((D(2024, 1, 1), [10, 8, 6]), (D(2024, 2, 1), [30, 18])):
        for age, n in enumerate(actives):
            rows += [(cohort, age, True)] * n + [(cohort, age, False)] * (actives[0] - n)
    df = spark.createDataFrame(rows, "cohort_month date, months_since_start int, is_active_eom boolean")
    curve = {r.age: r for r in retention.retention_curve(df, min_cohort=1).collect()}
    assert [round(curve[a].retention, 6) for a in range(3)] == [1.0, 0.65, 0.6]
    assert curve[2].n_cohorts == 1


def test_tie_aware_scores(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 2, 3])], "k int, v int")
    scored = {r.k: r.s for r in rfm.quantile_scores(df, {"s": ("v", False)}).collect()}
    assert [scored[i] for i in range(5)] == [2, 2, 2, 4, 5]


def test_markov_removal_example(spark):
    window = spark.createDataFrame([
        ("p1", "t1", 1, "a", True, True), ("p1", "t2", 2, "b", True, True),
        ("p2", "t3", 1, "a", False, False), ("p3", "t4", 1, "b", True, True)],
        "customer_key string, touchpoint_id string, touch_rank int, channel string, converted boolean, "
        "is_pre_conversion boolean")
    credit = {r.channel: r for r in attribution.removal_credit(attribution.markov_transitions(window)).collect()}
    assert math.isclose(credit["a"].p, 2 / 3, rel_tol=1e-9)
    assert math.isclose(credit["a"].removal_effect, 0.5, rel_tol=1e-9)
    assert math.isclose(credit["b"].removal_effect, 1.0, rel_tol=1e-9)
    assert math.isclose(credit["a"].markov_credit, 100 / 3, rel_tol=1e-9)


def test_did_effect_example(spark):
    # f goes from 100 to 150 units and the controls from 1,000 to 1,200 around the switch.
    s = D(2024, 6, 1)
    before, after = s - dt.timedelta(days=10), s + dt.timedelta(days=10)
    units = spark.createDataFrame([("f", before, 100.0), ("f", after, 150.0)], "flavor string, day date, units double")
    controls = spark.createDataFrame([(before, 1000.0), (after, 1200.0)], "day date, units double")
    points = spark.createDataFrame([("f", s)], "flavor string, at date")
    row = demand.did_at(points, units, controls).first()
    assert (row.pre_f, row.post_f, row.pre_c, row.post_c) == (100, 150, 1000, 1200)
    assert math.isclose(math.exp(row.delta) - 1, 0.25, rel_tol=1e-9)


def test_series_fill_none_keeps_gaps(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 1.0), (D(2024, 1, 3), 2.0)], "d date, v double")
    out = {r.ds: r.value for r in timeseries.build_series(df, "d", "v", freq="day", fill_value=None).collect()}
    assert out[D(2024, 1, 2)] is None and out[D(2024, 1, 3)] == 2.0


def test_chi2_tail_matches_known_values():
    assert math.isclose(chi2_survival(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(chi2_survival(11.070497693516351, 5), 0.05, rel_tol=1e-6)


def test_stl_reconstructs_and_finds_planted_season():
    rng = np.random.default_rng(1)
    x = np.arange(48)
    season = 10 * np.sin(2 * np.pi * x / 12)
    y = 100 + 0.5 * x + season + rng.normal(0, 0.5, 48)
    t, s, r = stl(y, 12)
    assert np.allclose(t + s + r, y)
    assert np.abs(s - season).max() < 2.0
    t2, parts, r2, used = mstl(y, [12, 365])
    assert used == [12] and np.allclose(t2 + parts[12] + r2, y)


def test_stockout_flags_unexpected_silence(spark):
    # f sells 5 lines a day and g 50; f is silent for ten days in the middle.
    start = D(2024, 1, 1)
    rows = []
    for k in range(120):
        d = start + dt.timedelta(days=k)
        silent = 50 <= k < 60
        rows.append(("f", d, True, 0 if silent else 5, 0 if silent else 5, 0.0, 3))
        rows.append(("g", d, True, 50, 50, 0.0, 30))
    grid = spark.createDataFrame(rows, "flavor string, day date, alive boolean, shop_lines bigint, shop_units bigint, "
                                       "shop_eur double, sub_units bigint")
    tests = demand.run_tests(grid, demand.zero_runs(grid)).collect()
    assert len(tests) == 1 and tests[0].is_stockout
    assert math.isclose(tests[0].expected_lines, 50.0, rel_tol=1e-9)


def test_rank_within_hot_key_matches_row_number(spark):
    from pyspark.sql import Window

    from brewstat.operators.ranking import rank_within

    start = D(2024, 1, 1)
    rows = [("hot", start + timedelta(days=i % 37), f"id{i:05d}") for i in range(3000)]
    rows += [(f"k{i}", start, f"x{i}") for i in range(50)] + [(None, start, "a"), (None, None, "b"), (None, None, "c")]
    df = spark.createDataFrame(rows, "k string, t date, id string")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(rank_within(df, ["k"], ["t", "id"], "r").collect(), key=str) == sorted(want.collect(), key=str)
    totals = want.select("*", F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n"),
                         F.min("id").over(Window.partitionBy("k")).alias("low"))
    found = rank_within(df, ["k"], ["t", "id"], "r", size="n", lowest={"low": F.col("id")}).select(*totals.columns)
    assert sorted(found.collect(), key=str) == sorted(totals.collect(), key=str)


def test_residual_outliers_use_the_sample_deviation(spark):
    rows = [("s", D(2024, 1, 1) + timedelta(days=i), 100.0, 100.0, r, "ok") for i, r in enumerate([0.0] * 12 + [1.0, 2.0, 9.0])]
    schema = "k string, ds date, value double, trend double, resid double, status string"
    out = {r.resid: r for r in timeseries.residual_outliers(spark.createDataFrame(rows, schema), ["k"], k=2.0).collect()}
    assert math.isclose(out[9.0].z, 9 / math.sqrt(19)) and out[9.0].is_outlier and not out[1.0].is_outlier
    one = timeseries.residual_outliers(spark.createDataFrame(rows[:13], schema), ["k"]).collect()
    assert len(one) == 1 and one[0].z is None


def test_asof_join_takes_latest_at_or_before(spark):
    from brewstat.operators.ranking import asof_join

    left = spark.createDataFrame([("s", D(2024, 1, 31)), ("s", D(2024, 2, 29)), ("s", D(2024, 3, 31)),
                                  ("t", D(2024, 1, 31))], "k string, at date")
    right = spark.createDataFrame([("s", D(2024, 1, 10), "e1", "monthly"), ("s", D(2024, 2, 29), "e2", "annual"),
                                   ("s", D(2024, 2, 29), "e3", "quarterly")], "k string, t date, id string, plan string")
    got = {(r.k, r.at): r.plan for r in asof_join(left, right, ["k"], "at", "t", ["plan"], tie="id").collect()}
    assert got == {("s", D(2024, 1, 31)): "monthly", ("s", D(2024, 2, 29)): "quarterly",
                   ("s", D(2024, 3, 31)): "quarterly", ("t", D(2024, 1, 31)): None}


def test_business_day_calendar_skips_weekends(spark):
    df = spark.createDataFrame([(D(2024, 1, 5), 1.0), (D(2024, 1, 9), 2.0)], "d date, v double")  # Friday, Tuesday
    out = {r.ds: r.value for r in timeseries.build_series(df, "d", "v", freq="business_day").collect()}
    assert sorted(out) == [D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)] and out[D(2024, 1, 8)] == 0.0


def test_reliable_curve_with_one_reliable_age_still_decays(spark):
    curve = spark.createDataFrame([("a", 0, 1.0, 8), ("a", 1, 0.5, 2)], "channel string, age int, retention double, n_cohorts int")
    rows = retention.reliable_curve(curve, ["channel"]).orderBy("age").collect()
    assert len(rows) == 36 and all(math.isclose(r.retention, 0.999**r.age) for r in rows)
