"""Churn risk, missing charges, pauses, scores by cut values, and as-of joins of hot keys."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewstat.functions.stl import mstl
from brewstat.operators import churn, followup, rfm, timeseries
from brewstat.operators.ranking import asof_join
from brewstat.plans import campaigns, retention
from tests.conftest import data_root

D = dt.date
EVENTS = "event_id string, subscription_id string, event_type string, event_date date, new_plan string"
CHARGES = "payment_id string, subscription_id string, payment_date date, amount_eur double, status string, is_collected boolean"
SUBSCRIPTIONS = "subscription_id string, customer_key string, start_date date, cancel_date date, is_gifted boolean"


def events_of(spark, rows):
    return spark.createDataFrame([(f"e{i:04}", *r, *[None] * (4 - len(r))) for i, r in enumerate(rows)], EVENTS)


def charges_of(spark, rows):
    return spark.createDataFrame([(f"p{i}", s, d, a, st, st != "failed") for i, (s, d, a, st) in enumerate(rows)], CHARGES)


def test_every_payment_event_needs_a_charge_of_its_own(spark):
    events = events_of(spark, [
        ("a", "payment_failed", D(2024, 1, 2)), ("a", "payment_failed", D(2024, 1, 2)), ("a", "payment_retried_ok", D(2024, 1, 2)),
        ("b", "payment_retried_ok", D(2024, 1, 4)), ("A", "payment_failed", D(2024, 1, 4)), ("a", "paused", D(2024, 2, 1))])
    charges = charges_of(spark, [
        ("a", D(2024, 1, 1), 5.0, "success"), ("a", D(2024, 1, 2), 5.0, "failed"), ("a", D(2024, 1, 2), 5.0, "retried_success"),
        ("b", D(2024, 1, 4), 7.0, "success"), ("a", D(2024, 1, 4), 5.0, "failed"), ("c", D(2024, 1, 5), 1.0, "failed")])
    missing = followup.missing_charges(events, charges)
    assert {tuple(r) for r in missing.collect()} == {
        ("a", D(2024, 1, 2), "payment_failed", 1), ("b", D(2024, 1, 4), "payment_retried_ok", 1),
        ("A", D(2024, 1, 4), "payment_failed", 1)}
    days = [tuple(r) for r in followup.charge_reconciliation(events, charges, missing).orderBy("day").collect()]
    assert days == [
        (D(2024, 1, 1), 1, 5.0, 0, 0, False), (D(2024, 1, 2), 2, 5.0, 3, 1, True), (D(2024, 1, 3), 0, 0.0, 0, 0, False),
        (D(2024, 1, 4), 2, 7.0, 2, 2, True), (D(2024, 1, 5), 1, 0.0, 0, 0, False)]
    none = followup.charge_reconciliation(events.limit(0), charges.limit(0), missing.limit(0))
    assert none.count() == 0


def test_pauses_run_to_the_next_resumption_cancellation_or_stay_open(spark):
    events = events_of(spark, [
        ("a", "resumed", D(2024, 1, 1)), ("a", "paused", D(2024, 1, 10)), ("a", "paused", D(2024, 1, 20)),
        ("a", "resumed", D(2024, 3, 5)), ("a", "resumed", D(2024, 3, 6)), ("a", "paused", D(2024, 3, 31)),
        ("b", "paused", D(2024, 2, 1)), ("b", "resumed", D(2024, 2, 1)), ("c", "paused", D(2024, 2, 1))])
    subscriptions = spark.createDataFrame([
        ("a", "A", D(2024, 1, 1), D(2024, 5, 1), False), ("b", "B", D(2024, 1, 1), None, True),
        ("c", "C", D(2024, 1, 1), None, False)], SUBSCRIPTIONS)
    panel = spark.createDataFrame(
        [("a", D(2024, m, 1), eur) for m, eur in ((1, 10.0), (2, 10.0), (3, 12.0), (4, 12.0), (5, 0.0))],
        "subscription_id string, month_start date, paused_mrr_eur double")
    rows = {tuple(r) for r in followup.pause_returns(events, subscriptions, panel).collect()}
    assert rows == {
        ("a", 1, "A", D(2024, 1, 10), "resumed", D(2024, 3, 5), 55, 20.0),
        ("a", 2, "A", D(2024, 3, 31), "cancelled", D(2024, 5, 1), 31, 24.0),
        ("b", 1, "B", D(2024, 2, 1), "resumed", D(2024, 2, 1), 0, 0.0), ("c", 1, "C", D(2024, 2, 1), "open", None, None, 0.0)}


def test_parked_revenue_adds_up_to_the_monthly_pauses(spark):
    root = data_root("sf0.01")
    parked = campaigns.pause_returns(spark, root).agg(F.sum("parked_eur")).first()[0]
    monthly = retention.pause_impact(spark, root).agg(F.sum("paused_mrr_eur")).first()[0]
    assert parked > 0 and math.isclose(parked, monthly, abs_tol=0.01)


@pytest.fixture(scope="module")
def lives(spark):
    """600 subscriptions over two years; gifts end after their first 90 days more often than others."""
    rng = random.Random(4)
    subscriptions, events, charges = [], [], []
    for i in range(600):
        start, gifted = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(700)), rng.random() < 0.3
        end = start + dt.timedelta(days=int(rng.expovariate(1 / (120 if gifted else 900))) + 1)
        subscriptions.append((f"s{i}", None, start, end, gifted))
        events.append((f"s{i}", "created", start, rng.choice(("monthly", "annual", "unheard of"))))
        charges.append((f"s{i}", start, 9.0, "success"))
        failed = start + dt.timedelta(days=rng.randrange(300))
        events.append((f"s{i}", rng.choice(("payment_failed", "paused")), min(failed, end)))
    return subscriptions, events, charges


def scored(spark, subscriptions, events, charges, as_of="2025-12-31"):
    facts = churn.facts_by_day(spark.createDataFrame(subscriptions, SUBSCRIPTIONS), events_of(spark, events),
                               charges_of(spark, charges), as_of)
    return {(r.snapshot_date, r.subscription_id): (r.score, r.cancelled_90d) for r in churn.churn_scores(facts).collect()}


def test_churn_scores_know_nothing_of_later_days(spark, lives):
    subscriptions, events, charges = lives
    day, earlier = D(2025, 12, 31), D(2025, 10, 2)
    known = scored(spark, *lives)
    assert set(known) == {(d, s[0]) for d in (day, earlier) for s in subscriptions if s[2] <= d < s[3]}
    ends = {s[0]: s[3] for s in subscriptions}
    for (at, key), (score, cancelled) in known.items():
        assert 0 < score < 1 and cancelled == (None if at == day else (ends[key] - earlier).days <= 90)
    gifts = {s[0] for s in subscriptions if s[4]}
    mean = lambda of: np.mean([v[0] for (d, k), v in known.items() if (k in gifts) == of])
    assert mean(True) > 1.5 * mean(False)

    # Rewrite everything after the earlier snapshot: its scores stay the same to the last bit.
    changed = [(*s[:3], None if s[3] > earlier else s[3], s[4]) for s in subscriptions if s[2] <= earlier]
    other = scored(spark, changed, [e for e in events if e[2] <= earlier] + [("s1", "payment_failed", D(2025, 11, 1))],
                   [c for c in charges if c[1] <= earlier])
    assert {k: v[0] for k, v in known.items() if k[0] == earlier} == {k: v[0] for k, v in other.items() if k[0] == earlier}


def test_churn_scores_without_history(spark):
    one = [("s", None, D(2025, 12, 1), None, False)]
    assert scored(spark, one, [("s", "created", D(2025, 12, 1), None)], [("s", D(2025, 12, 1), 1.0, "failed")]) == {
        (D(2025, 12, 31), "s"): (0.5, None)}


def test_scores_by_cut_values_equal_average_ranks(spark):
    rng = random.Random(7)
    for n, draw in ((1, lambda: 1.0), (4, rng.random), (997, rng.random), (500, lambda: rng.choice((0.0, 0.0, 0.0, 1.5, 2.0))),
                    (800, lambda: min(rng.randrange(400), 250))):
        values = [float(draw()) for _ in range(n)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate([*values, None])], "k int, v double")
        got = {r.k: (r.up, r.down) for r in rfm.quantile_scores(df, {"up": ("v", False), "down": ("v", True)}).collect()}
        for i, v in enumerate(values):
            rank2 = 2 * sum(x < v for x in values) + values.count(v) + 1
            want = min(5, max(1, -(-5 * rank2 // (2 * n))))
            assert got[i] == (want, 6 - want), (n, v)
        assert got[n] == (None, None)


def test_buyers_are_scored_in_place(spark):
    base = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    plan = rfm.quantile_scores(base, {"s": ("v", False)})._jdf.queryExecution().optimizedPlan()
    # The buyers' side of the topmost join, which adds the cut values, holds no aggregate and no other join.
    assert plan.children().head().nodeName() == "Join"
    buyers = plan.children().head().children().head().toString()
    assert "Range" in buyers and "Aggregate" not in buyers and "Join" not in buyers


def test_asof_join_of_a_hot_key_over_many_days(spark):
    rng = random.Random(3)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 40))
    left = [(rng.choice(("hot", "hot", "cold", None)), i, moment() if i % 50 else None) for i in range(400)]
    right = [(rng.choice(("hot", "cold", "other", None)), i, moment()) for i in range(60)]
    got = asof_join(spark.createDataFrame(left, "k string, i int, at timestamp_ntz"),
                    spark.createDataFrame(right, "k string, j int, t timestamp_ntz"), ["k"], "at", "t", ["j"], tie="j")
    assert got.columns == ["k", "i", "at", "j"]
    found = {r.i: r.j for r in got.collect()}
    assert len(found) == 400
    for k, i, at in left:
        before = [(t, j) for key, j, t in right if at and key == k and t <= at]
        assert found[i] == (max(before)[1] if before else None)


def test_three_years_of_hours_decompose_within_bounded_memory():
    import tracemalloc

    n = 3 * 8766
    x = np.arange(n)
    day, year = 10 * np.sin(2 * np.pi * x / 24), 20 * np.sin(2 * np.pi * x / 8766)
    y = 100 + x / 500 + day + year + np.random.default_rng(1).normal(0, 1, n)
    tracemalloc.start()
    trend, seasonal, resid, used = mstl(y, [24, 8766], rounds=1, robust=False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used == [24, 8766] and peak < 500e6 and np.isfinite(resid).all()
    assert np.abs(seasonal[24] - day).mean() < 0.5 and np.allclose(trend + sum(seasonal.values()) + resid, y)


def test_hourly_series_keep_their_hours(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), float(h % 24)) for h in range(24 * 8)]
    series = timeseries.build_series(spark.createDataFrame(rows, "at timestamp, v double"), "at", "v", freq="hour").withColumn(
        "k", F.lit("s"))
    out = timeseries.decompose(series, ["k"], [24]).collect()
    assert len({r.ds for r in out}) == 24 * 8 and all(r.status == "ok" and abs(r.resid) < 0.01 for r in out)
