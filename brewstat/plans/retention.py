"""Retention, lifetime-value and subscription-group queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import retention as r
from brewstat.plans.workspace import Workspace

CHANNEL = "acquisition_channel"


def _paid_state(ws: Workspace) -> DataFrame:
    return ws.state.where(~F.col("is_gifted"))


def _paid_panel(ws: Workspace) -> DataFrame:
    return ws.panel.where(~F.col("is_gifted"))


def channel_curve(ws: Workspace, min_cohort: int = 10) -> DataFrame:
    """Raw retention curve per acquisition channel over paid subscriptions."""
    return r.retention_curve(_paid_state(ws), [CHANNEL], min_cohort=min_cohort)


def channel_reliable_curve(ws: Workspace, min_cohort: int = 10) -> DataFrame:
    """Monotone, extrapolated retention curve per acquisition channel."""
    return r.reliable_curve(channel_curve(ws, min_cohort), [CHANNEL])


def channel_ltv(ws: Workspace, min_cohort: int = 10) -> DataFrame:
    """Lifetime value per acquisition channel from the reliable curves and ARPU."""
    return r.ltv_by_group(_paid_panel(ws), channel_reliable_curve(ws, min_cohort), [CHANNEL])


def population_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and outcome of gifted, discounted and plain subscriptions."""
    return r.population_summary(Workspace.of(spark, root).subscription_dim)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-weighted retention by month of age per acquisition channel (gifts excluded)."""
    c = channel_curve(Workspace.of(spark, root))
    return c.select(CHANNEL, F.col("age").cast("int").alias("age"), "retention", "hazard", "n_cohorts",
                    "tail_hazard")


def reliable_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Retention per channel cut where cohorts thin out, made monotone and extended to 36 months."""
    c = channel_reliable_curve(Workspace.of(spark, root))
    return c.select(CHANNEL, F.col("age").cast("int").alias("age"), "retention", "is_extrapolated", "raw_rises",
                    "tail")


def retention_at_age(spark: SparkSession, root: str) -> DataFrame:
    """Retention at ages 0 to 48 per channel, extrapolated with the tail hazard, and survival from month 12."""
    c = r.retention_at(channel_curve(Workspace.of(spark, root)), [CHANNEL])
    return c.select(CHANNEL, F.col("age").cast("int").alias("age"), "retention_at", "survival_from_12")


def compare_retention_groups(spark: SparkSession, root: str) -> DataFrame:
    """Retention gaps between gifted and paid, and discounted and full-price subscriptions."""
    ws = Workspace.of(spark, root)
    gifted = r.compare_groups(ws.state, "is_gifted", "gifted", min_cohort=5)
    discount = r.compare_groups(_paid_state(ws), "had_welcome_discount", "discount", min_cohort=5)
    return gifted.unionByName(discount)


def cohort_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Retention of each monthly start cohort at each age."""
    ws = Workspace.of(spark, root)
    return r.cohort_matrix(_paid_state(ws), ws.horizon, min_cohort=30)


def pause_impact(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pause rate, MRR withdrawn by pauses and subscriptions ever paused."""
    return r.pause_impact(Workspace.of(spark, root).panel)


def cancel_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations by reason for gifted and paid subscriptions."""
    return r.cancel_reason_mix(Workspace.of(spark, root).subscriptions)


def discount_balance_test(spark: SparkSession, root: str) -> DataFrame:
    """Is the welcome discount independent of channel, tier, plan and start year?"""
    dim = Workspace.of(spark, root).subscription_dim.where(~F.col("is_gifted"))
    dims = [("acquisition_channel", F.col("acquisition_channel")), ("tier", F.col("tier")),
            ("current_plan", F.col("current_plan")), ("start_year", F.year("start_date"))]
    return r.balance_test(dim, "had_welcome_discount", dims)


def discount_excess_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn in months 1 and 2 attributable to the welcome discount."""
    return r.excess_churn(_paid_state(Workspace.of(spark, root)))


def revenue_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean MRR and recognised revenue of active subscriptions by age, discounted against full price."""
    return r.revenue_by_age(_paid_panel(Workspace.of(spark, root)))


def plan_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades and downgrades by plan pair with MRR before and after."""
    ws = Workspace.of(spark, root)
    return r.plan_transitions(ws.events, ws.subscriptions, ws.price_list)


def post_downgrade_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate after a first downgrade against never-downgraded subscriptions of similar age."""
    return r.post_event_hazard(Workspace.of(spark, root).state)


def revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customer, list-price and billable retention by age, with plan-mix and pause effects."""
    return r.revenue_retention(_paid_panel(Workspace.of(spark, root)))


def plan_mix_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Share of each billing plan among active subscriptions at each age."""
    return r.plan_mix_by_age(_paid_state(Workspace.of(spark, root)))


def ltv_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per channel: ARPU x expected months of the reliable retention curve."""
    return channel_ltv(Workspace.of(spark, root))


def discount_ltv_cost(spark: SparkSession, root: str) -> DataFrame:
    """Expected months lost to the welcome discount, valued at ARPU."""
    ws = Workspace.of(spark, root)
    flag = "had_welcome_discount"
    curves = r.reliable_curve(r.retention_curve(_paid_state(ws), [flag], min_cohort=10), [flag])
    months = curves.groupBy(flag).agg(F.sum("retention").alias("m"))
    arpu = _paid_panel(ws).agg(F.avg(F.when(F.col("is_active_eom"), F.col("recognized_revenue_eur"))).alias("arpu"))
    out = months.agg(F.max(F.when(F.col(flag), F.col("m"))).alias("months_treated"),
                     F.max(F.when(~F.col(flag), F.col("m"))).alias("months_control")).crossJoin(arpu)
    lost = F.col("months_control") - F.col("months_treated")
    return out.select("months_treated", "months_control", lost.alias("months_lost"), "arpu",
                      (lost * F.col("arpu")).alias("ltv_cost"))


def trial_conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Same-day join against the windowed trial match, and conversion lag statistics."""
    ws = Workspace.of(spark, root)
    return r.conversion_audit(ws.conversions, ws.machine_orders)


def retention_active_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Retention by age under both definitions of an active subscription: what counting pauses as losses does."""
    return r.compare_active_definitions(_paid_state(Workspace.of(spark, root)))


def channel_ltv_by_cohort_year(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per acquisition channel and start year, to see whether a channel's value is drifting."""
    return r.ltv_by_start_year(_paid_panel(Workspace.of(spark, root)), CHANNEL)


# DuckDB statement of the cancellation mix, used to test the Spark job.
CANCEL_REASON_MIX_SQL = """
WITH c AS (SELECT gifted AS is_gifted, cancel_reason, count(*) AS cancellations
           FROM subscriptions WHERE cancel_date IS NOT NULL GROUP BY ALL)
SELECT is_gifted, cancel_reason, cancellations,
       cancellations / sum(cancellations) OVER (PARTITION BY is_gifted) AS share
FROM c
"""


def retention_channel_spread(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst acquisition channel by reliable retention at 3, 6, 12 and 24 months, and the steepest early drop."""
    return r.curve_spread(channel_reliable_curve(Workspace.of(spark, root)), [CHANNEL])


def cohort_year_retention(spark: SparkSession, root: str) -> DataFrame:
    """Mean retention of each start year's cohorts at 3, 6 and 12 months, with the best and worst cohort."""
    ws = Workspace.of(spark, root)
    return r.cohort_year_summary(r.cohort_matrix(_paid_state(ws), ws.horizon, min_cohort=30))


def trial_convert_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of subscriptions that came from a machine trial against all other paid subscriptions."""
    ws = Workspace.of(spark, root)
    converted = ws.conversions.where("is_converted").select(
        F.col("converted_subscription_id").alias("subscription_id"), F.lit(True).alias("from_trial")).distinct()
    rows = _paid_state(ws).join(converted, "subscription_id", "left").withColumn(
        "from_trial", F.coalesce(F.col("from_trial"), F.lit(False)))
    return r.compare_groups(rows, "from_trial", "machine_trial", min_cohort=5)
