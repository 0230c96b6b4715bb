"""Queries over the staging, intermediate and mart layers: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import catalogue as catalogue_ops
from brewstat.operators import identity as identity_ops
from brewstat.operators import marts as mart_ops
from brewstat.operators import staging as staging_ops
from brewstat.operators import subscriptions as subs_ops
from brewstat.plans.workspace import Workspace
from brewstat.session import scratch_dir
from brewstat.sources.marts import write_mart


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sign-up records with channel and email identity key."""
    return Workspace.of(spark, root).customers


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Shop and machine order headers with month and normalised sales channel."""
    raw = Workspace.of(spark, root).raw
    return staging_ops.stage_orders(raw.shop_orders, raw.machine_orders)


def stage_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions with cohort month, current plan and an involuntary-churn flag."""
    return Workspace.of(spark, root).subscriptions


def stage_subscription_events(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle events with their month and event family."""
    return Workspace.of(spark, root).events


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per charge with its month and whether cash was collected."""
    return Workspace.of(spark, root).payments


def stage_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """One row per marketing touch with normalised channel, dates and influencer code and creator."""
    return Workspace.of(spark, root).touchpoints


def consolidate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Shop basket lines merged to one row per order and SKU with the effective unit price."""
    return Workspace.of(spark, root).lines


def stage_catalogue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write staged products, machines, stores and shipments below ``target``; returns the products.

    By default ``target`` is a new folder in the shared checkpoint directory.
    """
    ws = Workspace.of(spark, root)
    target = target or scratch_dir(spark, "catalogue")
    for name in ("products", "machines", "stores", "shipments"):
        write_mart(getattr(ws, name), f"{target}/{name}")
    return spark.read.parquet(f"{target}/products")


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up records resolved into persons by normalised email, keyed by the earliest record."""
    return Workspace.of(spark, root).identity.select(*identity_ops.IDENTITY_COLUMNS)


def sku_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's first SKU of its flavour and version number, walking relaunch chains."""
    return Workspace.of(spark, root).continuity


def sku_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every relaunch link of the catalogue with its fault, so that a broken chain doesn't drop sales unseen."""
    return catalogue_ops.sku_chain_audit(Workspace.of(spark, root).raw.products)


def subscription_monthly_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscription and month of life: plan, pause, active flags, churn and event counts."""
    return Workspace.of(spark, root).state.select(*subs_ops.STATE_COLUMNS)


def plan_price_list(spark: SparkSession, root: str) -> DataFrame:
    """Price of each tier and plan inferred from collected charges."""
    return Workspace.of(spark, root).price_list


def amortize_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each collected charge spread evenly over the months its plan covers."""
    return Workspace.of(spark, root).revenue


def subscriptions_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly subscription panel: state, person, channel, MRR, cash, recognised revenue, shipments."""
    return Workspace.of(spark, root).panel.select(*subs_ops.PANEL_COLUMNS)


def trial_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Trial machine orders linked to the same person's first subscription 1 to 120 days later."""
    return Workspace.of(spark, root).conversions


def marketing_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Each person's touches ranked into a journey, with position against the first subscription."""
    return Workspace.of(spark, root).journeys.select(*mart_ops.JOURNEY_COLUMNS)


def shared_claim_weights(spark: SparkSession, root: str) -> DataFrame:
    """Influencer touches claimed by several creators for one person, day and code, with split weights."""
    return Workspace.of(spark, root).shared_claims


def marketing_attribution_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per-touch attribution mart: linear credit, claim-weighted cost and attribution status."""
    return Workspace.of(spark, root).attribution.select(*mart_ops.ATTRIBUTION_COLUMNS)


def shop_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Shop order lines with person, canonical SKU, store city and order totals."""
    return Workspace.of(spark, root).shop_facts


def shipment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Subscription shipments with subscription, person, tier and canonical SKU."""
    return Workspace.of(spark, root).shipment_facts


def machine_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Machine sales with person, list price, discount rate, store and trial-conversion flags."""
    return Workspace.of(spark, root).machine_facts


def subscription_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscription with person, channel, cohort, observed days and censoring flag."""
    return Workspace.of(spark, root).subscription_dim


def customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with sign-up attributes, roll-ups of all activity, lifetime revenue and recency."""
    return Workspace.of(spark, root).customer_dim


def order_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """How much repeating the order total on every line inflates revenue."""
    ws = Workspace.of(spark, root)
    lines = ws.lines.join(ws.shop_orders.select("order_id"), "order_id")
    per_order = lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("total"), F.count(F.lit(1)).alias("n"))
    return per_order.agg(
        F.sum("total").alias("line_revenue"),
        F.sum("total").alias("dedup_order_revenue"),
        F.sum(F.col("total") * F.col("n")).alias("naive_order_revenue"),
    ).select(
        F.round("line_revenue", 2).alias("line_revenue"),
        F.round("dedup_order_revenue", 2).alias("dedup_order_revenue"),
        F.round("naive_order_revenue", 2).alias("naive_order_revenue"),
        F.try_divide(F.col("naive_order_revenue"), F.col("dedup_order_revenue")).alias("inflation_factor"),
    )


# DuckDB statement of the order-grain check, used to test the Spark job.
ORDER_GRAIN_CHECK_SQL = """
WITH l AS (SELECT order_id, product_sku, sum(quantity * unit_price) AS amount
           FROM shop_order_lines GROUP BY order_id, product_sku),
m AS (SELECT l.order_id, round(l.amount, 2) AS amount FROM l JOIN shop_orders o USING (order_id)),
o AS (SELECT order_id, sum(amount) AS total, count(*) AS n FROM m GROUP BY order_id)
SELECT round(sum(total), 2) AS line_revenue, round(sum(total), 2) AS dedup_order_revenue,
       round(sum(total * n), 2) AS naive_order_revenue,
       CASE WHEN sum(total) <> 0 THEN sum(total * n) / sum(total) END AS inflation_factor
FROM o
"""
