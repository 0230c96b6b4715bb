"""Staging: cast, clean and de-duplicate each raw feed (one row per business key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstat.functions.normalize import (
    clean_email,
    email_identity_key,
    marketing_channel,
    month_start,
    sales_channel,
)


def stage_customers(customers: DataFrame) -> DataFrame:
    """Sign-up records with a normalised channel, an unknown-channel flag and email keys."""
    return customers.select(
        "customer_id",
        F.to_date("signup_date").alias("signup_date"),
        marketing_channel(F.col("acquisition_channel")).alias("acquisition_channel"),
        F.col("acquisition_channel").isNull().alias("has_unknown_acquisition_channel"),
        "home_store_id",
        clean_email(F.col("email_raw")).alias("email_clean"),
        email_identity_key(F.col("email_raw")).alias("email_key"),
    )


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with cohort month and an involuntary-churn flag."""
    return subscriptions.select(
        "subscription_id",
        "customer_id",
        F.col("plan").alias("current_plan"),
        "tier",
        F.to_date("start_date").alias("start_date"),
        month_start(F.col("start_date")).alias("cohort_month"),
        "status",
        F.to_date("cancel_date").alias("cancel_date"),
        "cancel_reason",
        F.coalesce(F.col("cancel_reason") == "involuntary_payment_failure", F.lit(False)).alias("is_involuntary_churn"),
        "had_welcome_discount",
        F.col("gifted").alias("is_gifted"),
    )


def event_family(event_type: F.Column) -> F.Column:
    """Family of a lifecycle event type."""
    return (
        F.when(event_type.isin("paused", "resumed"), "lifecycle_pause")
        .when(event_type.isin("upgraded", "downgraded"), "plan_change")
        .when(event_type.isin("payment_failed", "payment_retried_ok"), "dunning")
        .when(event_type == "cancelled", "churn")
        .otherwise("creation")
    )


def stage_subscription_events(events: DataFrame) -> DataFrame:
    """Events with their month and family."""
    return events.select(
        "event_id",
        "subscription_id",
        "event_type",
        event_family(F.col("event_type")).alias("event_family"),
        F.to_date("event_date").alias("event_date"),
        month_start(F.col("event_date")).alias("event_month"),
        "previous_plan",
        "new_plan",
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """One row per charge; re-delivered copies of a payment_id are dropped."""
    return payments.dropDuplicates(["payment_id"]).select(
        "payment_id",
        "subscription_id",
        F.to_date("payment_date").alias("payment_date"),
        month_start(F.col("payment_date")).alias("payment_month"),
        F.col("amount").alias("amount_eur"),
        "status",
        F.col("status").isin("success", "retried_success").alias("is_collected"),
    )


def stage_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Shop order headers with month, normalised sales channel and identified flag."""
    return shop_orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_date").alias("order_date"),
        month_start(F.col("order_date")).alias("order_month"),
        sales_channel(F.col("channel")).alias("sales_channel"),
        "store_id",
        F.col("customer_id").isNotNull().alias("is_identified_customer"),
    )


def stage_machine_orders(machine_orders: DataFrame) -> DataFrame:
    """Machine order headers with month, normalised sales channel and identified flag."""
    return machine_orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_date").alias("order_date"),
        month_start(F.col("order_date")).alias("order_month"),
        sales_channel(F.col("channel")).alias("sales_channel"),
        "store_id",
        F.col("customer_id").isNotNull().alias("is_identified_customer"),
        "machine_model_id",
        "price_paid",
        "bundled_capsules_trial",
    )


def stage_orders(shop_orders: DataFrame, machine_orders: DataFrame) -> DataFrame:
    """Shop and machine order headers in one table, told apart by ``source``."""
    shop = stage_shop_orders(shop_orders).select(
        F.lit("shop").alias("source"),
        "*",
        F.lit(None).cast("string").alias("machine_model_id"),
        F.lit(None).cast("double").alias("price_paid"),
        F.lit(None).cast("boolean").alias("bundled_capsules_trial"),
    )
    machine = stage_machine_orders(machine_orders).select(F.lit("machine").alias("source"), "*")
    return shop.unionByName(machine)


def stage_products(products: DataFrame) -> DataFrame:
    """Products with calendar dates and discontinued and replaced flags."""
    return products.select(
        "product_sku",
        "product_type",
        "flavor",
        F.to_date("launch_date").alias("launch_date"),
        F.to_date("discontinue_date").alias("discontinue_date"),
        "replaced_by_sku",
        "unit_price",
        F.col("discontinue_date").isNotNull().alias("is_discontinued"),
        F.col("replaced_by_sku").isNotNull().alias("was_replaced"),
    )


def stage_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with ship month, value and on-time flag."""
    return shipments.select(
        "shipment_id",
        "subscription_id",
        F.to_date("ship_date").alias("ship_date"),
        month_start(F.col("ship_date")).alias("ship_month"),
        "capsule_sku",
        "quantity",
        F.col("cost").alias("shipment_value_eur"),
        F.col("on_time").alias("is_on_time"),
    )


def stage_machines(machines: DataFrame) -> DataFrame:
    """Machine models with calendar dates."""
    return machines.select(
        "machine_model_id", "name", F.to_date("launch_date").alias("launch_date"),
        F.to_date("discontinue_date").alias("discontinue_date"), "price",
    )


def stage_stores(stores: DataFrame) -> DataFrame:
    """Stores with their opening date."""
    return stores.select("store_id", "city", F.to_date("opening_date").alias("opening_date"))


def stage_touchpoints(touchpoints: DataFrame) -> DataFrame:
    """One row per touch; copies dropped; influencer code and creator split out."""
    is_influencer = F.startswith(F.col("campaign_id"), F.lit("INFL-"))
    return touchpoints.dropDuplicates(["touchpoint_id"]).select(
        "touchpoint_id",
        "customer_id",
        marketing_channel(F.col("channel")).alias("channel"),
        "campaign_id",
        F.col("cost").alias("cost_eur"),
        F.col("timestamp").alias("touchpoint_at"),
        F.to_date("timestamp").alias("touchpoint_date"),
        month_start(F.col("timestamp")).alias("touchpoint_month"),
        F.when(is_influencer, F.split_part("campaign_id", F.lit("-"), F.lit(2))).alias("influencer_code"),
        F.when(is_influencer, F.split_part("campaign_id", F.lit("-"), F.lit(3))).alias("influencer_creator"),
        F.col("resolved_to_conversion").alias("is_resolved_to_conversion"),
        F.col("customer_id").isNotNull().alias("is_identified_customer"),
    )


def consolidate_order_lines(lines: DataFrame) -> DataFrame:
    """Merge basket lines to one row per (order, SKU); every raw line counts."""
    merged = lines.groupBy("order_id", "product_sku").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_amount"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return merged.select(
        F.concat(F.col("order_id"), F.lit("::"), F.col("product_sku")).alias("order_line_id"),
        "order_id",
        "product_sku",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.round("_amount", 2).alias("line_amount_eur"),
        F.when(F.col("quantity") != 0, F.round(F.col("_amount") / F.col("quantity"), 4)).alias("unit_price_eur"),
        (F.col("_lines") > 1).alias("was_consolidated"),
    )


# DuckDB statements of the same staging rules, used to test the Spark jobs.
STAGE_CUSTOMERS_SQL = """
SELECT customer_id,
       CAST(signup_date AS DATE) AS signup_date,
       CASE WHEN acquisition_channel IS NULL OR trim(acquisition_channel) = '' THEN 'direct_unknown'
            ELSE translate(lower(trim(acquisition_channel)), '- ', '__') END AS acquisition_channel,
       acquisition_channel IS NULL AS has_unknown_acquisition_channel,
       home_store_id,
       lower(trim(email_raw)) AS email_clean,
       CASE WHEN email_raw IS NULL THEN NULL ELSE
         replace(split_part(split_part(lower(trim(email_raw)), '@', 1), '+', 1), '.', '') || '@' ||
         CASE split_part(lower(trim(email_raw)), '@', 2)
              WHEN 'googlemail.com' THEN 'gmail.com' WHEN 'me.com' THEN 'icloud.com'
              WHEN 'outlook.com' THEN 'hotmail.com' WHEN 'yahoo.es' THEN 'yahoo.com'
              WHEN 'mailbox-mobile.example' THEN 'mailbox.example' WHEN 'postal-eu.example' THEN 'postal.example'
              ELSE split_part(lower(trim(email_raw)), '@', 2) END END AS email_key
FROM customers
"""

STAGE_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, customer_id, plan AS current_plan, tier,
       CAST(start_date AS DATE) AS start_date,
       CAST(date_trunc('month', start_date) AS DATE) AS cohort_month,
       status, CAST(cancel_date AS DATE) AS cancel_date, cancel_reason,
       coalesce(cancel_reason = 'involuntary_payment_failure', false) AS is_involuntary_churn,
       had_welcome_discount, gifted AS is_gifted
FROM subscriptions
"""

STAGE_SUBSCRIPTION_EVENTS_SQL = """
SELECT event_id, subscription_id, event_type,
       CASE WHEN event_type IN ('paused', 'resumed') THEN 'lifecycle_pause'
            WHEN event_type IN ('upgraded', 'downgraded') THEN 'plan_change'
            WHEN event_type IN ('payment_failed', 'payment_retried_ok') THEN 'dunning'
            WHEN event_type = 'cancelled' THEN 'churn' ELSE 'creation' END AS event_family,
       CAST(event_date AS DATE) AS event_date,
       CAST(date_trunc('month', event_date) AS DATE) AS event_month,
       previous_plan, new_plan
FROM subscription_events
"""

STAGE_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, subscription_id, CAST(payment_date AS DATE) AS payment_date,
       CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       amount AS amount_eur, status, status IN ('success', 'retried_success') AS is_collected
FROM payments
"""

STAGE_ORDERS_SQL = """
WITH o AS (
  SELECT 'shop' AS source, order_id, customer_id, order_date, channel, store_id,
         CAST(NULL AS VARCHAR) AS machine_model_id, CAST(NULL AS DOUBLE) AS price_paid,
         CAST(NULL AS BOOLEAN) AS bundled_capsules_trial
  FROM shop_orders
  UNION ALL
  SELECT 'machine', order_id, customer_id, order_date, channel, store_id, machine_model_id, price_paid,
         bundled_capsules_trial
  FROM machine_orders)
SELECT source, order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CASE WHEN replace(lower(trim(channel)), '-', '_') IN ('online', 'web', 'ecommerce') THEN 'online'
            WHEN replace(lower(trim(channel)), '-', '_') IN ('store', 'boutique', 'retail') THEN 'store'
            ELSE 'unknown' END AS sales_channel,
       store_id, customer_id IS NOT NULL AS is_identified_customer,
       machine_model_id, price_paid, bundled_capsules_trial
FROM o
"""

STAGE_CATALOGUE_SQL = """
SELECT product_sku, product_type, flavor, CAST(launch_date AS DATE) AS launch_date,
       CAST(discontinue_date AS DATE) AS discontinue_date, replaced_by_sku, unit_price,
       discontinue_date IS NOT NULL AS is_discontinued, replaced_by_sku IS NOT NULL AS was_replaced
FROM products
"""

STAGE_TOUCHPOINTS_SQL = """
SELECT DISTINCT touchpoint_id, customer_id,
       CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'direct_unknown'
            ELSE translate(lower(trim(channel)), '- ', '__') END AS channel,
       campaign_id, cost AS cost_eur, "timestamp" AS touchpoint_at,
       CAST("timestamp" AS DATE) AS touchpoint_date,
       CAST(date_trunc('month', "timestamp") AS DATE) AS touchpoint_month,
       CASE WHEN starts_with(campaign_id, 'INFL-') THEN split_part(campaign_id, '-', 2) END AS influencer_code,
       CASE WHEN starts_with(campaign_id, 'INFL-') THEN split_part(campaign_id, '-', 3) END AS influencer_creator,
       resolved_to_conversion AS is_resolved_to_conversion,
       customer_id IS NOT NULL AS is_identified_customer
FROM marketing_touchpoints
"""

CONSOLIDATE_ORDER_LINES_SQL = """
SELECT order_id || '::' || product_sku AS order_line_id, order_id, product_sku,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       round(sum(quantity * unit_price), 2) AS line_amount_eur,
       CASE WHEN sum(quantity) <> 0 THEN round(sum(quantity * unit_price) / sum(quantity), 4) END AS unit_price_eur,
       count(*) > 1 AS was_consolidated
FROM shop_order_lines
GROUP BY order_id, product_sku
"""
