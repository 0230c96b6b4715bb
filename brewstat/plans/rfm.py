"""RFM segmentation and customer-value queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import rfm
from brewstat.plans.workspace import Workspace
from brewstat.session import materialize


def scores(ws: Workspace) -> DataFrame:
    """RFM scores as of the history end (the latest date in the feeds), written once per workspace."""
    def build() -> DataFrame:
        as_of = ws.history_end.select(F.col("history_end").alias("as_of"))
        base = materialize(rfm.rfm_base(ws.shop_orders, ws.lines, ws.identity, as_of), "rfm-base")
        return materialize(rfm.rfm_scores(base), "rfm")

    return ws.memo("rfm_scores", build)


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Shop orders and revenue by sales channel and whether the buyer is identified."""
    ws = Workspace.of(spark, root)
    return rfm.identity_coverage(ws.shop_orders, ws.lines)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary values and tie-aware 1-5 scores of identified shop buyers."""
    return scores(Workspace.of(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Eight RFM segments with size, median recency, mean frequency and spend, and shares."""
    return rfm.rfm_segments(scores(Workspace.of(spark, root)))


def rfm_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers and mean spend in each of the 25 recency-by-frequency score cells."""
    return rfm.rfm_matrix(scores(Workspace.of(spark, root)))


def segment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per RFM segment, how many persons subscribe, still subscribe or bought a machine."""
    ws = Workspace.of(spark, root)
    return rfm.segment_overlap(scores(ws), ws.customer_dim)


def customer_value_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Mean lifetime, subscription, shop and machine revenue per person by acquisition channel."""
    return rfm.customer_value_by_channel(Workspace.of(spark, root).customer_dim)


# DuckDB statement of shop identity coverage, used to test the Spark job.
IDENTITY_COVERAGE_SQL = """
WITH l AS (SELECT order_id, round(sum(quantity * unit_price), 2) AS amount
           FROM shop_order_lines GROUP BY order_id, product_sku),
a AS (SELECT order_id, sum(amount) AS amount FROM l GROUP BY order_id),
o AS (SELECT o.order_id, o.customer_id IS NOT NULL AS is_identified, a.amount,
             CASE WHEN replace(lower(trim(channel)), '-', '_') IN ('online', 'web', 'ecommerce') THEN 'online'
                  WHEN replace(lower(trim(channel)), '-', '_') IN ('store', 'boutique', 'retail') THEN 'store'
                  ELSE 'unknown' END AS sales_channel
      FROM shop_orders o LEFT JOIN a USING (order_id)),
g AS (SELECT sales_channel, is_identified, count(DISTINCT order_id) AS orders,
             coalesce(sum(amount), 0) AS rev FROM o GROUP BY ALL)
SELECT sales_channel, is_identified, orders, round(rev, 2) AS revenue_eur,
       orders / sum(orders) OVER (PARTITION BY sales_channel) AS order_share,
       CASE WHEN sum(rev) OVER (PARTITION BY sales_channel) <> 0
            THEN rev / sum(rev) OVER (PARTITION BY sales_channel) END AS revenue_share
FROM g
"""


# DuckDB statement of the RFM scores (average ranks from rank() and tie counts), used to test the Spark job.
RFM_SCORES_SQL = """
WITH l AS (SELECT order_id, round(sum(quantity * unit_price), 2) AS amount
           FROM shop_order_lines GROUP BY order_id, product_sku),
a AS (SELECT order_id, sum(amount) AS amount FROM l GROUP BY order_id),
c AS (SELECT customer_id, CAST(signup_date AS DATE) AS signup_date,
             CASE WHEN email_raw IS NULL THEN '#' || customer_id ELSE
               replace(split_part(split_part(lower(trim(email_raw)), '@', 1), '+', 1), '.', '') || '@' ||
               CASE split_part(lower(trim(email_raw)), '@', 2)
                    WHEN 'googlemail.com' THEN 'gmail.com' WHEN 'me.com' THEN 'icloud.com'
                    WHEN 'outlook.com' THEN 'hotmail.com' WHEN 'yahoo.es' THEN 'yahoo.com'
                    WHEN 'mailbox-mobile.example' THEN 'mailbox.example'
                    WHEN 'postal-eu.example' THEN 'postal.example'
                    ELSE split_part(lower(trim(email_raw)), '@', 2) END END AS person
      FROM customers),
ident AS (SELECT customer_id, arg_min(customer_id, (signup_date, customer_id)) OVER (PARTITION BY person) AS customer_key
          FROM c),
h AS (SELECT CAST(greatest((SELECT max(start_date) FROM subscriptions), (SELECT max(cancel_date) FROM subscriptions),
                           (SELECT max(event_date) FROM subscription_events), (SELECT max(ship_date) FROM shipments),
                           (SELECT max(payment_date) FROM payments), (SELECT max(order_date) FROM shop_orders),
                           (SELECT max(order_date) FROM machine_orders),
                           (SELECT max("timestamp") FROM marketing_touchpoints)) AS DATE) AS as_of),
base AS (SELECT i.customer_key,
                CAST(date_diff('day', max(CAST(o.order_date AS DATE)), (SELECT as_of FROM h)) AS INTEGER) AS recency_days,
                count(DISTINCT o.order_id) AS frequency, round(coalesce(sum(a.amount), 0), 2) AS monetary
         FROM shop_orders o JOIN ident i ON i.customer_id = o.customer_id LEFT JOIN a USING (order_id)
         GROUP BY i.customer_key),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days) - 1 + (count(*) OVER (PARTITION BY recency_days) + 1) / 2.0 AS ar,
             rank() OVER (ORDER BY frequency) - 1 + (count(*) OVER (PARTITION BY frequency) + 1) / 2.0 AS af,
             rank() OVER (ORDER BY monetary) - 1 + (count(*) OVER (PARTITION BY monetary) + 1) / 2.0 AS am
      FROM base)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(6 - least(5, greatest(1, ceil(5 * ar / n))) AS INTEGER) AS r_score,
       CAST(least(5, greatest(1, ceil(5 * af / n))) AS INTEGER) AS f_score,
       CAST(least(5, greatest(1, ceil(5 * am / n))) AS INTEGER) AS m_score,
       CAST(CAST(6 - least(5, greatest(1, ceil(5 * ar / n))) AS INTEGER) AS VARCHAR)
         || CAST(CAST(least(5, greatest(1, ceil(5 * af / n))) AS INTEGER) AS VARCHAR)
         || CAST(CAST(least(5, greatest(1, ceil(5 * am / n))) AS INTEGER) AS VARCHAR) AS rfm_code
FROM r
"""
