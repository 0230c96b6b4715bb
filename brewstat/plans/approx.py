"""Approximate monthly buyer counts and order-value quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators.approx import approx_distinct, approx_quantiles
from brewstat.plans.workspace import Workspace


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct identified shop buyers and active subscribers (sign-up records) per month with shop orders."""
    ws = Workspace.of(spark, root)
    buyers = approx_distinct(ws.shop_orders.withColumnRenamed("order_month", "month"), ["month"], "customer_id",
                             "buyers")
    active = ws.state.where("is_active_eom").select(F.col("month_start").alias("month"), "customer_id")
    subscribers = approx_distinct(active, ["month"], "customer_id", "subscribers")
    months = ws.shop_orders.select(F.col("order_month").alias("month")).distinct()
    return months.join(buyers, "month", "left").join(subscribers, "month", "left").select(
        "month", F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.col("subscribers"), F.lit(0)).cast("bigint").alias("subscribers"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shop order value per month and sales channel."""
    ws = Workspace.of(spark, root)
    amounts = ws.lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("_v"))
    orders = ws.shop_orders.join(amounts, "order_id", "left").select(
        F.col("order_month").alias("month"), "sales_channel", F.coalesce(F.col("_v"), F.lit(0.0)).alias("order_value"))
    return approx_quantiles(orders, ["month", "sales_channel"], "order_value")
