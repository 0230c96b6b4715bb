"""Follow-up of single records: charges that never arrived in the feed, and subscription pauses to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Payment events and the status of the charge that each must have.
CHARGE_STATUS = {"payment_failed": "failed", "payment_retried_ok": "retried_success"}


def missing_charges(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment events without a charge of their own: subscription, day, event type and how many are ``missing``.

    A charge belongs to an event of the same subscription, day and outcome; two equal events need
    two charges. ``payments`` hold one row per charge.
    """
    status = F.create_map(*[F.lit(x) for pair in CHARGE_STATUS.items() for x in pair])
    wanted = events.where(F.col("event_type").isin(*CHARGE_STATUS)).select(
        "subscription_id", F.col("event_date").alias("day"), status[F.col("event_type")].alias("status"),
        F.col("event_type"), F.lit(1).alias("_step"))
    charged = payments.where(F.col("status").isin(*CHARGE_STATUS.values())).select(
        "subscription_id", F.col("payment_date").alias("day"), "status", F.lit(None).cast("string").alias("event_type"),
        F.lit(-1).alias("_step"))
    return wanted.unionByName(charged).groupBy("subscription_id", "day", "status").agg(
        F.max("event_type").alias("event_type"), F.sum("_step").alias("missing")).where("missing > 0").select(
        "subscription_id", "day", "event_type", "missing")


def charge_reconciliation(events: DataFrame, payments: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per calendar day with its charges, collected cash, payment events and missing charges.

    The calendar runs from the first to the last day with a charge or payment event.
    ``missing``: see :func:`missing_charges`.
    """
    charges = payments.groupBy(F.col("payment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("charges"), F.sum(F.when(F.col("is_collected"), F.col("amount_eur"))).alias("collected_eur"))
    happened = events.where(F.col("event_type").isin(*CHARGE_STATUS)).groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("payment_events"))
    lost = missing.groupBy("day").agg(F.sum("missing").alias("missing_charges"))
    days = charges.join(happened, "day", "full").join(lost, "day", "left")
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    return calendar.join(days, "day", "left").select(
        "day", F.coalesce("charges", F.lit(0)).alias("charges"), F.coalesce("collected_eur", F.lit(0.0)).alias("collected_eur"),
        F.coalesce("payment_events", F.lit(0)).alias("payment_events"),
        F.coalesce("missing_charges", F.lit(0)).alias("missing_charges"),
        (F.coalesce("missing_charges", F.lit(0)) > 0).alias("is_incomplete"))


def pause_returns(events: DataFrame, subscriptions: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per pause: its end, its outcome and the contracted revenue it parked.

    A pause ends with the next resumption, else with the cancellation, else it is open. A paused
    month belongs to the latest pause that began by its last day. ``subscriptions`` carry
    ``customer_key``; ``panel`` is the monthly subscription panel.
    """
    in_order = Window.partitionBy("subscription_id").orderBy("event_date", "event_id")
    # Only changes count: pauses and resumptions alternate from the first pause on.
    before = F.coalesce(F.lag("event_type").over(in_order), F.lit("resumed"))
    changes = events.where(F.col("event_type").isin("paused", "resumed")).select(
        "subscription_id", "event_id", "event_type", "event_date", before.alias("_before")).where("event_type != _before")
    pauses = changes.select(
        "subscription_id", "event_type", F.col("event_date").alias("paused_date"),
        F.lead("event_date").over(in_order).alias("_resumed"), F.lead("event_date", 2).over(in_order).alias("_next"),
        ((F.row_number().over(in_order) + 1) / 2).cast("int").alias("pause_number")).where("event_type = 'paused'")
    months = panel.where("paused_mrr_eur != 0").select(
        F.col("subscription_id").alias("_id"), F.last_day("month_start").alias("_month_end"), "paused_mrr_eur")
    during = (F.col("subscription_id") == F.col("_id")) & (F.col("_month_end") >= F.col("paused_date")) & (
        F.col("_next").isNull() | (F.col("_month_end") < F.col("_next")))
    parked = pauses.join(months, during).groupBy("subscription_id", "pause_number").agg(
        F.sum("paused_mrr_eur").alias("_parked"))
    rows = pauses.join(parked, ["subscription_id", "pause_number"], "left").join(
        subscriptions.select("subscription_id", "customer_key", "cancel_date"), "subscription_id", "left")
    outcome = F.when(F.col("_resumed").isNotNull(), "resumed").when(F.col("cancel_date").isNotNull(), "cancelled").otherwise("open")
    end = F.coalesce("_resumed", "cancel_date")
    return rows.select(
        "subscription_id", "pause_number", "customer_key", "paused_date", outcome.alias("outcome"), end.alias("end_date"),
        F.datediff(end, "paused_date").alias("days_paused"), F.coalesce("_parked", F.lit(0.0)).alias("parked_eur"))
