"""Contact lists for campaigns, and what became of failed subscription charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstat.operators.rfm import with_segments


def audiences(scores: DataFrame, subscriptions: DataFrame, identity: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per (audience, person) with the person's latest usable email.

    ``scores``: RFM scores; ``subscriptions``: staged, with ``customer_key``; ``persons``: the person
    dimension. Persons without an email address are left out.
    """
    ended = F.col("cancel_date").isNotNull()
    held = subscriptions.groupBy("customer_key").agg(
        F.bool_or(~ended).alias("_live"), F.bool_or(ended & F.col("is_involuntary_churn")).alias("_lost_charge"),
        F.bool_or(ended & F.col("is_gifted")).alias("_ended_gift"))
    email = identity.where(F.contains("email_clean", F.lit("@"))).groupBy("customer_key").agg(
        F.max_by("email_clean", F.struct("signup_date", "customer_id")).alias("email"))
    segments = with_segments(scores).select("customer_key", "segment")
    rows = persons.select("customer_key", "lifetime_revenue_eur", "last_activity_date").join(
        email, "customer_key").join(segments, "customer_key", "left").join(held, "customer_key", "left")
    lists = {
        "winback": F.col("segment") == "at_risk",
        "subscription_offer": (F.col("segment") == "champions") & F.col("_live").isNull(),
        "payment_rescue": F.col("_lost_charge") & ~F.col("_live"),
        "gift_conversion": F.col("_ended_gift") & ~F.col("_live"),
    }
    audience = F.explode(F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in lists.items()])))
    return rows.select(audience.alias("audience"), "customer_key", "email", "lifetime_revenue_eur", "last_activity_date")


def payment_recovery(events: DataFrame, subscriptions: DataFrame, state: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per subscription and day with a failed charge, and how it ended.

    A case lasts until the subscription's next one. It is recovered by a successful retry, else lost
    if the subscription is cancelled meanwhile, else open. ``subscriptions`` carry ``customer_key``.
    """
    days = events.where(F.col("event_type").isin("payment_failed", "payment_retried_ok")).groupBy(
        "subscription_id", "event_date").agg(
        F.bool_or(F.col("event_type") == "payment_failed").alias("_failed"),
        F.bool_or(F.col("event_type") == "payment_retried_ok").alias("_retried"))
    by_day = Window.partitionBy("subscription_id").orderBy("event_date")
    case_day = F.last(F.when(F.col("_failed"), F.col("event_date")), ignorenulls=True).over(by_day)
    cases = days.withColumn("failed_date", case_day).where(F.col("failed_date").isNotNull()).groupBy(
        "subscription_id", "failed_date").agg(F.min(F.when(F.col("_retried"), F.col("event_date"))).alias("_retry"))
    in_order = Window.partitionBy("subscription_id").orderBy("failed_date")
    cases = cases.select("*", F.row_number().over(in_order).alias("case_number"),
                         F.lead("failed_date").over(in_order).alias("_next"))
    plan = state.select("subscription_id", F.col("month_start").alias("_month"), F.col("plan_at_month").alias("plan"))
    holders = subscriptions.select("subscription_id", "customer_key", "tier", "cancel_date", "is_involuntary_churn")
    rows = cases.withColumn("_month", F.trunc("failed_date", "month")).join(holders, "subscription_id", "left").join(
        plan, ["subscription_id", "_month"], "left").join(
        F.broadcast(prices.select("tier", "plan", "monthly_price_eur")), ["tier", "plan"], "left")
    cancelled = (F.col("cancel_date") >= F.col("failed_date")) & (
        F.col("_next").isNull() | (F.col("cancel_date") < F.col("_next")))
    outcome = (F.when(F.col("_retry").isNotNull(), "recovered")
               .when(cancelled & F.col("is_involuntary_churn"), "payment_churn")
               .when(cancelled, "other_churn").otherwise("open"))
    resolved = F.coalesce("_retry", F.when(cancelled, F.col("cancel_date")))
    return rows.select(
        "subscription_id", "failed_date", "customer_key", "case_number",
        F.coalesce("monthly_price_eur", F.lit(0.0)).alias("monthly_price_eur"), outcome.alias("outcome"),
        resolved.alias("resolved_date"), F.datediff(resolved, "failed_date").cast("int").alias("days_to_outcome"))
