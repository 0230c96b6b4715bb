"""Risk of cancelling within 90 days, learned from what earlier days showed and what followed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewstat.functions.normalize import plan_months

HORIZON_DAYS = 90
# Facts that set a subscription's risk, the strongest first. Each takes a handful of values.
FACTS = ("charge_failed", "is_gifted", "renewal_due", "plan_length", "was_paused", "quarters_old")
# A group's own rate counts as much as that of the wider group once it has this many subscriptions.
PRIOR_WEIGHT = 50


def facts_by_day(subscriptions: DataFrame, events: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Every live subscription on ``as_of`` and every 90 days before it, with :data:`FACTS` known that day.

    ``age`` is the number of 90-day steps before ``as_of``; ``cancelled`` tells whether the
    subscription was cancelled in the 90 days after ``day``. Plan, pauses, charges and failures come from dated
    records up to the day, never from the subscription's state today.
    """
    last = F.to_date(F.lit(as_of))
    steps = F.floor(F.datediff(last, "start_date") / HORIZON_DAYS).cast("int")
    days = subscriptions.where(F.col("start_date") <= last).select(
        "subscription_id", "start_date", "cancel_date", "is_gifted", F.explode(F.sequence(F.lit(0), steps)).alias("age"))
    days = days.withColumn("day", F.date_sub(last, F.col("age") * HORIZON_DAYS)).where(
        F.col("cancel_date").isNull() | (F.col("cancel_date") > F.col("day"))).withColumn("_kind", F.lit(1))

    kind = F.col("event_type")
    happened = events.where((F.col("event_date") <= last) & (kind != "cancelled")).select(
        "subscription_id", F.col("event_date").alias("day"), F.col("event_id").alias("_id"), F.lit(0).alias("_kind"),
        F.when(kind.isin("created", "upgraded", "downgraded"), F.col("new_plan")).alias("_plan"),
        F.when(kind.isin("payment_failed", "payment_retried_ok"), kind == "payment_failed").alias("_failed"),
        F.when(kind == "paused", True).alias("_paused"))
    charged = payments.where((F.col("payment_date") <= last) & F.col("is_collected")).select(
        "subscription_id", F.col("payment_date").alias("day"), F.lit(0).alias("_kind"), F.col("payment_date").alias("_charged"))
    rows = days.unionByName(happened, allowMissingColumns=True).unionByName(charged, allowMissingColumns=True)
    so_far = Window.partitionBy("subscription_id").orderBy("day", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    def latest(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(so_far)

    known = rows.select("*", latest("_plan").alias("plan"), latest("_charged").alias("last_charge"),
                        F.coalesce(latest("_failed"), F.lit(False)).alias("charge_failed"),
                        F.coalesce(latest("_paused"), F.lit(False)).alias("was_paused")).where("_kind = 1")
    length = F.coalesce(plan_months(F.col("plan")), F.lit(1)).cast("int")
    renewal = F.add_months(F.coalesce("last_charge", "start_date"), length)
    return known.select(
        "subscription_id", "age", "day", "charge_failed", "is_gifted",
        (renewal <= F.date_add("day", HORIZON_DAYS)).alias("renewal_due"), length.alias("plan_length"), "was_paused",
        F.least(F.lit(8), F.floor(F.datediff("day", "start_date") / HORIZON_DAYS)).cast("int").alias("quarters_old"),
        F.coalesce(F.col("cancel_date") <= F.date_add("day", HORIZON_DAYS), F.lit(False)).alias("cancelled"))


def churn_scores(facts: DataFrame, snapshots: int = 2) -> DataFrame:
    """Probability that each subscription live on a snapshot is cancelled within 90 days.

    ``facts``: see :func:`facts_by_day`; the latest ``snapshots`` days are scored, each from the days
    whose 90 days were over by then. A score starts from the share of all subscriptions that
    cancelled and moves, fact by fact, towards the share in the group that agrees in one more
    fact; small groups move it less. Without any history the score is 0.5. Counts are
    whole numbers, so equal history gives equal scores however the rows are spread.
    """
    groups = facts.groupBy("age", *FACTS).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("cancelled").alias("_cancelled"))
    # A day counts for every later snapshot, and for its own with no weight, so that each scored group has a row.
    past = F.col("age") > F.col("snapshot")
    counts = groups.withColumn("snapshot", F.explode(F.sequence(F.lit(0), F.least(F.col("age"), F.lit(snapshots - 1))))).groupBy(
        "snapshot", *FACTS).agg(F.sum(F.when(past, F.col("_n")).otherwise(0)).alias("_n"),
                                F.sum(F.when(past, F.col("_cancelled")).otherwise(0)).alias("_cancelled"))
    score = F.lit(0.5)
    for depth in range(len(FACTS) + 1):
        alike = Window.partitionBy("snapshot", *FACTS[:depth])
        weight = PRIOR_WEIGHT if depth else 1
        counts = counts.withColumn("_score", (F.sum("_cancelled").over(alike) + weight * score) / (
            F.sum("_n").over(alike) + weight))
        score = F.col("_score")
    scores = counts.select(F.col("snapshot").alias("age"), *FACTS, "_score")
    return facts.where(F.col("age") < snapshots).join(F.broadcast(scores), ["age", *FACTS]).select(
        F.col("day").alias("snapshot_date"), "subscription_id", F.col("_score").alias("score"),
        F.when(F.col("age") > 0, F.col("cancelled")).alias("cancelled_90d"))
