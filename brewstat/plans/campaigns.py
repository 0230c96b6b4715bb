"""Campaign contact lists, churn risk, and the follow-up of failed or missing charges and of pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewstat.operators import campaigns as c
from brewstat.operators import churn, followup
from brewstat.plans.rfm import scores
from brewstat.plans.workspace import Workspace
from brewstat.session import materialize, scratch_dir


def campaign_audiences(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one contact list per campaign (win-back, subscription offer, payment rescue, gift conversion).

    Each list is a folder ``audience=<name>`` of Parquet files under ``target``, by default a new
    folder in the shared checkpoint directory. Returns all lists.
    """
    ws = Workspace.of(spark, root)
    lists = c.audiences(scores(ws), ws.subscriptions_with_person, ws.identity, ws.customer_dim)
    target = target or scratch_dir(spark, "audiences")
    lists.write.partitionBy("audience").parquet(target)
    return spark.read.schema(lists.schema).parquet(target).select(*lists.columns)


def payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Every failed subscription charge and its outcome: recovered, payment churn, other churn or open."""
    ws = Workspace.of(spark, root)
    return c.payment_recovery(ws.events, ws.subscriptions_with_person, ws.state, ws.price_list)


def pause_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every subscription pause with its end, its outcome and the contracted revenue it parked."""
    ws = Workspace.of(spark, root)
    return followup.pause_returns(ws.events, ws.subscriptions_with_person, ws.panel)


def charge_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Charges against payment events per day.

    The charges to fetch again are written as Parquet under ``target``, by default a new folder in
    the shared checkpoint directory: subscription, day, event type and how many are missing.
    """
    ws = Workspace.of(spark, root)
    target = target or scratch_dir(spark, "missing-charges")
    missing = followup.missing_charges(ws.events, ws.payments)
    missing.write.parquet(target)
    return followup.charge_reconciliation(ws.events, ws.payments, spark.read.schema(missing.schema).parquet(target))


def churn_scores(spark: SparkSession, root: str, as_of: str = "2026-08-31") -> DataFrame:
    """Risk of cancelling within 90 days for every live subscription, on ``as_of`` and 90 days earlier.

    The earlier snapshot is a backtest: ``cancelled_90d`` tells what happened.
    """
    ws = Workspace.of(spark, root)
    facts = churn.facts_by_day(ws.subscriptions, ws.events, ws.payments, as_of)
    return churn.churn_scores(materialize(facts, "churn-facts"))
