"""Attribution and acquisition-cost queries over the censored touch window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import attribution as a
from brewstat.session import materialize, scratch_dir
from brewstat.operators.subscriptions import first_years
from brewstat.plans.workspace import Workspace
from brewstat.sources.marts import write_mart


class AttributionInputs:
    """The censoring cutoff, the window of touches and the credit tables of one source folder.

    Each table is built on first use. The cutoff and the small per-channel tables are written
    once (they feed many others), which keeps combined plans small. The window only filters the
    stored attribution mart, so it is no second copy of the touches.
    """

    def __init__(self, ws: Workspace, censor_days: int = 70):
        self.ws = ws
        self.censor_days = censor_days

    @cached_property
    def cutoff(self) -> DataFrame:
        return materialize(a.censor_cutoff(self.ws.history_end, self.censor_days), "cutoff")

    @cached_property
    def window(self) -> DataFrame:
        return a.censored_window(self.ws.attribution, self.cutoff)

    @cached_property
    def heuristic(self) -> DataFrame:
        return materialize(a.heuristic_credit(self.window), "heuristic-credit")

    @cached_property
    def transitions(self) -> DataFrame:
        return materialize(a.markov_transitions(self.window), "transitions")

    @cached_property
    def markov(self) -> DataFrame:
        return materialize(a.removal_credit(self.transitions), "markov-credit")

    @cached_property
    def credits(self) -> DataFrame:
        return materialize(a.all_credits(self.heuristic, self.markov), "credits")

    @cached_property
    def gap(self) -> DataFrame:
        return materialize(a.attribution_gap(self.window, self.ws.first_subscription, self.cutoff), "gap")

    @cached_property
    def cac(self) -> DataFrame:
        return materialize(a.cac_by_channel(self.credits, self.window, self.gap), "cac")


def inputs(spark: SparkSession, root: str) -> AttributionInputs:
    """The session's attribution inputs for a source folder (built once, shared by the attribution queries)."""
    ws = Workspace.of(spark, root)
    return ws.memo("attribution", lambda: AttributionInputs(ws))


def _apparent_cac(ws: Workspace) -> DataFrame:
    return a.apparent_cac(ws.touchpoints, ws.first_subscription, a.censor_cutoff(ws.history_end))


def touchpoint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Touches, raw and claim-weighted cost, people and anonymous touches by attribution status and by channel."""
    return a.touchpoint_summary(Workspace.of(spark, root).attribution)


def apparent_cac_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Raw monthly spend over first subscriptions that month, flagging months past the censoring cutoff."""
    return _apparent_cac(Workspace.of(spark, root)).drop("touches")


def apparent_cac_drop(spark: SparkSession, root: str, first_month: str = "2026-01-01",
                      last_month: str = "2026-04-01") -> DataFrame:
    """Last month's apparent acquisition cost against a stable baseline: the bias of journeys still under way."""
    return a.apparent_cac_drop(_apparent_cac(Workspace.of(spark, root)), first_month, last_month)


def censored_touch_window(spark: SparkSession, root: str) -> DataFrame:
    """Touches usable for attribution: on or before the cutoff, without persons who convert after it."""
    return inputs(spark, root).window.select(*a.WINDOW_COLUMNS)


def shared_code_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Raw against claim-weighted cost per influencer code and creator, and how much sharing overstates spend."""
    return a.shared_code_inflation(inputs(spark, root).window)


def tracking_loss(spark: SparkSession, root: str) -> DataFrame:
    """Share of touches flagged by the ad platform as converting, per month and channel."""
    return a.tracking_loss(Workspace.of(spark, root).touchpoints)


def attribution_gap(spark: SparkSession, root: str) -> DataFrame:
    """Spend reaching no known person, sign-ups without a usable touch, and attributable against loaded CAC."""
    return inputs(spark, root).gap


def journey_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each person's ordered channel path in the window and whether it ends in a subscription."""
    return a.journey_paths(inputs(spark, root).window)


def heuristic_attribution(spark: SparkSession, root: str) -> DataFrame:
    """First-touch, last-touch and linear credit per channel over converting journeys, scaled to 100."""
    return inputs(spark, root).heuristic


def markov_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts and probabilities of moves between journey states (start, channels, conversion, null)."""
    return inputs(spark, root).transitions


def markov_removal_credit(spark: SparkSession, root: str) -> DataFrame:
    """Conversion probability of the journey chain, its drop with each channel removed, and the credit."""
    return inputs(spark, root).markov


def attribution_model_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the range of credit across the four attribution models."""
    return a.model_spread(inputs(spark, root).credits)


def cac_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition cost per channel under each attribution model, with loaded CAC carrying anonymous spend."""
    return inputs(spark, root).cac


def campaign_cac(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition cost of each campaign within its channel, by first-touch, last-touch and linear credit."""
    ins = inputs(spark, root)
    return a.campaign_cac(ins.window, ins.gap)


def attribution_gap_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, touches and spend that reach no known person, and how much they raise its acquisition cost."""
    ins = inputs(spark, root)
    return a.gap_by_channel(ins.window, ins.cac)


def journey_lengths(spark: SparkSession, root: str) -> DataFrame:
    """How many touches journeys have, and how often journeys of each length end in a subscription."""
    return a.journey_lengths(inputs(spark, root).window)


def tracking_outage_effect(spark: SparkSession, root: str, start: str = "2025-01-15", end: str = "2025-06-30",
                           controls: Sequence[str] = ("organic", "podcast_ads", "referral")) -> DataFrame:
    """Conversion-tracking rate inside and outside an outage per channel, against channels that it spares."""
    return a.outage_effect(Workspace.of(spark, root).touchpoints, start, end, controls)


# DuckDB statement of the tracking-loss table, used to test the Spark job.
TRACKING_LOSS_SQL = """
WITH t AS (SELECT DISTINCT touchpoint_id,
                  CAST(date_trunc('month', "timestamp") AS DATE) AS month,
                  CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'direct_unknown'
                       ELSE translate(lower(trim(channel)), '- ', '__') END AS channel,
                  resolved_to_conversion
           FROM marketing_touchpoints)
SELECT month, channel, count(*) AS touches, count(*) FILTER (WHERE resolved_to_conversion) AS resolved,
       count(*) FILTER (WHERE resolved_to_conversion) / count(*) AS resolved_rate
FROM t GROUP BY month, channel
"""


def cac_ltv_by_region(spark: SparkSession, root: str) -> DataFrame:
    """What each channel costs and returns around each store city: acquisition cost against first-year revenue."""
    i = inputs(spark, root)
    regions = i.ws.customer_dim.select("customer_key", F.col("home_store_id").alias("store_id")).join(
        i.ws.stores.select("store_id", F.col("city").alias("region")), "store_id").drop("store_id")
    years = first_years(i.ws.panel, i.ws.subscriptions.where("NOT is_gifted"), 11)
    return a.cac_ltv_by_region(i.window, i.gap, regions, years)


def creator_audit(spark: SparkSession, root: str) -> DataFrame:
    """Influencer creators by the customers they bring: cost, retention after a year and first-year revenue."""
    i = inputs(spark, root)
    first = i.ws.subscriptions_with_person.groupBy("customer_key").agg(
        F.min(F.struct("start_date", "subscription_id", "cohort_month", "is_gifted")).alias("s")).select("s.*")
    return a.creator_audit(i.window, i.gap, first_years(i.ws.panel, first.where("NOT is_gifted"), 12))


def marginal_cac(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Acquisition cost of each channel at each spending step and between steps.

    The spend, conversions and cost per channel and month behind it are written to
    ``target``, by default a new folder in the shared checkpoint directory.
    """
    i = inputs(spark, root)
    target = target or scratch_dir(spark, "monthly-cost")
    write_mart(a.monthly_cost(i.window, i.gap), target)
    return a.marginal_cac(spark.read.parquet(target))


def late_touch_effect(spark: SparkSession, root: str) -> DataFrame:
    """How credit changes when touches after a customer's first subscription don't count in the journey."""
    i = inputs(spark, root)
    return a.late_touch_effect(i.window, i.heuristic)
