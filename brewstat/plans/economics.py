"""Unit-economics queries: which acquisition channel returns most for what it costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import economics as e
from brewstat.plans.attribution import AttributionInputs
from brewstat.plans.retention import channel_ltv
from brewstat.plans.workspace import Workspace
from brewstat.session import materialize


class Economics:
    """LTV per channel, CAC per channel and their join, for one source folder."""

    def __init__(self, ws: Workspace, min_cohort: int = 10):
        self.ws = ws
        self.attribution = ws.memo("attribution", lambda: AttributionInputs(ws))
        self.ltv = materialize(channel_ltv(ws, min_cohort))
        self.cross = materialize(e.cac_ltv(self.ltv, self.attribution.cac))


def economics(spark: SparkSession, root: str, min_cohort: int = 10) -> Economics:
    """The session's LTV, CAC and their join for a source folder (built once per cohort minimum)."""
    ws = Workspace.of(spark, root)
    return ws.memo(f"economics:{min_cohort}", lambda: Economics(ws, min_cohort))


def cac_ltv_by_channel(spark: SparkSession, root: str, min_cohort: int = 10) -> DataFrame:
    """LTV against loaded CAC per acquisition channel, with payback, margin and a verdict.

    ``min_cohort`` is the smallest monthly start cohort kept in the retention curves
    behind LTV (10 by default; lower it only for very small samples).
    """
    return economics(spark, root, min_cohort).cross


def ltv_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much of the best-to-worst channel LTV gap comes from ARPU and how much from lifetime."""
    return e.ltv_drivers(channel_ltv(Workspace.of(spark, root)))


def ranking_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Channel LTV-to-CAC ratio and rank under four cost and value definitions."""
    ec = economics(spark, root)
    return e.ranking_robustness(ec.cross, ec.ltv, ec.attribution.cac)


def margin_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """LTV-to-CAC ratio at several gross margins and the margin each channel needs to reach 3."""
    return e.margin_sensitivity(economics(spark, root).cross)


def blended_economics(spark: SparkSession, root: str) -> DataFrame:
    """Whole-business unit economics: weighted LTV over overall loaded CAC, slowest payback, unpriced weight."""
    ec = economics(spark, root)
    return e.blended_economics(ec.cross, ec.attribution.cac, ec.attribution.gap, ec.ws.panel)


def monthly_business_series(ws: Workspace) -> DataFrame:
    """Subscriber stock and revenue/cash flows per panel month."""
    return ws.panel.groupBy(F.col("month_start").alias("month")).agg(
        F.count_if("is_active_net_of_pauses").cast("double").alias("active_net_of_pauses"),
        F.sum("recognized_revenue_eur").alias("recognized_revenue_eur"),
        F.sum("collected_eur").alias("collected_eur"))


def growth_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Last value and growth of the subscriber stock and of revenue and cash flows."""
    series = monthly_business_series(Workspace.of(spark, root))
    return e.growth_kpis(series, ["active_net_of_pauses"], ["recognized_revenue_eur", "collected_eur"])
