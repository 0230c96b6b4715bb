"""Whole-pipeline jobs: refresh all analyses, headline KPIs and dashboard exports.

One :class:`Results` object per source folder builds every analysis on one
:class:`Workspace`, so identity, the timeline, the panel and the attribution
window are written once and shared by all of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import attribution as attribution_ops
from brewstat.operators import demand as demand_ops
from brewstat.operators import economics as e
from brewstat.operators import retention as r
from brewstat.operators import rfm
from brewstat.operators import timeseries as ts
from brewstat.plans.attribution import AttributionInputs
from brewstat.plans.demand import Demand
from brewstat.plans.economics import Economics, monthly_business_series
from brewstat.plans.retention import CHANNEL
from brewstat.plans.rfm import scores as rfm_scores_of
from brewstat.plans.timeseries import SERIES, monthly_decomposition
from brewstat.plans.workspace import Workspace
from brewstat.session import materialize, scratch_dir
from brewstat.sources.export import export_csv, write_json


# Columns of each dashboard table; a table with any other column is not exported.
DASHBOARD_COLUMNS = {
    "subscribers_monthly": ("month_start", "live", "active_eom", "active_net_of_pauses", "paused", "new_subscriptions",
                            "is_outlier"),
    "revenue_by_channel": ("month", "stream", "revenue_eur", "month_share", "overall_share"),
    "payment_gap": ("month_start", "collected_eur", "contracted_mrr_eur", "active", "payments_per_active", "cash_to_mrr",
                    "ratio_to_median", "neighbour_mean", "low_rank", "is_gap_month"),
    "capsule_demand": ("flavor", "month", "observed_units", "lost_units", "units", "lost_eur", "has_stockout"),
    "capsule_seasonality": ("flavor", "calendar_month", "seasonal_index", "peak_month", "trough_month", "amplitude",
                            "log2_index"),
    "stockouts": ("flavor", "run_start", "run_end", "reference_days", "expected_lines", "expected_units",
                  "expected_sub_units", "sub_ratio", "p_value", "adjusted_p", "is_stockout", "lost_units", "lost_eur"),
    "retention_by_channel": ("acquisition_channel", "age", "retention", "is_extrapolated", "raw_rises", "tail"),
    "cac_ltv": ("channel", "projected_ltv", "arpu", "loaded_cac", "ratio", "payback_months", "margin", "verdict",
                "is_cheapest", "is_best"),
    "cac_ltv_scenarios": ("scenario", "channel", "ratio", "rank", "changes_rank", "ratio_swing"),
    "attribution_by_model": ("model", "channel", "credit", "conversions", "cac", "loaded_cac", "spread"),
    "attribution_gap": ("channel", "is_paid", "touches", "orphan_touches", "orphan_share", "attributable_cost",
                        "orphan_cost", "total_cost", "cac_attributed", "cac_loaded", "cac_uplift"),
}


class Results:
    """Every analysis of one source folder, built lazily on a shared workspace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ws = Workspace.of(spark, root)

    @cached_property
    def attribution(self) -> AttributionInputs:
        return self.ws.memo("attribution", lambda: AttributionInputs(self.ws))

    @cached_property
    def demand(self) -> Demand:
        return self.ws.memo("demand", lambda: Demand(self.ws))

    @cached_property
    def reliable(self) -> DataFrame:
        curve = r.retention_curve(self.ws.state.where(~F.col("is_gifted")), [CHANNEL], min_cohort=10)
        return materialize(r.reliable_curve(curve, [CHANNEL]))

    @cached_property
    def ltv(self) -> DataFrame:
        return self.ws.memo("economics:10", lambda: Economics(self.ws)).ltv

    @cached_property
    def cross(self) -> DataFrame:
        return self.ws.memo("economics:10", lambda: Economics(self.ws)).cross

    @cached_property
    def scores(self) -> DataFrame:
        return rfm_scores_of(self.ws)

    @cached_property
    def stockouts(self) -> DataFrame:
        lost = self.demand.lost.groupBy("flavor", "run_start").agg(
            F.sum("imputed_units").alias("lost_units"), F.sum("lost_eur").alias("lost_eur"))
        return self.demand.tests.where("is_stockout").join(lost, ["flavor", "run_start"], "left").drop("share_units")

    @cached_property
    def seasonality(self) -> DataFrame:
        facts = self.ws.shop_facts.where((F.col("product_type") != "merch") & F.col("flavor").isNotNull())
        monthly = ts.build_series(facts, "order_date", "quantity", ["flavor"], freq="month")
        return ts.seasonal_index(monthly, ["flavor"]).withColumn("log2_index", F.log2("seasonal_index"))

    def analyses(self) -> dict[str, DataFrame]:
        ws, a = self.ws, self.attribution
        return {
            "subscribers_monthly": ts.active_base_series(ws.state),
            "revenue_mix": ts.revenue_mix(ws.panel, ws.shop_orders, ws.lines, ws.machine_orders),
            "payment_gap": ts.payment_gap(ws.panel),
            "capsule_seasonality": self.seasonality,
            "demand_mix": demand_ops.demand_mix(self.demand.grid),
            "stockouts": self.stockouts,
            "retention_by_channel": self.reliable,
            "ltv_by_channel": self.ltv,
            "rfm_segments": rfm.rfm_segments(self.scores),
            "attribution_by_model": a.credits,
            "attribution_gap": a.gap,
            "cac_by_channel": a.cac,
            "cac_ltv": self.cross,
            "cac_ltv_scenarios": e.ranking_robustness(self.cross, self.ltv, a.cac),
            "growth_kpis": e.growth_kpis(monthly_business_series(ws), ["active_net_of_pauses"],
                                         ["recognized_revenue_eur", "collected_eur"]),
        }

    def dashboard(self) -> dict[str, DataFrame]:
        """The eleven long dashboard tables; :data:`DASHBOARD_COLUMNS` declares their columns."""
        ws, a = self.ws, self.attribution
        lowest = F.coalesce(F.col("low_rank") == 1, F.lit(False))
        cac = a.cac.select("model", "channel", "conversions", "cac", "loaded_cac")
        unusual = ts.residual_outliers(monthly_decomposition(ws), SERIES).where(F.col("series") == "subscribers").select(
            F.to_date("ds").alias("month_start"), "is_outlier")
        return {
            "subscribers_monthly": ts.active_base_series(ws.state).join(unusual, "month_start", "left"),
            "revenue_by_channel": ts.revenue_mix(ws.panel, ws.shop_orders, ws.lines, ws.machine_orders),
            "payment_gap": ts.payment_gap(ws.panel).withColumn("is_gap_month", lowest),
            "capsule_demand": self.demand.monthly,
            "capsule_seasonality": self.seasonality,
            "stockouts": self.stockouts,
            "retention_by_channel": self.reliable,
            "cac_ltv": self.cross,
            "cac_ltv_scenarios": e.ranking_robustness(self.cross, self.ltv, a.cac),
            "attribution_by_model": a.credits.join(cac, ["model", "channel"], "left").join(
                attribution_ops.model_spread(a.credits).select("channel", "spread"), "channel"),
            "attribution_gap": attribution_ops.gap_by_channel(a.window, a.cac),
        }

    def kpis(self) -> DataFrame:
        """Long table (id, value, unit, period) of headline figures and sized opportunities."""
        ws, a = self.ws, self.attribution
        end = ws.history_end.select(F.col("history_end").alias("_end"))
        last_year = F.col("cancel_date") > F.date_sub(F.col("_end"), 365)
        priced = self.cross.where(F.col("verdict") != "unpriced").join(
            a.cac.where(F.col("model") == "markov").select("channel", "conversions"), "channel", "left")
        weighted = priced.agg(
            F.try_divide(F.sum(F.col("conversions") * F.col("projected_ltv")), F.sum("conversions")).alias("_ltv"),
            F.try_divide(F.sum(F.col("conversions") * F.col("arpu")), F.sum("conversions")).alias("weighted_arpu"))
        invol = ws.subscriptions.crossJoin(end).where(F.col("is_involuntary_churn") & last_year).agg(
            F.count(F.lit(1)).alias("_n")).crossJoin(weighted).select(
            (F.col("_n") * F.col("_ltv")).alias("involuntary_churn_value_per_year"))
        lost = self.stockouts.agg(F.coalesce(F.sum("lost_eur"), F.lit(0.0)).alias("lost_sales_eur"))
        flag = "had_welcome_discount"
        paid_state = ws.state.where(~F.col("is_gifted"))
        disc_curves = r.reliable_curve(r.retention_curve(paid_state, [flag], min_cohort=10), [flag])
        months = disc_curves.groupBy(flag).agg(F.sum("retention").alias("_m")).agg(
            (F.max(F.when(~F.col(flag), F.col("_m"))) - F.max(F.when(F.col(flag), F.col("_m")))).alias("_lost"))
        arpu = ws.panel.where(~F.col("is_gifted")).agg(
            F.avg(F.when(F.col("is_active_eom"), F.col("recognized_revenue_eur"))).alias("_arpu"))
        signups = ws.subscriptions.crossJoin(end).where(
            ~F.col("is_gifted") & F.col(flag) & (F.col("start_date") > F.date_sub(F.col("_end"), 365))).agg(
            F.count(F.lit(1)).alias("_n"))
        discount = months.crossJoin(arpu).crossJoin(signups).select(
            (F.col("_lost") * F.col("_arpu") * F.col("_n")).alias("discount_cost_per_year"))
        champions = rfm.with_segments(self.scores).where(F.col("segment") == "champions").join(
            ws.customer_dim.select("customer_key", "subscriptions"), "customer_key", "left").agg(
            F.count_if(F.coalesce(F.col("subscriptions"), F.lit(0)) == 0).cast("double").alias(
                "champions_without_subscription"))
        referral = a.cac.where((F.col("model") == "markov") & (F.col("channel") == "referral")).crossJoin(
            a.gap.select(F.col("loaded_cac").alias("_overall"))).agg(F.coalesce(F.sum(
                F.greatest(F.col("loaded_cac") - F.col("_overall"), F.lit(0.0)) * F.col("conversions")), F.lit(0.0))
            .alias("excess_referral_cost"))
        units = {"involuntary_churn_value_per_year": "eur", "lost_sales_eur": "eur", "discount_cost_per_year": "eur",
                 "champions_without_subscription": "persons", "excess_referral_cost": "eur", "weighted_arpu": "eur"}
        one = invol.crossJoin(lost).crossJoin(discount).crossJoin(champions).crossJoin(referral).crossJoin(
            weighted.select("weighted_arpu"))
        long = one.unpivot([], list(units), "id", "value")
        unit = F.create_map(*[F.lit(x) for kv in units.items() for x in kv])
        period = end.select(F.date_format("_end", "yyyy-MM-dd").alias("period"))
        growth = e.growth_kpis(monthly_business_series(ws), ["active_net_of_pauses"],
                               ["recognized_revenue_eur", "collected_eur"])
        headline = growth.select(F.concat(F.col("metric"), F.lit("_last")).alias("id"), F.col("last_value").alias(
            "value"), F.when(F.col("metric") == "active_net_of_pauses", "subscriptions").otherwise("eur").alias("unit"),
            F.date_format("last_month", "yyyy-MM").alias("period")).unionByName(
            growth.select(F.concat(F.col("metric"), F.lit("_growth")).alias("id"), F.col("growth").alias("value"),
                          F.lit("ratio").alias("unit"), F.date_format("last_month", "yyyy-MM").alias("period")))
        return long.crossJoin(period).select("id", F.col("value").cast("double"), unit[F.col("id")].alias("unit"),
                                             "period").unionByName(headline)


def analysis_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rerun every analysis from the marts and hand each result on as JSON; returns what was written."""
    res = Results(spark, root)
    target = scratch_dir(spark, "analysis")
    rows = []
    for name, df in res.analyses().items():
        write_json(df, f"{target}/{name}")
        rows.append((name, f"{target}/{name}"))
    written = spark.createDataFrame(rows, "analysis string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.json(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return written.join(counts, "analysis")


def dashboard_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the eleven dashboard tables as CSV (declared columns, ten significant digits); returns an index."""
    res = Results(spark, root)
    target = scratch_dir(spark, "dashboard")
    rows = []
    for name, df in res.dashboard().items():
        columns = DASHBOARD_COLUMNS[name]
        export_csv(df, columns, f"{target}/{name}")
        rows.append((name, ",".join(columns), f"{target}/{name}"))
    index = spark.createDataFrame(rows, "dataset string, columns string, path string")
    counts = None
    for name, _, path in rows:
        c = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return index.join(counts, "dataset")


def kpi_table(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures and sized opportunities as a long table (id, value, unit, period)."""
    return Results(spark, root).kpis()
