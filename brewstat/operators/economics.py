"""Unit economics: lifetime value against acquisition cost, and headline KPIs.

Inputs here are per-channel tables (a handful of rows); ranking windows over
them are bounded by the number of channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ratio thresholds of LTV to loaded CAC for the channel verdict.
SCALE_RATIO, HOLD_RATIO = 30.0, 15.0


def cac_ltv(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Full outer join of channel LTV and Markov loaded CAC, with ratio, payback, margin and verdict."""
    l = ltv.select(F.col("acquisition_channel").alias("channel"), "projected_ltv", "arpu")
    c = cac.where(F.col("model") == "markov").select("channel", "loaded_cac")
    j = l.join(c, "channel", "full")
    priced = (F.col("loaded_cac") > 0) & F.col("projected_ltv").isNotNull()
    ratio = F.when(priced, F.col("projected_ltv") / F.col("loaded_cac"))
    j = j.select(
        "channel", "projected_ltv", "arpu", "loaded_cac", ratio.alias("ratio"),
        F.when(priced, F.try_divide(F.col("loaded_cac"), F.col("arpu"))).alias("payback_months"),
        F.when(priced, F.col("projected_ltv") - F.col("loaded_cac")).alias("margin"),
        F.when(~F.coalesce(priced, F.lit(False)), "unpriced").when(ratio >= SCALE_RATIO, "scale")
        .when(ratio >= HOLD_RATIO, "hold").otherwise("review").alias("verdict"),
    )
    best = j.where(F.col("verdict") != "unpriced").agg(
        F.min("loaded_cac").alias("_min_cac"),
        F.min_by("channel", F.struct((-F.col("ratio")).alias("r"), F.col("channel").alias("c"))).alias("_best"))
    return j.crossJoin(best).select(
        "channel", "projected_ltv", "arpu", "loaded_cac", "ratio", "payback_months", "margin", "verdict",
        F.coalesce((F.col("verdict") != "unpriced") & (F.col("loaded_cac") == F.col("_min_cac")), F.lit(False)).alias(
            "is_cheapest"),
        F.coalesce(F.col("channel") == F.col("_best"), F.lit(False)).alias("is_best"))


def ltv_drivers(ltv: DataFrame) -> DataFrame:
    """Log split of the best-to-worst LTV gap into ARPU and expected-months parts."""
    key_best = F.struct((-F.col("projected_ltv")).alias("v"), F.col("acquisition_channel").alias("c"))
    key_worst = F.struct(F.col("projected_ltv").alias("v"), F.col("acquisition_channel").alias("c"))
    valid = ltv.where(F.col("projected_ltv").isNotNull())
    a = valid.agg(
        F.min_by(F.struct("acquisition_channel", "projected_ltv", "arpu", "expected_months"), key_best).alias("b"),
        F.min_by(F.struct("acquisition_channel", "projected_ltv", "arpu", "expected_months"), key_worst).alias("w"),
        (F.max("arpu") - F.min("arpu")).alias("arpu_spread"),
        (F.max("expected_months") - F.min("expected_months")).alias("months_spread"),
        (F.max("projected_ltv") - F.min("projected_ltv")).alias("ltv_spread"))
    log_gap = F.log(F.try_divide("b.projected_ltv", "w.projected_ltv"))
    ok = log_gap != 0
    return a.select(
        F.col("b.acquisition_channel").alias("best_channel"), F.col("w.acquisition_channel").alias("worst_channel"),
        "arpu_spread", "months_spread", "ltv_spread",
        F.when(ok, F.log(F.try_divide("b.arpu", "w.arpu")) / log_gap).alias("arpu_part"),
        F.when(ok, F.log(F.try_divide("b.expected_months", "w.expected_months")) / log_gap).alias("months_part"))


def ranking_robustness(cross: DataFrame, ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Ratio and rank of each priced channel under loaded or attributed cost and projected or mature value."""
    priced = cross.where(F.col("verdict") != "unpriced").select("channel", "loaded_cac", "projected_ltv")
    attributed = cac.where(F.col("model") == "markov").select("channel", F.col("cac").alias("attributed_cac"))
    mature = ltv.select(F.col("acquisition_channel").alias("channel"), "mature_ltv")
    base = priced.join(attributed, "channel", "left").join(mature, "channel", "left")
    scenarios = []
    for cost_name, cost_col in (("loaded", "loaded_cac"), ("attributed", "attributed_cac")):
        for value_name, value_col in (("projected", "projected_ltv"), ("mature", "mature_ltv")):
            ratio = F.when(F.col(cost_col) != 0, F.col(value_col) / F.col(cost_col))
            scenarios.append(base.select(F.lit(f"{cost_name}_{value_name}").alias("scenario"), "channel",
                                         ratio.alias("ratio")))
    long = scenarios[0]
    for s in scenarios[1:]:
        long = long.unionByName(s)
    in_scenario = Window.partitionBy("scenario").orderBy(F.col("ratio").desc())
    ranked = long.withColumn("rank", F.when(F.col("ratio").isNotNull(), F.rank().over(in_scenario)).cast("int"))
    per_channel = ranked.groupBy("channel").agg(
        (F.countDistinct("rank") > 1).alias("changes_rank"),
        (F.max("ratio") - F.min("ratio")).alias("ratio_swing"))
    return ranked.join(per_channel, "channel").select("scenario", "channel", "ratio", "rank", "changes_rank",
                                                      "ratio_swing")


def margin_sensitivity(cross: DataFrame, margins: Sequence[float] = (0.1, 0.3, 0.5, 0.7),
                       target: float = 3.0) -> DataFrame:
    """Ratio at each gross margin and the margin needed to reach the target ratio."""
    priced = cross.where(F.col("verdict") != "unpriced")
    m = F.explode(F.array(*[F.lit(float(x)) for x in margins])).alias("margin")
    rows = priced.select("channel", "projected_ltv", "loaded_cac", m)
    ratio = F.col("margin") * F.col("projected_ltv") / F.col("loaded_cac")
    return rows.select("channel", "margin", ratio.alias("margin_ratio"),
                       F.try_divide(F.lit(target) * F.col("loaded_cac"), F.col("projected_ltv")).alias("break_even_margin"),
                       (ratio >= target).alias("meets_target"))


def blended_economics(cross: DataFrame, cac: DataFrame, gap: DataFrame, panel: DataFrame) -> DataFrame:
    """One row of whole-business unit economics over the priced channels."""
    priced = cross.where(F.col("verdict") != "unpriced")
    conv = cac.where(F.col("model") == "markov").select("channel", "conversions")
    w = priced.join(conv, "channel", "left").agg(
        F.try_divide(F.sum(F.col("conversions") * F.col("projected_ltv")), F.sum("conversions")).alias("weighted_ltv"),
        F.min_by("channel", F.struct((-F.col("payback_months")).alias("p"), F.col("channel").alias("c"))).alias(
            "slowest_payback_channel"))
    revenue = panel.agg(F.sum("recognized_revenue_eur").alias("_revenue"))
    paid = panel.where(~F.col("is_gifted")).select("subscription_id", "acquisition_channel").distinct()
    priced_channels = priced.select(F.col("channel").alias("acquisition_channel"), F.lit(1).alias("_p"))
    share = paid.join(priced_channels, "acquisition_channel", "left").agg(
        (F.count_if(F.col("_p").isNull()) / F.count(F.lit(1))).alias("unpriced_share"))
    out = w.crossJoin(gap.select(F.col("loaded_cac").alias("overall_loaded_cac"), "total_cost")).crossJoin(
        revenue).crossJoin(share)
    return out.select(
        "weighted_ltv", "overall_loaded_cac",
        F.try_divide(F.col("weighted_ltv"), F.col("overall_loaded_cac")).alias("blended_ratio"),
        "slowest_payback_channel",
        F.try_divide(F.col("total_cost"), F.col("_revenue")).alias("spend_to_revenue"), "unpriced_share")


def growth_kpis(series: DataFrame, stocks: Sequence[str], flows: Sequence[str], period: int = 12) -> DataFrame:
    """Last value and growth per metric of a monthly series (``month`` plus one column per metric).

    Stocks compare the last month with ``period`` months earlier; flows compare the
    trailing ``period``-month sum with the one before it. NULL when a month is missing.
    """
    metrics = [*stocks, *flows]
    long = series.unpivot(["month"], metrics, "metric", "value")
    last = long.groupBy("metric").agg(F.max("month").alias("last_month"))
    j = long.join(last, "metric").withColumn("_back", F.months_between("last_month", "month").cast("int"))
    agg = j.groupBy("metric", "last_month").agg(
        F.max(F.when(F.col("_back") == 0, F.col("value"))).alias("last_value"),
        F.max(F.when(F.col("_back") == period, F.col("value"))).alias("_ago"),
        F.sum(F.when(F.col("_back") < period, F.col("value"))).alias("_ttm"),
        F.count_if(F.col("_back") < period).alias("_n1"),
        F.sum(F.when((F.col("_back") >= period) & (F.col("_back") < 2 * period), F.col("value"))).alias("_prior"),
        F.count_if((F.col("_back") >= period) & (F.col("_back") < 2 * period)).alias("_n2"))
    is_flow = F.col("metric").isin(*flows)
    ttm = F.when(is_flow & (F.col("_n1") == period), F.col("_ttm"))
    prior = F.when(is_flow & (F.col("_n2") == period), F.col("_prior"))
    growth = F.when(is_flow, F.try_divide(ttm, F.when(prior != 0, prior)) - 1).otherwise(
        F.try_divide(F.col("last_value"), F.when(F.col("_ago") != 0, F.col("_ago"))) - 1)
    return agg.select("metric", "last_month", F.col("last_value").cast("double").alias("last_value"),
                      ttm.cast("double").alias("ttm"), prior.cast("double").alias("prior_ttm"), growth.alias("growth"))
