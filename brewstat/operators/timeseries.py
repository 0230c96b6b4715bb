"""Time series in long form (keys..., ds, value): calendars, rolling means, decompositions and profiles.

Any number of series is handled in one job. Per-series windows and the
decomposition kernel run over one series at a time, whose length is bounded by
the calendar, never by the number of underlying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstat.functions.stl import mstl as _mstl
from brewstat.functions.stl import stl as _stl

# Calendar step and default seasonal periods per frequency.
FREQUENCIES = {"hour": ("1 HOUR", (24, 8766)), "day": ("1 DAY", (7, 365)), "business_day": ("1 DAY", (5, 261)),
               "week": ("7 DAYS", (52,)), "month": ("1 MONTH", (12,)), "quarter": ("3 MONTHS", (4,))}


def _trunc(col: F.Column, freq: str) -> F.Column:
    if freq == "hour":
        return F.date_trunc("hour", col)
    if freq in ("day", "business_day"):
        return F.to_date(col)
    if freq == "week":
        return F.to_date(F.date_trunc("week", col))
    return F.to_date(F.date_trunc(freq, col))


def build_series(df: DataFrame, date_col: str, value_col: str | None, by: Sequence[str] = (), freq: str = "month",
                 agg: str = "sum", fill_value: float | None = 0.0, start: str | None = None,
                 end: str | None = None, shared_calendar: bool = True) -> DataFrame:
    """Resample rows onto a gap-free calendar: (by..., ds, value).

    ``freq`` is one of hour, day, business_day (Monday to Friday), week, month
    or quarter; :data:`FREQUENCIES` gives each its default seasonal periods.

    The calendar runs from the first to the last period of all rows (or
    ``start``/``end``), shared by every series unless ``shared_calendar`` is False.
    Empty periods get ``fill_value`` (NULL when it is None).
    """
    by = list(by)
    step, _ = FREQUENCIES[freq]
    ds = _trunc(F.col(date_col), freq)
    fn = {"sum": F.sum, "mean": F.avg, "count": F.count, "max": F.max, "min": F.min}[agg]
    val = fn(F.col(value_col)) if value_col else F.count(F.lit(1))
    series = df.groupBy(*by, ds.alias("ds")).agg(val.cast("double").alias("value"))
    if shared_calendar:
        span = series.agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
        if start:
            span = span.withColumn("_a", F.to_date(F.lit(start)))
        if end:
            span = span.withColumn("_b", F.to_date(F.lit(end)))
        keys = series.select(*by).distinct() if by else None
        cal = span.select(F.explode(F.sequence("_a", "_b", F.expr(f"INTERVAL {step}"))).alias("ds"))
        grid = keys.crossJoin(cal) if by else cal
    else:
        span = series.groupBy(*by).agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
        grid = span.select(*by, F.explode(F.sequence("_a", "_b", F.expr(f"INTERVAL {step}"))).alias("ds"))
    if freq == "business_day":
        grid = grid.where(F.dayofweek("ds").between(2, 6))
        series = series.where(F.dayofweek("ds").between(2, 6))
    out = grid.join(series, [*by, "ds"], "left")
    if fill_value is not None:
        out = out.withColumn("value", F.coalesce(F.col("value"), F.lit(float(fill_value))))
    return out


def rolling_mean(series: DataFrame, by: Sequence[str], order_col: str, value_col: str, n: int = 7) -> DataFrame:
    """Trailing mean over the current and n-1 previous points; NULL until n points exist."""
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(-(n - 1), 0)
    return series.select("*", F.when(F.count(F.col(value_col)).over(w) == n, F.avg(value_col).over(w)).alias(
        "rolling_mean"))


_DECOMP_SCHEMA = ["value double", "trend double", "seasonal double", "resid double",
                  "adjusted double", "seasonal_by_period map<int,double>", "status string"]


def decompose(series: DataFrame, by: Sequence[str], periods: Sequence[int], robust: bool = True) -> DataFrame:
    """STL (one period) or MSTL (several) of every series; an unusable series gets a status instead of failing.

    Output per point: trend, total seasonal, residual, seasonally adjusted value and
    the seasonal part per period.
    """
    by = list(by)
    key_fields = [series.schema[k] for k in (*by, "ds")]
    ddl = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + _DECOMP_SCHEMA)
    periods = list(periods)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        y = pdf["value"].astype(float).to_numpy()
        out = pdf[[*by, "ds", "value"]].copy()
        status = "ok"
        try:
            if pd.isna(y).any():
                raise ValueError("series has gaps")
            if len(periods) == 1:
                t, s, r = _stl(y, periods[0], robust=robust)
                parts = {periods[0]: s}
            else:
                t, parts, r, used = _mstl(y, periods, robust=robust)
                if len(used) < len(periods):
                    status = "fallback_periods:" + ",".join(str(p) for p in used)
            s_total = sum(parts.values())
            out["trend"], out["seasonal"], out["resid"] = t, s_total, r
            out["adjusted"] = y - s_total
            out["seasonal_by_period"] = [{int(p): float(v[i]) for p, v in parts.items()} for i in range(len(y))]
        except ValueError as exc:
            status = f"skipped: {exc}"
            for c in ("trend", "seasonal", "resid", "adjusted"):
                out[c] = float("nan")
            out["seasonal_by_period"] = None
        out["status"] = status
        return out

    return series.select(*by, "ds", "value").groupBy(*by).applyInPandas(run, ddl)


def component_strength(decomposition: DataFrame, by: Sequence[str]) -> DataFrame:
    """clip(1 - Var(resid) / Var(component + resid), 0, 1) for trend and seasonality; 0 on a zero denominator."""
    ok = decomposition.where(~F.col("status").startswith("skipped"))

    def strength(comp: str) -> F.Column:
        den = F.var_samp(F.col(comp) + F.col("resid"))
        raw = F.lit(1.0) - F.var_samp("resid") / den
        return F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))).otherwise(F.lit(0.0))

    return ok.groupBy(*by).agg(strength("trend").alias("trend_strength"),
                               strength("seasonal").alias("seasonal_strength"), F.count(F.lit(1)).alias("points"))


def seasonal_profile(decomposition: DataFrame, by: Sequence[str], unit: str = "month", as_share: bool = True,
                     last_n: int = 24) -> DataFrame:
    """Mean seasonal effect per calendar month (or weekday), optionally as a share of the series mean,
    plus the median seasonal-to-trend ratio over the last ``last_n`` points."""
    by = list(by)
    slot = F.month("ds") if unit == "month" else (F.dayofweek("ds") + 5) % 7
    d = decomposition.where(~F.col("status").startswith("skipped"))
    means = d.groupBy(*by).agg(F.avg("value").alias("_mean"))
    recent = Window.partitionBy(*by).orderBy(F.col("ds").desc())
    ratio = d.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= last_n).groupBy(*by).agg(
        F.median(F.try_divide(F.col("seasonal"), F.col("trend"))).alias("median_seasonal_to_trend"))
    prof = d.groupBy(*by, slot.alias("slot")).agg(F.avg("seasonal").alias("seasonal_effect"))
    out = prof.join(means, by).join(ratio, by)
    share = F.try_divide(F.col("seasonal_effect"), F.col("_mean")) if as_share else F.lit(None).cast("double")
    return out.select(*by, F.lit(unit).alias("unit"), "slot", "seasonal_effect", share.alias("share_of_mean"),
                      "median_seasonal_to_trend")


def residual_outliers(decomposition: DataFrame, by: Sequence[str], warmup: int = 12, k: float = 2.0) -> DataFrame:
    """After ``warmup`` points, flag |resid/trend| above k sample standard deviations."""
    by = list(by)
    pos = Window.partitionBy(*by).orderBy("ds")
    d = decomposition.where(~F.col("status").startswith("skipped")).withColumn("_i", F.row_number().over(pos)).where(
        F.col("_i") > warmup).withColumn("rel_resid", F.try_divide(F.col("resid"), F.col("trend")))
    d = d.withColumn("_sd", F.stddev_samp("rel_resid").over(Window.partitionBy(*by))).withColumn("z", F.try_divide(F.col("rel_resid"), F.col("_sd")))
    d = d.withColumn("year", F.year("ds"))
    year_sd = d.groupBy(*by, "year").agg(F.stddev_samp("resid").alias("resid_sd_year"))
    return d.join(year_sd, [*by, "year"], "left").select(
        *by, "ds", "value", "trend", "resid", "rel_resid", "z", (F.abs(F.col("z")) > k).alias("is_outlier"),
        "resid_sd_year")


def seasonal_index(monthly: DataFrame, by: Sequence[str], window: int = 12, min_periods: int = 6,
                   last_n: int = 24) -> DataFrame:
    """Ratio-to-moving-average seasonal index per calendar month, with peak, trough and amplitude.

    ``monthly``: (by..., ds, value), gap-free. Keeps each series' last ``last_n`` months.
    """
    by = list(by)
    recent = Window.partitionBy(*by).orderBy(F.col("ds").desc())
    m = monthly.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= last_n)
    half = window // 2
    centred = Window.partitionBy(*by).orderBy("ds").rowsBetween(-half, half - 1)
    cm = F.when(F.count("value").over(centred) >= min_periods, F.avg("value").over(centred))
    m = m.withColumn("_cm", cm)
    ratios = m.where((F.col("value") > 0) & (F.col("_cm") > 0)).select(
        *by, F.month("ds").alias("calendar_month"), (F.col("value") / F.col("_cm")).alias("_ratio"))
    idx = ratios.groupBy(*by, "calendar_month").agg(F.median("_ratio").alias("seasonal_index"))
    summary = idx.groupBy(*by).agg(
        F.min_by("calendar_month", F.struct((-F.col("seasonal_index")).alias("v"), "calendar_month")).alias("peak_month"),
        F.min_by("calendar_month", F.struct(F.col("seasonal_index").alias("v"), "calendar_month")).alias("trough_month"),
        (F.max("seasonal_index") / F.min("seasonal_index") - 1).alias("amplitude"))
    return idx.join(summary, by).select(*by, F.col("calendar_month").cast("int"), "seasonal_index",
                                         F.col("peak_month").cast("int"), F.col("trough_month").cast("int"),
                                         "amplitude")


def weekday_profile(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean per weekday (0 = Monday) of a zero-filled daily series, and weekend / weekday ratio of those means."""
    by = list(by)
    wd = (F.dayofweek("ds") + 5) % 7
    per = daily.groupBy(*by, wd.alias("weekday")).agg(F.count(F.lit(1)).alias("days"),
                                                      F.avg("value").alias("mean_value"))
    ratio = per.groupBy(*by).agg(
        F.try_divide(F.avg(F.when(F.col("weekday") >= 5, F.col("mean_value"))),
                     F.avg(F.when(F.col("weekday") < 5, F.col("mean_value")))).alias("weekend_ratio"))
    return per.join(ratio, by) if by else per.crossJoin(ratio)


def active_base_series(state: DataFrame) -> DataFrame:
    """Live, active, net-active, paused and new subscriptions per month."""
    return state.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("live"), F.count_if("is_active_eom").alias("active_eom"),
        F.count_if("is_active_net_of_pauses").alias("active_net_of_pauses"), F.count_if("is_paused").alias("paused"),
        F.count_if(F.col("months_since_start") == 0).alias("new_subscriptions"))


def marketing_context(touches: DataFrame, shop_orders: DataFrame, margin_days: int = 30) -> DataFrame:
    """Monthly touches and spend, with stores first selling more than ``margin_days`` into the history."""
    monthly = touches.groupBy(F.col("touchpoint_month").alias("month")).agg(
        F.countDistinct("touchpoint_id").alias("touches"),
        F.count_if(F.col("customer_id").isNotNull()).alias("identified_touches"),
        F.round(F.sum("cost_eur"), 2).alias("spend_eur"))
    first_sale = shop_orders.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.min("order_date").alias("_first"))
    start = first_sale.agg(F.min("_first").alias("_start"))
    opened = first_sale.crossJoin(start).where(F.datediff("_first", "_start") > margin_days).groupBy(
        F.trunc("_first", "month").alias("month")).agg(F.count(F.lit(1)).alias("stores_opened"))
    return monthly.join(opened, "month", "left").select(
        "month", F.col("touches").cast("bigint"), F.col("identified_touches").cast("bigint"), "spend_eur",
        F.coalesce(F.col("stores_opened"), F.lit(0)).cast("bigint").alias("stores_opened"))


def revenue_mix(panel: DataFrame, shop_orders: DataFrame, lines: DataFrame, machine_orders: DataFrame) -> DataFrame:
    """Monthly revenue by stream with monthly and overall shares."""
    sub = panel.select(F.col("month_start").alias("month"), F.lit("subscription").alias("stream"),
                       F.col("recognized_revenue_eur").alias("amount"))
    shop = lines.join(shop_orders.select("order_id", "order_month", "sales_channel"), "order_id").select(
        F.col("order_month").alias("month"), F.concat(F.lit("shop_"), F.col("sales_channel")).alias("stream"),
        F.col("line_amount_eur").alias("amount"))
    mach = machine_orders.select(F.col("order_month").alias("month"), F.lit("machine").alias("stream"),
                                 F.col("price_paid").alias("amount"))
    per = sub.unionByName(shop).unionByName(mach).groupBy("month", "stream").agg(F.sum("amount").alias("_rev")) \
        .where(F.col("_rev") > 0)
    month_total = per.groupBy("month").agg(F.sum("_rev").alias("_mt"))
    stream_total = per.groupBy("stream").agg(F.sum("_rev").alias("_st"))
    grand = per.agg(F.sum("_rev").alias("_gt"))
    return per.join(month_total, "month").join(stream_total, "stream").crossJoin(grand).select(
        "month", "stream", F.round("_rev", 2).alias("revenue_eur"), F.try_divide("_rev", "_mt").alias("month_share"),
        F.try_divide("_st", "_gt").alias("overall_share"))


def payment_gap(panel: DataFrame, neighbours: int = 2, bottom: int = 5) -> DataFrame:
    """Months where collected cash falls short of contracted MRR; the lowest ratio is the gap."""
    m = panel.groupBy("month_start").agg(
        F.round(F.sum("collected_eur"), 2).alias("collected_eur"),
        F.round(F.sum("contracted_mrr_eur"), 2).alias("contracted_mrr_eur"),
        F.count_if("is_active_eom").alias("active"), F.sum("payments_collected").alias("_paid"))
    m = m.select("month_start", "collected_eur", "contracted_mrr_eur", "active",
                 F.try_divide(F.col("_paid"), F.col("active")).alias("payments_per_active"),
                 F.try_divide(F.col("collected_eur"), F.when(F.col("contracted_mrr_eur") != 0,
                                                             F.col("contracted_mrr_eur"))).alias("cash_to_mrr"))
    med = m.agg(F.median("cash_to_mrr").alias("_median"))
    # One row per calendar month: these windows hold a few dozen rows.
    near = Window.orderBy("month_start").rowsBetween(-neighbours, neighbours)
    low = Window.orderBy(F.col("cash_to_mrr").asc_nulls_last(), "month_start")
    m = m.crossJoin(med).select(
        "*",
        F.try_divide(F.sum("cash_to_mrr").over(near) - F.coalesce(F.col("cash_to_mrr"), F.lit(0.0)),
                     F.count("cash_to_mrr").over(near) - F.col("cash_to_mrr").isNotNull().cast("int")).alias("neighbour_mean"),
        F.row_number().over(low).alias("_low"))
    return m.select(
        "month_start", "collected_eur", "contracted_mrr_eur", "active", "payments_per_active", "cash_to_mrr",
        F.try_divide(F.col("cash_to_mrr"), F.col("_median")).alias("ratio_to_median"), "neighbour_mean",
        F.when((F.col("_low") <= bottom) & F.col("cash_to_mrr").isNotNull(), F.col("_low")).cast("int").alias("low_rank"))
