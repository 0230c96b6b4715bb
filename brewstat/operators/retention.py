"""Cohort retention, reliable curves, lifetime value and the subscription-group analyses.

All curves are computed for every group in one job (``by`` columns). Per-group
windows run over ages, so their size is bounded by the months of history and
not by the number of subscriptions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGE = "months_since_start"


def _by(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def cohort_counts(rows: DataFrame, by: Sequence[str] | None = None, active_col: str = "is_active_eom",
                  value_cols: Sequence[str] = ()) -> DataFrame:
    """Per (by, cohort, age): active rows ``n`` and sums of ``value_cols`` over active rows."""
    active = F.col(active_col)
    return rows.groupBy(*_by(by), "cohort_month", F.col(AGE).alias("age")).agg(
        F.count_if(active).alias("n"),
        *[F.sum(F.when(active, F.col(c))).alias(c) for c in value_cols],
    )


def _kept_cohorts(counts: DataFrame, by: list[str], min_cohort: int, value_cols: Sequence[str] = ()) -> DataFrame:
    size = counts.where(F.col("age") == 0).select(
        *by, "cohort_month", F.col("n").alias("size"), *[F.col(c).alias(f"{c}_0") for c in value_cols])
    return counts.join(size.where(F.col("size") >= min_cohort), [*by, "cohort_month"])


def _interpolate(curve: DataFrame, by: list[str], value: str) -> DataFrame:
    """Fill ages missing between observed ones by linear interpolation of ``value``."""
    bounds = curve.groupBy(*by).agg(F.max("age").alias("_max"))
    grid = bounds.select(*by, F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("age"))
    full = grid.join(curve, [*by, "age"], "left")
    w_prev = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*by).orderBy("age").rowsBetween(0, Window.unboundedFollowing)
    known_age = F.when(F.col(value).isNotNull(), F.col("age"))
    prev_v, prev_a = F.last(value, True).over(w_prev), F.last(known_age, True).over(w_prev)
    next_v, next_a = F.first(value, True).over(w_next), F.first(known_age, True).over(w_next)
    interp = F.when(F.col(value).isNotNull(), F.col(value)).when(
        next_a.isNotNull() & (next_a != prev_a),
        prev_v + (next_v - prev_v) * (F.col("age") - prev_a) / (next_a - prev_a),
    ).otherwise(prev_v)
    return full.withColumn(value, interp)


def retention_curve(rows: DataFrame, by: Sequence[str] | None = None, min_cohort: int = 10,
                    active_col: str = "is_active_eom", recency_halflife: float | None = None,
                    tail_ages: int = 6) -> DataFrame:
    """Cohort-weighted retention, hazard and cohort count by age, per group.

    ``rows``: one row per subscription-month with ``cohort_month``,
    ``months_since_start`` and the active flag. R(a) = sum w*n(c,a) / sum w*size(c)
    over kept cohorts that have a row at age a. With ``recency_halflife`` a
    cohort's weight halves every that many months before the newest kept cohort.
    """
    by = _by(by)
    kept = _kept_cohorts(cohort_counts(rows, by, active_col), by, min_cohort)
    if recency_halflife:
        newest = F.max("cohort_month").over(Window.partitionBy(*by))
        months_back = F.months_between(newest, F.col("cohort_month"))
        kept = kept.withColumn("_w", F.pow(F.lit(0.5), months_back / F.lit(float(recency_halflife))))
    else:
        kept = kept.withColumn("_w", F.lit(1.0))
    curve = kept.groupBy(*by, "age").agg(
        (F.sum(F.col("_w") * F.col("n")) / F.sum(F.col("_w") * F.col("size"))).alias("retention"),
        F.count(F.lit(1)).alias("n_cohorts"),
    )
    full = _interpolate(curve, by, "retention")
    ordered = Window.partitionBy(*by).orderBy("age")
    hazard = F.when(F.col("age") > 0, F.lit(1.0) - F.try_divide(F.col("retention"), F.lag("retention").over(ordered)))
    with_h = full.select(*by, "age", "retention", hazard.alias("hazard"),
                         F.coalesce(F.col("n_cohorts"), F.lit(0)).cast("bigint").alias("n_cohorts"))
    last = Window.partitionBy(*by).orderBy(F.col("age").desc())
    tail = with_h.where(F.col("hazard").isNotNull()).withColumn("_r", F.row_number().over(last)).where(
        F.col("_r") <= tail_ages).groupBy(*by).agg(F.avg("hazard").alias("tail_hazard"))
    return with_h.join(tail, by, "left") if by else with_h.crossJoin(tail)


def reliable_curve(curve: DataFrame, by: Sequence[str] | None = None, horizon: int = 36, min_cohorts: int = 6,
                   window: int = 6) -> DataFrame:
    """Cut a raw curve where cohorts get thin, force it monotone and extend it to ``horizon`` ages.

    L = greatest age with at least ``min_cohorts`` cohorts (else the last age).
    Up to L the curve is the running minimum; past L it decays with the mean of
    the last ``window`` monotone hazards, clamped to [0.001, 0.5]. A curve with no
    age but 0 up to L has no hazard and decays at the lower bound.
    """
    by = _by(by)
    last_age = horizon - 1
    limits = curve.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("n_cohorts") >= min_cohorts, F.col("age"))), F.max("age")).alias("L"))
    raw = curve.select(*by, "age", F.col("retention").alias("raw"))
    ordered = Window.partitionBy(*by).orderBy("age")
    raw = raw.withColumn("raw_rises", F.coalesce(F.col("raw") > F.lag("raw").over(ordered), F.lit(False)))
    grid = limits.select(*by, "L", F.explode(F.sequence(F.lit(0), F.lit(last_age))).alias("age"))
    g = grid.join(raw, [*by, "age"], "left")
    running = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    mono = F.min(F.when(F.col("age") <= F.col("L"), F.col("raw"))).over(running)
    g = g.withColumn("_mono", F.when(F.col("age") <= F.col("L"), mono))
    g = g.withColumn("_h", F.when((F.col("age") > 0) & (F.col("age") <= F.col("L")),
                                  F.lit(1.0) - F.try_divide(F.col("_mono"), F.lag("_mono").over(ordered))))
    cut = F.least(F.col("L"), F.lit(last_age))
    tail = g.where(F.col("age").between(cut - (window - 1), cut) & (F.col("age") > 0)).groupBy(*by).agg(
        F.least(F.greatest(F.avg("_h"), F.lit(0.001)), F.lit(0.5)).alias("tail"))
    anchor = g.where(F.col("age") == F.col("L")).select(*by, F.col("_mono").alias("_anchor"))
    out = g.join(tail, by, "left") if by else g.crossJoin(tail)
    out = out.withColumn("tail", F.coalesce("tail", F.lit(0.001)))
    out = out.join(anchor, by, "left") if by else out.crossJoin(anchor)
    value = F.when(F.col("age") <= F.col("L"), F.col("_mono")).otherwise(
        F.col("_anchor") * F.pow(F.lit(1.0) - F.col("tail"), F.col("age") - F.col("L")))
    return out.select(*by, "age", value.alias("retention"), (F.col("age") > F.col("L")).alias("is_extrapolated"),
                      F.coalesce(F.col("raw_rises"), F.lit(False)).alias("raw_rises"), "tail")


def retention_at(curve: DataFrame, by: Sequence[str] | None = None, max_age: int = 48,
                 reference_age: int = 12, floor: float = 1e-6) -> DataFrame:
    """Curve value at ages 0..max_age, extrapolated past the data with the tail hazard, and survival from a reference age."""
    by = _by(by)
    meta = curve.groupBy(*by).agg(F.max("age").alias("_max"), F.first("tail_hazard").alias("_tail"),
                                  F.max_by("retention", "age").alias("_rmax"))
    grid = meta.select(*by, "_max", "_tail", "_rmax", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age"))
    g = grid.join(curve.select(*by, "age", "retention"), [*by, "age"], "left")
    at = F.when(F.col("age") <= 0, F.lit(1.0)).when(F.col("age") <= F.col("_max"), F.col("retention")).otherwise(
        F.col("_rmax") * F.pow(F.lit(1.0) - F.col("_tail"), F.col("age") - F.col("_max")))
    g = g.withColumn("retention_at", F.greatest(at, F.lit(floor)))
    ref = g.where(F.col("age") == reference_age).select(*by, F.col("retention_at").alias("_ref"))
    g = g.join(ref, by, "left") if by else g.crossJoin(ref)
    return g.select(*by, "age", "retention_at",
                    F.try_divide(F.col("retention_at"), F.col("_ref")).alias(f"survival_from_{reference_age}"))


def population_summary(subscription_dim: DataFrame) -> DataFrame:
    """Count, cancellations, censoring and mean observed days of gifted, discounted and plain subscriptions."""
    group = F.when(F.col("is_gifted"), "gifted").when(F.col("had_welcome_discount"), "discounted").otherwise("plain")
    agg = subscription_dim.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("cancel_date").isNotNull()).alias("cancelled"),
        F.count_if("is_right_censored").alias("censored"),
        F.avg("observed_days").alias("mean_observed_days"),
    )
    total = subscription_dim.agg(F.count(F.lit(1)).alias("_all"))
    return agg.crossJoin(total).withColumn("share", F.col("subscriptions") / F.col("_all")).drop("_all")


def compare_groups(rows: DataFrame, flag: str, dimension: str, min_cohort: int = 5) -> DataFrame:
    """Retention of the flag-true group against the flag-false group at each age both have."""
    curve = retention_curve(rows, [flag], min_cohort=min_cohort)
    t = curve.where(F.col(flag)).select("age", F.col("retention").alias("retention_true"))
    f = curve.where(~F.col(flag)).select("age", F.col("retention").alias("retention_false"))
    both = t.join(f, "age").where(F.col("retention_true").isNotNull() & F.col("retention_false").isNotNull())
    return both.select(F.lit(dimension).alias("dimension"), F.col("age").cast("int").alias("age"),
                       "retention_true", "retention_false",
                       (F.col("retention_true") - F.col("retention_false")).alias("gap"))


def cohort_matrix(state: DataFrame, horizon: DataFrame, min_cohort: int = 30) -> DataFrame:
    """Unweighted retention of each kept start cohort at each age up to the horizon."""
    counts = cohort_counts(state)
    sizes = counts.where(F.col("age") == 0).select("cohort_month", F.col("n").alias("cohort_size")).where(
        F.col("cohort_size") >= min_cohort)
    last = F.months_between(F.col("horizon_month"), F.col("cohort_month")).cast("int")
    grid = sizes.crossJoin(F.broadcast(horizon.select("horizon_month"))).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("age"))
    return grid.join(counts, ["cohort_month", "age"], "left").select(
        "cohort_month", F.col("age").cast("int").alias("age"), F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("n").cast("bigint").alias("active"), (F.col("n") / F.col("cohort_size")).alias("retention"))


def pause_impact(panel: DataFrame) -> DataFrame:
    """Monthly pause rate and paused MRR, and subscriptions ever paused."""
    ever = panel.where("is_paused").agg(F.countDistinct("subscription_id").alias("subscriptions_ever_paused"))
    monthly = panel.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("live"), F.count_if("is_paused").alias("paused"),
        F.sum("paused_mrr_eur").alias("_paused_mrr"), F.sum("contracted_mrr_eur").alias("_contracted"))
    return monthly.crossJoin(ever).select(
        "month_start", "live", "paused", (F.col("paused") / F.col("live")).alias("pause_rate"),
        F.round("_paused_mrr", 2).alias("paused_mrr_eur"),
        F.try_divide(F.col("_paused_mrr"), F.col("_paused_mrr") + F.col("_contracted")).alias("paused_share"),
        "subscriptions_ever_paused")


def cancel_reason_mix(subscriptions: DataFrame) -> DataFrame:
    """Cancellations per reason and their share within gifted and paid subscriptions."""
    counts = subscriptions.where(F.col("cancel_date").isNotNull()).groupBy("is_gifted", "cancel_reason").agg(
        F.count(F.lit(1)).alias("cancellations"))
    per_flag = Window.partitionBy("is_gifted")
    return counts.withColumn("share", F.col("cancellations") / F.sum("cancellations").over(per_flag))


def excess_churn(state: DataFrame, treatment: str = "had_welcome_discount", ages: Sequence[int] = (1, 2)) -> DataFrame:
    """Churn attributable to a treatment at early ages: hazard gap times treated at-risk count."""
    t = F.col(treatment)
    at_risk = F.col("is_active_eom") | F.col("is_churn_month")
    per_age = state.where(F.col(AGE).isin(*ages)).groupBy(F.col(AGE).alias("age")).agg(
        F.count_if(t & at_risk).alias("treated_at_risk"), F.count_if(t & F.col("is_churn_month")).alias("_ct"),
        F.count_if(~t & at_risk).alias("_rc"), F.count_if(~t & F.col("is_churn_month")).alias("_cc"))
    per_age = per_age.select(
        F.col("age").cast("int").alias("age"),
        F.try_divide(F.col("_ct"), F.col("treated_at_risk")).alias("h_treated"),
        F.try_divide(F.col("_cc"), F.col("_rc")).alias("h_control"), "treated_at_risk")
    per_age = per_age.withColumn(
        "excess", F.bround((F.col("h_treated") - F.col("h_control")) * F.col("treated_at_risk"), 0).cast("bigint"))
    base = state.where((F.col(AGE) == 0) & t).agg(F.count(F.lit(1)).alias("_t0"))
    total = per_age.agg(F.sum("excess").alias("total_excess"))
    return per_age.crossJoin(total).crossJoin(base).select(
        "age", "h_treated", "h_control", "treated_at_risk", "excess", F.col("total_excess").cast("bigint"),
        F.try_divide(F.col("total_excess"), F.col("_t0")).alias("share_of_age0"))


def revenue_by_age(panel: DataFrame, treatment: str = "had_welcome_discount") -> DataFrame:
    """Mean MRR and recognised revenue of active rows by age for treated and control groups."""
    t = F.col(treatment)
    g = panel.where("is_active_eom").groupBy(F.col(AGE).cast("int").alias("age")).agg(
        F.avg(F.when(t, F.col("contracted_mrr_eur"))).alias("mrr_treated"),
        F.avg(F.when(~t, F.col("contracted_mrr_eur"))).alias("mrr_control"),
        F.avg(F.when(t, F.col("recognized_revenue_eur"))).alias("recognised_treated"),
        F.avg(F.when(~t, F.col("recognized_revenue_eur"))).alias("recognised_control"),
        F.count_if(t).alias("_nt"), F.count_if(~t).alias("_nc"))
    return g.where((F.col("_nt") > 0) & (F.col("_nc") > 0)).select(
        "age", "mrr_treated", "mrr_control", "recognised_treated", "recognised_control",
        (F.try_divide(F.col("recognised_treated"), F.col("recognised_control")) - 1).alias("recognised_gap"))


def plan_transitions(events: DataFrame, subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Plan changes per (type, from, to) with mean monthly price before and after."""
    from brewstat.functions.normalize import plan_months

    moves = events.where(F.col("event_type").isin("upgraded", "downgraded")).join(
        subscriptions.select("subscription_id", "tier"), "subscription_id", "left")
    p = prices.select("tier", "plan", "monthly_price_eur")
    before = p.select("tier", F.col("plan").alias("previous_plan"), F.col("monthly_price_eur").alias("_before"))
    after = p.select("tier", F.col("plan").alias("new_plan"), F.col("monthly_price_eur").alias("_after"))
    priced = moves.join(before, ["tier", "previous_plan"], "left").join(after, ["tier", "new_plan"], "left")
    both = (F.col("_before") > 0) & (F.col("_after") > 0)
    return priced.groupBy("event_type", "previous_plan", "new_plan").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg(F.when(both, F.col("_before"))).alias("mrr_before"),
        F.avg(F.when(both, F.col("_after"))).alias("mrr_after"),
    ).select("*", plan_months(F.col("previous_plan")).alias("commitment_before"),
             plan_months(F.col("new_plan")).alias("commitment_after"))


def post_event_hazard(state: DataFrame, event_col: str = "downgrade_events") -> DataFrame:
    """Churn per month after a subscription's first event against never-event subscriptions past the median event age."""
    first = state.where(F.col(event_col) > 0).groupBy("subscription_id").agg(F.min(AGE).alias("_d"))
    median_age = first.agg(F.floor(F.median("_d")).cast("int").alias("median_age"))
    rows = state.join(first, "subscription_id", "left").crossJoin(median_age)
    group = F.when(F.col("_d").isNotNull() & (F.col(AGE) > F.col("_d")), "downgraded").when(
        F.col("_d").isNull() & (F.col(AGE) > F.col("median_age")), "never")
    return rows.where(group.isNotNull()).groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_churn_month").alias("churns"),
        F.first("median_age").alias("median_age"),
    ).select("group", "rows", "churns", (F.col("churns") / F.col("rows")).alias("churn_rate"), "median_age")


def revenue_retention(panel: DataFrame, min_cohort: int = 30, mean_ages: tuple[int, int] = (3, 18)) -> DataFrame:
    """Customer, list-price and billable retention by age and their plan-mix and pause gaps."""
    rows = panel.withColumn("_gross", F.col("contracted_mrr_eur") + F.col("paused_mrr_eur")).withColumn(
        "_contracted", F.col("contracted_mrr_eur"))
    counts = cohort_counts(rows, value_cols=("_gross", "_contracted"))
    kept = _kept_cohorts(counts, [], min_cohort, value_cols=("_gross",))
    per_age = kept.groupBy("age").agg(
        (F.sum("n") / F.sum("size")).alias("customer_retention"),
        F.try_divide(F.sum("_gross"), F.sum("_gross_0")).alias("list_retention"),
        F.try_divide(F.sum("_contracted"), F.sum("_gross_0")).alias("billable_retention"))
    per_age = per_age.select(
        F.col("age").cast("int").alias("age"), "customer_retention", "list_retention", "billable_retention",
        (F.col("customer_retention") - F.col("list_retention")).alias("mix_effect"),
        (F.col("list_retention") - F.col("billable_retention")).alias("pause_effect"))
    lo, hi = mean_ages
    means = per_age.where(F.col("age").between(lo, hi)).agg(
        F.avg("mix_effect").alias("mean_mix_effect"), F.avg("pause_effect").alias("mean_pause_effect"))
    return per_age.crossJoin(means)


def plan_mix_by_age(state: DataFrame) -> DataFrame:
    """Active subscriptions per plan and age with the plan's share at that age."""
    counts = state.where("is_active_eom").groupBy(F.col(AGE).cast("int").alias("age"), "plan_at_month").agg(
        F.count(F.lit(1)).alias("subscriptions"))
    return counts.withColumn("share", F.col("subscriptions") / F.sum("subscriptions").over(Window.partitionBy("age")))


def ltv_by_group(panel: DataFrame, reliable: DataFrame, by: Sequence[str], mature_age: int = 12) -> DataFrame:
    """ARPU x expected months from the reliable curve, with observed and mature LTV and ranks."""
    by = list(by)
    arpu = panel.groupBy(*by).agg(F.avg(F.when(F.col("is_active_eom"), F.col("recognized_revenue_eur"))).alias("arpu"))
    per_sub = panel.groupBy(*by, "subscription_id").agg(
        F.sum("recognized_revenue_eur").alias("_total"), F.max(AGE).alias("_max_age"))
    observed = per_sub.groupBy(*by).agg(
        F.avg("_total").alias("observed_ltv"),
        F.avg(F.when(F.col("_max_age") >= mature_age, F.col("_total"))).alias("mature_ltv"))
    months = reliable.groupBy(*by).agg(
        F.sum("retention").alias("expected_months"),
        F.max(F.when(F.col("age") == 12, F.col("retention"))).alias("retention_12"),
        F.max(F.when(F.col("age") == 24, F.col("retention"))).alias("retention_24"))
    out = months.join(arpu, by, "left").join(observed, by, "left")
    rank = F.rank().over(Window.orderBy(F.col("projected_ltv").desc_nulls_last()))
    # One row per group (a handful of channels): the ranking window is tiny.
    return out.withColumn("projected_ltv", F.col("arpu") * F.col("expected_months")).select(
        *by, "arpu", "expected_months", "projected_ltv", "observed_ltv", "mature_ltv", "retention_12",
        "retention_24", rank.cast("int").alias("ltv_rank"))


def conversion_audit(conversions: DataFrame, machine_orders: DataFrame) -> DataFrame:
    """Precision and recall of a same-day join against the windowed match, lag statistics, trial price."""
    lag = F.col("days_to_subscription")
    conv = F.col("is_converted")
    stats = conversions.agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(conv).alias("converted"),
        F.count_if("same_day_match").alias("same_day"), F.count_if(conv & F.col("same_day_match")).alias("true_positive"),
        F.min(F.when(conv, lag)).cast("int").alias("lag_min"),
        F.percentile(F.when(conv, lag), 0.5).alias("lag_median"),
        F.percentile(F.when(conv, lag), 0.1).alias("lag_p10"),
        F.percentile(F.when(conv, lag), 0.9).alias("lag_p90"))
    price = machine_orders.where(F.col("bundled_capsules_trial")).agg(F.avg("price_paid").alias("trial_mean_price"))
    return stats.crossJoin(price).select(
        "trials", "converted", "same_day", "true_positive",
        F.try_divide(F.col("true_positive"), F.col("same_day")).alias("precision"),
        F.try_divide(F.col("true_positive"), F.col("converted")).alias("recall"),
        "lag_min", "lag_median", "lag_p10", "lag_p90", "trial_mean_price")


def _chi2_terms(dim_rows: DataFrame) -> DataFrame:
    """Per (dimension, category): treated and control counts."""
    return dim_rows.groupBy("dimension", "category").agg(
        F.count_if(F.col("treated")).alias("_t"), F.count_if(~F.col("treated")).alias("_c"))


def balance_test(rows: DataFrame, treatment: str, dims: Sequence[tuple[str, Column]]) -> DataFrame:
    """Chi-square test of independence of a binary treatment from each categorical dimension.

    Cells of a (category x treatment) table include empty ones; Yates' correction
    applies at one degree of freedom. The p-value is the regularised upper
    incomplete gamma Q(dof/2, chi2/2), evaluated by a small vectorised kernel.
    """
    from brewstat.functions.stats import chi2_sf

    stacked = None
    for name, expr in dims:
        part = rows.select(F.lit(name).alias("dimension"), expr.cast("string").alias("category"),
                           F.col(treatment).alias("treated"))
        stacked = part if stacked is None else stacked.unionByName(part)
    cells = _chi2_terms(stacked)
    per_dim = Window.partitionBy("dimension")
    cells = cells.select(
        "*", (F.col("_t") + F.col("_c")).alias("_row"), F.sum("_t").over(per_dim).alias("_tt"),
        F.sum("_c").over(per_dim).alias("_ct"), F.count(F.lit(1)).over(per_dim).alias("_k"))
    n = F.col("_tt") + F.col("_ct")
    e_t = F.col("_row") * F.col("_tt") / n
    e_c = F.col("_row") * F.col("_ct") / n
    dof1 = F.col("_k") == 2

    def term(o: Column, e: Column) -> Column:
        diff = F.abs(o - e)
        corr = F.when(dof1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
        return F.when(e > 0, F.pow(diff - corr, 2) / e).otherwise(F.lit(0.0))

    agg = cells.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum(term(F.col("_t"), e_t) + term(F.col("_c"), e_c)).alias("chi2"),
        F.min(F.col("_t") / F.col("_row")).alias("min_share"),
        F.max(F.col("_t") / F.col("_row")).alias("max_share"))
    agg = agg.withColumn("dof", (F.col("categories") - 1).cast("int"))
    return agg.select("dimension", "categories", "chi2", "dof",
                      chi2_sf(F.col("chi2"), F.col("dof")).alias("p_value"), "min_share", "max_share")


def curve_spread(curve: DataFrame, by: Sequence[str], ages: Sequence[int] = (3, 6, 12, 24)) -> DataFrame:
    """Per age: best and worst group, their retention gap, and each group's drop from age 3 to 6.

    One row per listed age; groups are few (channels), so the per-age ranking is small.
    """
    by = list(by)
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in by])
    at = curve.where(F.col("age").isin(*ages)).withColumn("_g", key)
    spread = at.groupBy("age").agg(
        F.max_by("_g", F.struct("retention", F.col("_g").alias("n"))).alias("best_group"),
        F.min_by("_g", F.struct("retention", F.col("_g").alias("n"))).alias("worst_group"),
        (F.max("retention") - F.min("retention")).alias("best_minus_worst"))
    drop = curve.withColumn("_g", key).groupBy("_g").agg(
        (F.max(F.when(F.col("age") == 3, F.col("retention"))) - F.max(F.when(F.col("age") == 6, F.col("retention"))))
        .alias("_drop"))
    worst_drop = drop.agg(F.max_by("_g", F.struct("_drop", F.col("_g").alias("n"))).alias("steepest_3_to_6"),
                          F.max("_drop").alias("steepest_drop_3_to_6"))
    return spread.crossJoin(worst_drop).select(F.col("age").cast("int"), "best_group", "worst_group",
                                               "best_minus_worst", "steepest_3_to_6", "steepest_drop_3_to_6")


def compare_active_definitions(rows: DataFrame, min_cohort: int = 30) -> DataFrame:
    """Retention by age counting a subscription as active at month end, against also not paused."""
    eom, net = [retention_curve(rows, min_cohort=min_cohort, active_col=active).select("age", F.col("retention").alias(out))
                for active, out in (("is_active_eom", "retention_eom"), ("is_active_net_of_pauses", "retention_net"))]
    return eom.join(net, "age", "full").select(
        F.col("age").cast("int").alias("age"), "retention_eom", "retention_net",
        (F.col("retention_eom") - F.col("retention_net")).alias("gap"))


def ltv_by_start_year(panel: DataFrame, by: str, min_cohort: int = 10, ages: Sequence[int] = (6, 12, 24)) -> DataFrame:
    """Lifetime value per group and start year, and revenue over equal first months to compare the years.

    ``projected_ltv`` is ARPU times the expected months of the reliable curve of the group's own rows,
    NULL when that curve has no hazard to go by. ``ltv_<n>`` averages the revenue of the first n months
    over subscriptions old enough to have had them.
    """
    keys = [by, "start_year"]
    rows = panel.withColumn("start_year", F.year("cohort_month"))
    curve = reliable_curve(retention_curve(rows, keys, min_cohort=min_cohort), keys)
    has_hazard = F.bool_or((F.col("age") > 0) & ~F.col("is_extrapolated"))
    months = curve.groupBy(*keys).agg(F.when(has_hazard, F.sum("retention")).alias("_months"))
    revenue = F.col("recognized_revenue_eur")
    per_sub = rows.groupBy(*keys, "subscription_id", "cohort_month").agg(
        F.sum(F.when(F.col("is_active_eom"), revenue)).alias("_active_revenue"),
        F.count_if(F.col("is_active_eom") & revenue.isNotNull()).alias("_active_months"),
        *[F.coalesce(F.sum(F.when(F.col(AGE) < n, revenue)), F.lit(0.0)).alias(f"_first_{n}") for n in ages])
    history = F.months_between("_last", "cohort_month")
    value = per_sub.crossJoin(panel.agg(F.max("month_start").alias("_last"))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.try_divide(F.sum("_active_revenue"), F.sum("_active_months")).alias("arpu"),
        *[F.avg(F.when(history >= n - 1, F.col(f"_first_{n}"))).alias(f"ltv_{n}") for n in ages])
    before = value.select(by, (F.col("start_year") + 1).alias("start_year"), F.col("ltv_12").alias("_before"))
    return value.join(months, keys, "left").join(before, keys, "left").select(
        *keys, "subscriptions", "arpu", (F.col("arpu") * F.col("_months")).alias("projected_ltv"),
        *[f"ltv_{n}" for n in ages], (F.try_divide("ltv_12", "_before") - 1).alias("drift_12"))


def cohort_year_summary(matrix: DataFrame, ages: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Unweighted mean retention of the cohorts of each start year at the given ages, plus best and worst cohort."""
    at = matrix.where(F.col("age").isin(*ages) & F.col("retention").isNotNull())
    means = at.groupBy(F.year("cohort_month").alias("cohort_year"), "age").agg(
        F.avg("retention").alias("mean_retention"), F.count(F.lit(1)).alias("cohorts"),
        F.max_by("cohort_month", F.struct("retention", "cohort_month")).alias("best_cohort"),
        F.min_by("cohort_month", F.struct("retention", "cohort_month")).alias("worst_cohort"))
    return means.select("cohort_year", F.col("age").cast("int"), "mean_retention", "cohorts", "best_cohort",
                        "worst_cohort")
