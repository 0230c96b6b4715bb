"""Marketing attribution: censored window, journeys, heuristic and Markov credit, acquisition cost.

Per-person work runs on identified touches only: anonymous touches (often
~40% of all) are kept apart so they never form one NULL-keyed partition.
The Markov solve runs per (segment, removed channel) on the transition table,
whose size is bounded by the number of channels squared.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewstat.functions.markov import CONVERSION, NULL, START, removal_probabilities
from brewstat.session import materialize

MODELS = ("first_touch", "last_touch", "linear", "markov")


def censor_cutoff(history_end: DataFrame, days: int = 70) -> DataFrame:
    """One row, ``cutoff``: last day of the month before the month of (history end - days)."""
    shifted = F.date_sub(F.col("history_end"), days)
    return history_end.select(F.last_day(F.add_months(F.trunc(shifted, "month"), -1)).alias("cutoff"))


def censored_window(touches: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Touches on or before the cutoff, minus every touch of persons who convert after it."""
    t = touches.crossJoin(F.broadcast(cutoff))
    late_convert = F.coalesce(F.col("first_subscription_date") > F.col("cutoff"), F.lit(False))
    kept = t.where((F.col("touchpoint_date") <= F.col("cutoff")) & ~late_convert)
    return kept.withColumn("converted", F.coalesce(F.col("first_subscription_date").isNotNull(), F.lit(False)))


WINDOW_COLUMNS = (
    "touchpoint_id", "customer_key", "channel", "touchpoint_at", "is_first_touch", "is_last_touch",
    "is_pre_conversion", "converted", "linear_credit", "weighted_cost_eur", "attribution_status",
)


def usable(window: DataFrame) -> DataFrame:
    """Identified touches that can explain a conversion: pre-conversion, or any touch of a non-converter."""
    return window.where(F.col("customer_key").isNotNull() & (F.col("is_pre_conversion") | ~F.col("converted")))


def journey_paths(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ordered channel path per person; the only operator that builds per-person arrays."""
    u = usable(window)
    ordered = F.array_sort(F.collect_list(F.struct("touchpoint_at", "touchpoint_id", "channel")))
    return u.groupBy(*by, "customer_key").agg(ordered.alias("_p"), F.max("converted").alias("converts")).select(
        *by, "customer_key", F.transform("_p", lambda s: s["channel"]).alias("path"),
        F.size("_p").cast("int").alias("path_length"), "converts")


def heuristic_credit(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First-touch, last-touch and linear credit per channel over converters, each scaled to 100."""
    by = list(by)
    conv = usable(window).where("converted")
    raw = conv.groupBy(*by, "channel").agg(
        F.countDistinct(F.when(F.col("is_first_touch"), F.col("customer_key"))).cast("double").alias("first_touch"),
        F.countDistinct(F.when(F.col("is_last_touch"), F.col("customer_key"))).cast("double").alias("last_touch"),
        F.sum("linear_credit").alias("linear"))
    long = raw.unpivot([*by, "channel"], ["first_touch", "last_touch", "linear"], "model", "_v")
    totals = long.groupBy(*by, "model").agg(F.sum("_v").alias("_t"))
    out = long.join(totals, [*by, "model"])
    return out.select(*by, "model", "channel",
                      F.coalesce(F.try_divide(F.col("_v") * 100.0, F.col("_t")), F.lit(0.0)).alias("credit"))


def markov_transitions(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First-order transitions start -> channels -> conversion/null over usable touches.

    Each touch is paired with the next one of the same person by an equi-join on
    (person, position): no per-person array and no per-person window, so one very
    active person cannot own a task. Unusable touches only stand at the end of a
    journey, so the positions of the others, ``touch_rank``, have no gaps.
    """
    by = list(by)
    keys = [*by, "customer_key"]
    pos = usable(window).withColumn("_i", F.col("touch_rank"))
    nxt = pos.select(*keys, (F.col("_i") - 1).alias("_i"), F.col("channel").alias("_next"))
    end_state = F.when(F.col("converted"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
    steps = pos.join(nxt, [*keys, "_i"], "left").select(
        *by, "channel", "_i", F.coalesce(F.col("_next"), end_state).alias("dst"))
    starts = steps.where(F.col("_i") == 1).select(*by, F.lit(START).alias("src"), F.col("channel").alias("dst"))
    pairs = steps.select(*by, F.col("channel").alias("src"), "dst").unionByName(starts)
    counts = pairs.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out_of = Window.partitionBy(*by, "src")
    return counts.withColumn("p", F.col("n") / F.sum("n").over(out_of))


def removal_credit(transitions: DataFrame, by: Sequence[str] = (), steps: int = 500) -> DataFrame:
    """Conversion probability, its drop with each channel removed, and the normalised credit."""
    by = list(by)

    def solve(segment: pd.DataFrame) -> pd.DataFrame:
        solved = removal_probabilities(segment, steps)
        return solved.assign(**{k: segment[k].iloc[0] for k in by})[[*by, *solved.columns]]

    schema = T.StructType([transitions.schema[k] for k in by] + [
        T.StructField("channel", T.StringType()), T.StructField("p", T.DoubleType()),
        T.StructField("p_without", T.DoubleType())])
    joined = transitions.select(*by, "src", "dst", "p").groupBy(*by).applyInPandas(solve, schema)
    joined = joined.withColumn("removal_effect", F.try_divide(F.col("p") - F.col("p_without"), F.col("p")))
    total = joined.groupBy(*by).agg(F.sum("removal_effect").alias("_sum"))
    joined = joined.join(total, by) if by else joined.crossJoin(total)
    return joined.select(*by, "channel", "p", "p_without", "removal_effect",
                         F.try_divide(F.col("removal_effect") * 100.0, F.col("_sum")).alias("markov_credit"))


def all_credits(heuristic: DataFrame, markov: DataFrame) -> DataFrame:
    """Credits of all four models, 0 where a model gives a channel nothing."""
    m = markov.select(F.lit("markov").alias("model"), "channel", F.col("markov_credit").alias("credit"))
    long = heuristic.select("model", "channel", "credit").unionByName(m)
    channels = long.select("channel").distinct()
    models = long.select("model").distinct()
    grid = channels.crossJoin(models)
    return grid.join(long, ["model", "channel"], "left").select(
        "model", "channel", F.coalesce(F.col("credit"), F.lit(0.0)).alias("credit"))


def model_spread(credits: DataFrame) -> DataFrame:
    """Lowest and highest credit of each channel across models, and their difference."""
    return credits.groupBy("channel").agg(F.min("credit").alias("min_credit"), F.max("credit").alias("max_credit")) \
        .withColumn("spread", F.col("max_credit") - F.col("min_credit"))


def attribution_gap(window: DataFrame, first_subscription: DataFrame, cutoff: DataFrame) -> DataFrame:
    """One row: anonymous spend, sign-ups without a usable touch, attributable and loaded CAC."""
    anonymous = F.col("customer_key").isNull()
    costs = window.agg(F.sum("weighted_cost_eur").alias("total_cost"),
                       F.coalesce(F.sum(F.when(anonymous, F.col("weighted_cost_eur"))), F.lit(0.0)).alias("gap_cost"))
    signups = first_subscription.crossJoin(F.broadcast(cutoff)).where(
        F.col("first_subscription_date") <= F.col("cutoff")).agg(F.count(F.lit(1)).alias("signups"))
    attributed = usable(window).where("converted").agg(F.countDistinct("customer_key").alias("attributed"))
    out = costs.crossJoin(signups).crossJoin(attributed)
    return out.select(
        "total_cost", "gap_cost", F.try_divide(F.col("gap_cost"), F.col("total_cost")).alias("gap_share"),
        "signups", "attributed", (F.col("signups") - F.col("attributed")).alias("no_journey"),
        F.try_divide(F.col("total_cost") - F.col("gap_cost"), F.col("attributed")).alias("attributable_cac"),
        F.try_divide(F.col("total_cost"), F.col("signups")).alias("loaded_cac"))


def cac_by_channel(credits: DataFrame, window: DataFrame, gap: DataFrame) -> DataFrame:
    """CAC per channel and model from credit shares of the attributed converters."""
    spend = window.groupBy("channel").agg(
        F.sum(F.when(F.col("customer_key").isNotNull(), F.col("weighted_cost_eur"))).alias("identified_spend"),
        F.sum("weighted_cost_eur").alias("channel_spend"))
    channels = spend.select("channel").unionByName(credits.select("channel")).distinct()
    models = F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model")
    grid = channels.select("channel", models)
    n = gap.select(F.col("attributed").alias("_n"), F.col("attributable_cac").alias("blended_cac"))
    rows = grid.join(credits, ["model", "channel"], "left").join(spend, "channel", "left").crossJoin(n)
    rows = rows.withColumn("conversions", F.coalesce(F.col("credit"), F.lit(0.0)) / 100.0 * F.col("_n"))
    markov_conv = rows.where(F.col("model") == "markov").select("channel", F.col("conversions").alias("_mc"))
    rows = rows.join(markov_conv, "channel", "left")
    has_spend = F.coalesce(F.col("channel_spend"), F.lit(0.0)) > 0

    def cost_per(spend_col: Column, conv: Column) -> Column:
        return F.when(has_spend, F.try_divide(spend_col, F.when(conv != 0, conv)))

    return rows.select(
        "model", "channel", "conversions",
        F.coalesce(F.col("identified_spend"), F.lit(0.0)).alias("identified_spend"),
        F.coalesce(F.col("channel_spend"), F.lit(0.0)).alias("channel_spend"),
        cost_per(F.col("identified_spend"), F.col("conversions")).alias("cac"),
        cost_per(F.col("channel_spend"), F.col("_mc")).alias("loaded_cac"),
        "blended_cac")


def cost_by_group(window: DataFrame, gap: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spend, conversions and acquisition cost of each group of touches.

    All touches carry cost. Converted persons are dealt out by linear credit over the whole
    window, so the conversions of all groups add up to the attributed persons.
    """
    counts = F.col("customer_key").isNotNull() & F.col("is_pre_conversion") & F.col("converted")
    groups = window.groupBy(*by).agg(
        F.coalesce(F.sum("weighted_cost_eur"), F.lit(0.0)).alias("spend_eur"),
        F.coalesce(F.sum(F.when(counts, F.col("linear_credit"))), F.lit(0.0)).alias("_credit"))
    total = groups.agg(F.sum("_credit").alias("_total")).crossJoin(gap.select("attributed"))
    share = F.coalesce(F.try_divide(F.col("_credit"), F.col("_total")), F.lit(0.0))
    return groups.crossJoin(F.broadcast(total)).select(
        *by, "spend_eur", (share * F.col("attributed")).alias("conversions")).withColumn("cac_eur", _cost_per_conversion())


def _cost_per_conversion() -> Column:
    return F.when(F.col("spend_eur") != 0, F.try_divide("spend_eur", "conversions"))


def cac_ltv_by_region(window: DataFrame, gap: DataFrame, regions: DataFrame, first_years: DataFrame) -> DataFrame:
    """Acquisition cost against first-year revenue per channel and region.

    ``regions`` gives the region of each customer_key. ``first_years`` has the channel,
    customer_key and first-year revenue of every subscription that is a year old.
    Anonymous touches are a region of their own and are never joined.
    """
    known = window.where("customer_key IS NOT NULL").join(regions, "customer_key", "left").fillna("no_store", ["region"])
    touches = known.unionByName(window.where("customer_key IS NULL").withColumn("region", F.lit("unidentified")))
    value = first_years.join(regions, "customer_key", "left").fillna("no_store", ["region"]).groupBy("channel", "region").agg(
        F.count(F.lit(1)).alias("mature_subscriptions"), F.avg("revenue_12_eur").alias("ltv_12"))
    rows = cost_by_group(touches, gap, ["channel", "region"]).join(value, ["channel", "region"], "full")
    return rows.fillna(0, ["spend_eur", "conversions", "mature_subscriptions"]).withColumn(
        "ratio", F.try_divide("ltv_12", "cac_eur")).select(
        "channel", "region", "spend_eur", "conversions", "cac_eur", "mature_subscriptions", "ltv_12", "ratio")


def creator_audit(window: DataFrame, gap: DataFrame, first_years: DataFrame) -> DataFrame:
    """Cost, converted persons, their retention after a year and first-year revenue per influencer creator.

    ``first_years`` has one row per person with a first subscription that is a year old.
    A person counts in full for every creator with a usable touch.
    """
    by = ["influencer_creator"]
    touches = window.where("influencer_creator IS NOT NULL")
    cost = cost_by_group(window, gap, by).where("influencer_creator IS NOT NULL")
    persons = usable(touches).where("converted").select(*by, "customer_key").distinct()
    value = persons.join(first_years.drop("channel"), "customer_key", "left").groupBy(*by).agg(
        F.count(F.lit(1)).alias("persons"), F.count("is_kept").alias("mature_persons"),
        F.avg(F.col("is_kept").cast("double")).alias("retention_12"), F.avg("revenue_12_eur").alias("revenue_12_eur"))
    return cost.join(value, by, "left").fillna(0, ["persons", "mature_persons"])


def monthly_cost(window: DataFrame, gap: DataFrame) -> DataFrame:
    """Spend, conversions and acquisition cost per channel and month, from the channel's first to its last touch month.

    Channels that never cost anything are left out.
    """
    found = cost_by_group(window.withColumn("month", F.trunc("touchpoint_date", "month")), gap, ["channel", "month"])
    spans = found.groupBy("channel").agg(F.min("month").alias("a"), F.max("month").alias("b"), F.sum("spend_eur").alias("all"))
    months = spans.where(F.col("all") > 0).select(
        "channel", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(found, ["channel", "month"], "left").fillna(0, ["spend_eur", "conversions"])


def marginal_cac(monthly: DataFrame, steps: int = 4) -> DataFrame:
    """Mean spend and conversions of a channel's months by budget step, and what each further conversion costs."""
    channel = Window.partitionBy("channel")  # bounded by the months of the history
    place = F.row_number().over(channel.orderBy("spend_eur", "month"))
    ranked = monthly.withColumn("budget_step", F.ceil(place * steps / F.count(F.lit(1)).over(channel)).cast("int"))
    means = ranked.groupBy("channel", "budget_step").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.avg("spend_eur").alias("mean_spend_eur"),
        F.avg("conversions").alias("mean_conversions"))
    lower = channel.orderBy("budget_step")
    more = F.col("mean_conversions") - F.lag("mean_conversions").over(lower)
    return means.withColumn("cac_eur", F.try_divide("mean_spend_eur", "mean_conversions")).withColumn(
        "marginal_cac_eur", F.when(more > 0, (F.col("mean_spend_eur") - F.lag("mean_spend_eur").over(lower)) / more))


def reranked_credit(window: DataFrame) -> DataFrame:
    """First-touch, last-touch and linear credit when only touches before the first subscription are numbered.

    Each person's touches are first counted per channel, so a very active person adds no
    more rows than there are channels.
    """
    touches = usable(window).where("converted")
    at = F.struct("touchpoint_at", "touchpoint_id")
    per_channel = touches.groupBy("customer_key", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    person = Window.partitionBy("customer_key")
    shares = per_channel.select(
        "channel", (F.col("first") == F.min("first").over(person)).cast("double").alias("first_touch"),
        (F.col("last") == F.max("last").over(person)).cast("double").alias("last_touch"),
        (F.col("n") / F.sum("n").over(person)).alias("linear"))
    models = ["first_touch", "last_touch", "linear"]
    sums = shares.groupBy("channel").agg(*[F.sum(m).alias(m) for m in models]).unpivot("channel", models, "model", "v")
    return sums.withColumn("credit", F.try_divide(F.col("v") * 100, F.sum("v").over(Window.partitionBy("model")))).drop("v")


def late_touch_effect(window: DataFrame, heuristic: DataFrame) -> DataFrame:
    """Credit per model and channel, and the same when touches after the first subscription don't count."""
    again = reranked_credit(window).withColumnRenamed("credit", "reranked_credit")
    return heuristic.join(again, ["model", "channel"], "left").select(
        "model", "channel", "credit", F.coalesce("reranked_credit", F.lit(0.0)).alias("reranked_credit"))


def touchpoint_summary(attribution: DataFrame) -> DataFrame:
    """Touch counts, costs, people and anonymous touches by attribution status and by channel."""
    def by(dim: str, col: str) -> DataFrame:
        return attribution.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("touches"), F.sum("cost_eur").alias("raw_cost_eur"),
            F.sum("weighted_cost_eur").alias("weighted_cost_eur"), F.countDistinct("customer_key").alias("people"),
            F.count_if(F.col("customer_key").isNull()).alias("anonymous"),
        ).select(F.lit(dim).alias("dimension"), "*")

    return by("status", "attribution_status").unionByName(by("channel", "channel"))


def apparent_cac(touches: DataFrame, first_subscription: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Monthly raw spend over first subscriptions of the month, with months after the cutoff flagged."""
    spend = touches.groupBy(F.col("touchpoint_month").alias("month")).agg(
        F.sum("cost_eur").alias("spend_eur"), F.count(F.lit(1)).alias("touches"))
    firsts = first_subscription.groupBy(F.trunc("first_subscription_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("first_subscriptions"))
    out = spend.join(firsts, "month", "full").crossJoin(F.broadcast(cutoff))
    spend_col = F.coalesce(F.col("spend_eur"), F.lit(0.0))
    subs_col = F.coalesce(F.col("first_subscriptions"), F.lit(0)).cast("bigint")
    return out.select("month", spend_col.alias("spend_eur"), subs_col.alias("first_subscriptions"),
                      F.try_divide(spend_col, F.when(subs_col != 0, subs_col)).alias("apparent_cac"),
                      (F.col("month") > F.col("cutoff")).alias("is_censored"),
                      F.coalesce("touches", F.lit(0)).alias("touches"))


def shared_code_inflation(window: DataFrame) -> DataFrame:
    """Raw and weighted cost per influencer code and creator, and the overstatement share."""
    coded = window.where(F.col("influencer_code").isNotNull())
    channel_total = window.where(F.col("channel") == "influencer_code").agg(
        F.sum("weighted_cost_eur").alias("_channel_weighted"))
    per = coded.groupBy("influencer_code", "influencer_creator").agg(
        F.count(F.lit(1)).alias("touches"), F.sum("cost_eur").alias("raw_cost_eur"),
        F.sum("weighted_cost_eur").alias("weighted_cost_eur"))
    return per.crossJoin(channel_total).select(
        "influencer_code", "influencer_creator", "touches", "raw_cost_eur", "weighted_cost_eur",
        F.try_divide(F.col("raw_cost_eur") - F.col("weighted_cost_eur"), F.col("_channel_weighted")).alias(
            "overstatement_share"))


def tracking_loss(touches: DataFrame) -> DataFrame:
    """Touches, platform-flagged conversions and their rate per month and channel."""
    return touches.groupBy(F.col("touchpoint_month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("touches"), F.count_if("is_resolved_to_conversion").alias("resolved")
    ).withColumn("resolved_rate", F.col("resolved") / F.col("touches"))


def outage_effect(touches: DataFrame, start: str, end: str, controls: Sequence[str]) -> DataFrame:
    """Share of touches flagged as converting inside and outside [start, end], per channel.

    ``control_change`` is the same change over all touches of the ``controls`` channels together.
    """
    inside = F.col("touchpoint_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    flagged = F.col("is_resolved_to_conversion")
    per = touches.groupBy("channel").agg(
        F.count_if(inside).alias("touches_inside"), F.count_if(~inside).alias("touches_outside"),
        F.count_if(inside & flagged).alias("_in"), F.count_if(~inside & flagged).alias("_out"))

    def change(rate_in: Column, rate_out: Column) -> Column:
        return F.try_divide(rate_in, rate_out) - 1

    control = per.where(F.col("channel").isin(*controls)).agg(change(
        F.try_divide(F.sum("_in"), F.sum("touches_inside")),
        F.try_divide(F.sum("_out"), F.sum("touches_outside"))).alias("control_change"))
    rate_in, rate_out = F.try_divide("_in", "touches_inside"), F.try_divide("_out", "touches_outside")
    return per.crossJoin(control).select(
        "channel", F.col("channel").isin(*controls).alias("is_control"), "touches_inside", "touches_outside",
        rate_in.alias("rate_inside"), rate_out.alias("rate_outside"), change(rate_in, rate_out).alias("change"),
        "control_change")


def gap_by_channel(window: DataFrame, cac: DataFrame) -> DataFrame:
    """Per channel, touches and spend that reach no known person, and what they add to its Markov CAC."""
    orphan = F.col("customer_key").isNull()
    cost = F.col("weighted_cost_eur")
    per = window.groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches"), F.count_if(orphan).alias("orphan_touches"),
        F.sum(F.when(orphan, 0.0).otherwise(cost)).alias("attributable_cost"),
        F.sum(F.when(orphan, cost).otherwise(0.0)).alias("orphan_cost"), F.sum(cost).alias("total_cost"))
    markov = cac.where(F.col("model") == "markov").select("channel", "cac", "loaded_cac")
    paid = F.col("total_cost") > 0
    return per.join(markov, "channel", "left").select(
        "channel", paid.alias("is_paid"), "touches", "orphan_touches",
        (F.col("orphan_touches") / F.col("touches")).alias("orphan_share"), "attributable_cost", "orphan_cost",
        "total_cost", F.when(paid, F.col("cac")).alias("cac_attributed"),
        F.when(paid, F.col("loaded_cac")).alias("cac_loaded"),
        F.when(paid, F.try_divide("loaded_cac", "cac") - 1).alias("cac_uplift"))


def campaign_cac(window: DataFrame, gap: DataFrame) -> DataFrame:
    """First-touch, last-touch and linear acquisition cost of every campaign in the window.

    A campaign is the campaign id without the tracking text behind its first '?'. A person has one
    first and one last touch, so counting those touches counts the converters. A campaign's
    conversions are its share of the model's credit times the attributed converters of ``gap``.
    """
    identified = F.col("customer_key").isNotNull()
    credited = identified & F.col("is_pre_conversion") & F.col("converted")
    credits = {"first_touch": F.when(credited & F.col("is_first_touch"), 1.0),
               "last_touch": F.when(credited & F.col("is_last_touch"), 1.0),
               "linear": F.when(credited, F.col("linear_credit"))}
    per = window.groupBy("channel", F.trim(F.substring_index("campaign_id", "?", 1)).alias("campaign")).agg(
        F.count(F.lit(1)).alias("touches"),
        F.coalesce(F.sum(F.when(identified, F.col("weighted_cost_eur"))), F.lit(0.0)).alias("identified_spend"),
        F.sum("weighted_cost_eur").alias("campaign_spend"),
        *[F.coalesce(F.sum(credit), F.lit(0.0)).alias(model) for model, credit in credits.items()])
    long = materialize(per, "campaigns").unpivot(
        ["channel", "campaign", "touches", "identified_spend", "campaign_spend"], list(credits), "model", "_credit")
    totals = long.groupBy("model").agg(F.sum("_credit").alias("_total")).crossJoin(gap.select("attributed"))
    conversions = F.coalesce(F.try_divide("_credit", "_total") * F.col("attributed"), F.lit(0.0))
    priced = F.when(F.col("campaign_spend") != 0, F.col("conversions"))
    return long.join(F.broadcast(totals), "model").withColumn("conversions", conversions).select(
        "model", "channel", "campaign", "touches", "conversions", "identified_spend", "campaign_spend",
        F.try_divide("identified_spend", priced).alias("cac"), F.try_divide("campaign_spend", priced).alias("loaded_cac"))


def journey_lengths(window: DataFrame) -> DataFrame:
    """Persons and conversions by number of usable touches, with the means over all journeys."""
    journeys = usable(window).groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("int").alias("path_length"), F.max("converted").alias("_converts"))
    per = journeys.groupBy("path_length").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("_converts").alias("converting"))
    total = per.agg(F.sum("persons").alias("_n"), F.sum("converting").alias("_c"),
                    F.sum(F.col("path_length") * F.col("persons")).alias("_touches"))
    return per.crossJoin(total).select(
        "path_length", "persons", "converting", (F.col("converting") / F.col("persons")).alias("conversion_rate"),
        F.try_divide("converting", "_c").alias("converting_share"), (F.col("_touches") / F.col("_n")).alias("mean_length"),
        (F.col("_c") / F.col("_n")).alias("overall_rate"))


def apparent_cac_drop(monthly: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row: the last month's apparent CAC against its mean over the months from first to last_month.

    ``monthly``: :func:`apparent_cac`. Months without touches or without first subscriptions do not count.
    """
    both = monthly.where((F.col("touches") > 0) & (F.col("first_subscriptions") > 0))
    base = F.col("month").between(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)))
    last = F.max_by(F.struct("month", "apparent_cac", "is_censored"), F.col("month")).alias("_last")
    return both.agg(last, F.count_if(base).cast("int").alias("baseline_months"),
                    F.avg(F.when(base, F.col("apparent_cac"))).alias("baseline_cac")).select(
        F.col("_last.month").alias("last_month"), F.col("_last.apparent_cac").alias("last_cac"),
        F.col("_last.is_censored").alias("last_is_censored"), "baseline_months", "baseline_cac",
        (F.try_divide("_last.apparent_cac", "baseline_cac") - 1).alias("change"))
