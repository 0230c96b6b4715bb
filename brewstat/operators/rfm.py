"""RFM (recency, frequency, monetary) scores and segments for identified shop buyers.

A quantile score needs each value's average rank over *all* buyers, yet scores only
change at a few values. :func:`cut_values` finds those from counts per value range and
looks at single values only in the ranges where a score changes. Buyers are then
scored in place, without a shuffle on their values, which a third of them may share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_values(df: DataFrame, columns: list[str], q: int = 5, ranges: int = 256) -> DataFrame:
    """One row, ``cuts``: for each column the values at which the quantile score rises.

    The score of x exceeds k when q * (rows below x + (rows equal to x + 1) / 2) > k * rows. NULLs are not ranked.
    """
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns]
    values = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    # Approximate bounds may differ between two runs, so they are fetched once: `ranges` numbers per measure.
    found = values.groupBy("measure").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10000).alias("_bounds")).collect()
    bounds = df.sparkSession.createDataFrame(found, "measure string, _bounds array<double>")
    placed = values.join(F.broadcast(bounds), "measure").select(
        "measure", "value", F.size(F.filter("_bounds", lambda b: b < F.col("value"))).alias("_range"))
    # At most `ranges` rows per measure from here on, but for the values inside open ranges.
    whole = Window.partitionBy("measure")
    counts = placed.groupBy("measure", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_first")).select(
        "*", F.sum("_n").over(whole).alias("_total"),
        (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")).alias("_below")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(q - 1))).alias("k"))
    above = counts.where(q * F.col("_below") >= F.col("k") * F.col("_total")).select(
        "measure", "k", F.col("_first").alias("value"))
    opened = counts.where((q * F.col("_below") < F.col("k") * F.col("_total"))
                          & (q * (F.col("_below") + F.col("_n")) > F.col("k") * F.col("_total")))
    searched = placed.join(F.broadcast(opened.select("measure", "_range").distinct()), ["measure", "_range"]).groupBy(
        "measure", "_range", "value").agg(F.count(F.lit(1)).alias("_equal"))
    upto = F.sum("_equal").over(Window.partitionBy("measure", "_range").orderBy("value"))
    inside = searched.withColumn("_upto", upto).join(F.broadcast(opened), ["measure", "_range"]).where(
        q * (2 * (F.col("_below") + F.col("_upto")) - F.col("_equal") + 1) > 2 * F.col("k") * F.col("_total")).select(
        "measure", "k", "value")
    cuts = above.unionByName(inside).groupBy("measure", "k").agg(F.min("value").alias("value"))
    return cuts.groupBy("measure").agg(F.collect_list("value").alias("_cuts")).agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "_cuts"))).alias("cuts"))


def quantile_scores(df: DataFrame, scores: dict[str, tuple[str, bool]], q: int = 5) -> DataFrame:
    """Add tie-aware quantile scores 1..q of several columns.

    ``scores`` maps output name -> (column, reverse). score = clip(ceil(q * average
    rank / n), 1, q) with average rank = rows below + (ties + 1) / 2; reverse gives
    q + 1 - score. A NULL has no score.
    """
    def score(column: str, reverse: bool) -> F.Column:
        value = F.col(column).cast("double")
        reached = F.size(F.filter(F.coalesce(F.col("cuts")[column], F.array().cast("array<double>")), lambda cut: cut <= value))
        return F.when(value.isNotNull(), (q - reached) if reverse else (reached + 1)).cast("int")

    cuts = cut_values(df, sorted({column for column, _ in scores.values()}), q)
    return df.crossJoin(F.broadcast(cuts)).select(
        *df.columns, *[score(column, reverse).alias(out) for out, (column, reverse) in scores.items()])


def rfm_base(shop_orders: DataFrame, lines: DataFrame, identity: DataFrame, as_of: DataFrame) -> DataFrame:
    """Per identified person: days since last order, distinct orders and spend."""
    amounts = lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("_amount"))
    orders = shop_orders.where(F.col("customer_id").isNotNull()).join(
        identity.select("customer_id", "customer_key"), "customer_id").join(amounts, "order_id", "left")
    per = orders.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"), F.countDistinct("order_id").alias("frequency"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("monetary"))
    return per.crossJoin(F.broadcast(as_of)).select(
        "customer_key", F.datediff("as_of", "_last").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"), F.round("monetary", 2).alias("monetary"))


def rfm_scores(base: DataFrame) -> DataFrame:
    """Tie-aware 1-5 recency, frequency and monetary scores and the three-digit code."""
    s = quantile_scores(base, {"r_score": ("recency_days", True), "f_score": ("frequency", False),
                               "m_score": ("monetary", False)})
    return s.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm_code"))


def segment(r: F.Column, f: F.Column) -> F.Column:
    """Segment name from recency and frequency scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4), "champions").when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "promising").when((r == 3) & (f <= 2), "need_attention")
        .when((r <= 2) & (f >= 4), "at_risk").when((r <= 2) & (f == 3), "about_to_sleep")
        .when((r == 1) & (f <= 2), "lost").otherwise("hibernating")
    )


def with_segments(scores: DataFrame) -> DataFrame:
    """Scores with their segment."""
    return scores.withColumn("segment", segment(F.col("r_score"), F.col("f_score")))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Size, median recency, mean frequency and spend, and shares of each segment."""
    seg = with_segments(scores)
    totals = seg.agg(F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_m"))
    per = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.median("recency_days").alias("median_recency"),
        F.avg("frequency").alias("mean_frequency"), F.avg("monetary").alias("mean_monetary"),
        F.sum("monetary").alias("_seg_m"))
    return per.crossJoin(totals).select(
        "segment", "customers", F.col("median_recency").cast("double"), "mean_frequency", "mean_monetary",
        (F.col("customers") / F.col("_n")).alias("customer_share"),
        F.try_divide(F.col("_seg_m"), F.col("_m")).alias("revenue_share"))


def rfm_matrix(scores: DataFrame, q: int = 5) -> DataFrame:
    """Customers and mean spend in every recency-by-frequency cell, empty cells included."""
    cells = scores.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.avg("monetary").alias("mean_monetary"))
    grid = scores.sparkSession.range(1, q + 1).select(F.col("id").cast("int").alias("r_score")).crossJoin(
        scores.sparkSession.range(1, q + 1).select(F.col("id").cast("int").alias("f_score")))
    return grid.join(cells, ["r_score", "f_score"], "left").select(
        "r_score", "f_score", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"), "mean_monetary")


def segment_overlap(scores: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Subscriber, active-subscriber and machine-buyer rates and mean lifetime revenue per segment."""
    seg = with_segments(scores).select("customer_key", "segment").join(customer_dim, "customer_key", "left")
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("subscriptions") > 0).cast("double")).alias("subscriber_rate"),
        F.avg(F.col("has_active_subscription").cast("double")).alias("active_subscriber_rate"),
        F.avg((F.col("machine_orders") > 0).cast("double")).alias("machine_buyer_rate"),
        F.avg("lifetime_revenue_eur").alias("mean_lifetime_revenue"))


def customer_value_by_channel(customer_dim: DataFrame) -> DataFrame:
    """Mean revenue per person by acquisition channel and the spread of lifetime value."""
    per = customer_dim.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("persons"), F.avg("lifetime_revenue_eur").alias("mean_lifetime"),
        F.avg("subscription_revenue_eur").alias("mean_subscription"), F.avg("shop_revenue_eur").alias("mean_shop"),
        F.avg("machine_revenue_eur").alias("mean_machine"))
    spread = per.agg((F.max("mean_lifetime") - F.min("mean_lifetime")).alias("lifetime_spread"))
    return per.crossJoin(spread)


def identity_coverage(shop_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel and identified flag, with shares inside the channel."""
    amounts = lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("_amount"))
    orders = shop_orders.join(amounts, "order_id", "left")
    per = orders.groupBy("sales_channel", F.col("is_identified_customer").alias("is_identified")).agg(
        F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("_rev"))
    ch = Window.partitionBy("sales_channel")
    return per.select(
        "sales_channel", "is_identified", "orders", F.round("_rev", 2).alias("revenue_eur"),
        (F.col("orders") / F.sum("orders").over(ch)).alias("order_share"),
        F.try_divide(F.col("_rev"), F.sum("_rev").over(ch)).alias("revenue_share"))
