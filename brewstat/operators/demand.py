"""Capsule demand: the day x flavour grid, zero-sale runs, stockout tests, imputation, relaunch effects.

The grid is bounded by (flavours in the catalogue) x (days of history), however
many order lines there are: facts are reduced to (flavour, day) with partial
aggregation first, and every later step works on grid-sized tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("shop_lines", "shop_units", "sub_units")


def demand_grid(lines: DataFrame, shipments: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Zero-filled (flavour, day) grid of shop lines, units, euros and club units with the alive flag.

    ``lines``: shop lines merged per order and SKU; ``shipments``, ``products``, ``shop_orders``: staged tables.
    """
    flavours = products.where(F.col("flavor").isNotNull())
    life = flavours.groupBy("flavor").agg(
        F.collect_list(F.struct("launch_date", "discontinue_date")).alias("_life"))
    span = shop_orders.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    grid = life.crossJoin(span).select(
        "flavor", "_life", F.explode(F.sequence("_first", "_last")).alias("day"))
    alive = F.exists("_life", lambda v: (v["launch_date"] <= F.col("day")) & (
        v["discontinue_date"].isNull() | (F.col("day") <= v["discontinue_date"])))
    grid = grid.select("flavor", "day", alive.alias("alive"))
    # The catalogue is small: broadcast, so that rows are not dealt out by so few SKUs.
    flavour_of = F.broadcast(flavours.select("product_sku", "flavor"))
    shop = lines.join(flavour_of, "product_sku").join(
        shop_orders.select("order_id", F.col("order_date").alias("day")), "order_id").groupBy("flavor", "day").agg(
        F.count(F.lit(1)).alias("shop_lines"), F.sum("quantity").alias("shop_units"),
        F.sum("line_amount_eur").alias("_eur"))
    club = shipments.withColumnsRenamed({"capsule_sku": "product_sku", "ship_date": "day"}).join(
        flavour_of, "product_sku").groupBy("flavor", "day").agg(F.sum("quantity").alias("sub_units"))
    z = F.lit(0)
    return grid.join(shop, ["flavor", "day"], "left").join(club, ["flavor", "day"], "left").select(
        "flavor", "day", "alive",
        F.coalesce(F.col("shop_lines"), z).cast("bigint").alias("shop_lines"),
        F.coalesce(F.col("shop_units"), z).cast("bigint").alias("shop_units"),
        F.round(F.coalesce(F.col("_eur"), z), 2).alias("shop_eur"),
        F.coalesce(F.col("sub_units"), z).cast("bigint").alias("sub_units"))


def in_season(grid: DataFrame) -> DataFrame:
    """The grid with seasonal flavours not alive in calendar months in which no year has a sale."""
    season = Window.partitionBy("flavor", F.month("day"))
    closed = F.startswith("flavor", F.lit("seasonal_")) & (F.sum("shop_lines").over(season) == 0)
    return grid.withColumn("alive", F.col("alive") & ~closed)


def with_others(grid: DataFrame) -> DataFrame:
    """Add x_<measure>: the sum over all other flavours on the same day."""
    day = Window.partitionBy("day")
    return grid.select("*", *[(F.sum(m).over(day) - F.col(m)).alias(f"x_{m}") for m in MEASURES])


def zero_runs(grid: DataFrame, min_len: int = 5, prior_days: int = 30) -> DataFrame:
    """Maximal runs of alive days without a shop line, at least ``min_len`` days, ranked by length."""
    z = grid.where(F.col("alive") & (F.col("shop_lines") == 0))
    seq = Window.partitionBy("flavor").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(seq).cast("int"))
    runs = z.withColumn("_island", island).groupBy("flavor", "_island").agg(
        F.min("day").alias("run_start"), F.max("day").alias("run_end"), F.count(F.lit(1)).cast("int").alias("run_days")
    ).where(F.col("run_days") >= min_len).drop("_island")
    prior = runs.join(grid.select("flavor", F.col("day").alias("_d"), F.col("shop_lines").alias("_l")), "flavor") \
        .where((F.col("_d") >= F.date_sub("run_start", prior_days)) & (F.col("_d") < F.col("run_start"))) \
        .groupBy("flavor", "run_start").agg(F.avg("_l").alias("prior_30d_mean_lines"))
    # Runs come from the bounded grid (flavours x days); ranking them globally is a small single task.
    rank = F.row_number().over(Window.orderBy(F.col("run_days").desc(), "flavor", "run_start"))
    return runs.join(prior, ["flavor", "run_start"], "left").select(
        "flavor", "run_start", "run_end", "run_days", "prior_30d_mean_lines", rank.cast("int").alias("length_rank"))


def run_tests(grid: DataFrame, runs: DataFrame, ref_days: int = 45, alpha: float = 0.01,
              min_expected: float = 20.0, min_reference: int = 20) -> DataFrame:
    """Poisson test of each run against demand expected from the other flavours (Bonferroni-corrected)."""
    g = with_others(grid)
    band = runs.select("flavor", "run_start", "run_end").join(g, "flavor").where(
        F.col("day").between(F.date_sub("run_start", ref_days), F.date_add("run_end", ref_days)))
    in_run = F.col("day").between(F.col("run_start"), F.col("run_end"))
    is_ref = ~in_run & F.col("alive")
    sums = [F.count_if(is_ref).cast("int").alias("reference_days")]
    for m in MEASURES:
        sums += [F.sum(F.when(is_ref, F.col(m))).alias(f"_rf_{m}"), F.sum(F.when(is_ref, F.col(f"x_{m}"))).alias(f"_rx_{m}"),
                 F.sum(F.when(in_run, F.col(f"x_{m}"))).alias(f"_ux_{m}"), F.sum(F.when(in_run, F.col(m))).alias(f"_uf_{m}")]
    t = band.groupBy("flavor", "run_start", "run_end").agg(*sums).where(F.col("reference_days") >= min_reference)

    def share(m: str) -> Column:
        return F.coalesce(F.col(f"_rf_{m}"), F.lit(0)) / F.greatest(F.coalesce(F.col(f"_rx_{m}"), F.lit(0)), F.lit(1))

    def expected(m: str) -> Column:
        return share(m) * F.coalesce(F.col(f"_ux_{m}"), F.lit(0))

    tested = t.select(
        "flavor", "run_start", "run_end", "reference_days",
        expected("shop_lines").alias("expected_lines"), expected("shop_units").alias("expected_units"),
        expected("sub_units").alias("expected_sub_units"), share("shop_units").alias("share_units"),
        F.coalesce(F.col("_uf_sub_units"), F.lit(0)).alias("_sub_observed"))
    n_tested = tested.agg(F.count(F.lit(1)).alias("_tested"))
    p = F.exp(-F.col("expected_lines"))
    out = tested.crossJoin(n_tested).select(
        "*", p.alias("p_value"), F.least(F.lit(1.0), p * F.col("_tested")).alias("adjusted_p"))
    return out.select(
        "flavor", "run_start", "run_end", "reference_days", "expected_lines", "expected_units", "expected_sub_units",
        F.try_divide(F.col("_sub_observed"), F.when(F.col("expected_sub_units") != 0, F.col("expected_sub_units"))
                     ).alias("sub_ratio"),
        "p_value", "adjusted_p",
        ((F.col("adjusted_p") < alpha) & (F.col("expected_lines") >= min_expected)).alias("is_stockout"),
        "share_units")


def impute_lost_sales(grid: DataFrame, tests: DataFrame) -> DataFrame:
    """Per stockout day: other flavours' units times the flavour's reference share, valued at its mean price."""
    g = with_others(grid)
    price = grid.groupBy("flavor").agg(
        F.try_divide(F.sum("shop_eur"), F.sum("shop_units")).alias("mean_price"))
    stock = tests.where("is_stockout").select("flavor", "run_start", "run_end", "share_units")
    days = stock.join(g, "flavor").where(F.col("day").between(F.col("run_start"), F.col("run_end")))
    imputed = F.col("share_units") * F.col("x_shop_units")
    return days.join(price, "flavor", "left").select(
        "flavor", "day", "run_start", imputed.alias("imputed_units"), "mean_price",
        (imputed * F.col("mean_price")).alias("lost_eur"))


def event_context(grid: DataFrame, tests: DataFrame, imputed: DataFrame, days: int = 60) -> DataFrame:
    """Observed, imputed and control units around each detected stockout."""
    g = with_others(grid)
    stock = tests.where("is_stockout").select("flavor", "run_start", "run_end")
    around = stock.join(g, "flavor").where(
        F.col("day").between(F.date_sub("run_start", days), F.date_add("run_end", days)))
    return around.join(imputed.select("flavor", "run_start", "day", F.col("imputed_units")),
                       ["flavor", "run_start", "day"], "left").select(
        "flavor", "run_start", "day", F.datediff("day", "run_start").cast("int").alias("offset_days"),
        F.col("shop_units").alias("observed_units"), "imputed_units",
        F.col("x_shop_units").cast("bigint").alias("control_units"))


def relaunches(products: DataFrame) -> DataFrame:
    """One row per product whose replacement SKU exists in the catalogue."""
    new = products.select(F.col("product_sku").alias("new_sku"), F.col("launch_date").alias("switch_date"),
                          F.col("unit_price").alias("new_list_price"))
    return products.where(F.col("replaced_by_sku").isNotNull()).select(
        F.col("product_sku").alias("old_sku"), F.col("replaced_by_sku").alias("new_sku"), "flavor",
        F.col("unit_price").alias("old_list_price")).join(new, "new_sku")


def relaunch_price_change(products: DataFrame, lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """List and realised price of each relaunched SKU and its successor."""
    sold = lines.join(shop_orders.select("order_id"), "order_id")
    realised = sold.groupBy("product_sku").agg(
        F.try_divide(F.sum("line_amount_eur"), F.when(F.sum("quantity") != 0, F.sum("quantity"))).alias("_price"))
    r = relaunches(products)
    old_p = realised.select(F.col("product_sku").alias("old_sku"), F.col("_price").alias("old_realised_price"))
    new_p = realised.select(F.col("product_sku").alias("new_sku"), F.col("_price").alias("new_realised_price"))
    j = r.join(old_p, "old_sku", "left").join(new_p, "new_sku", "left")
    return j.select(
        "old_sku", "new_sku", "flavor", "switch_date", "old_list_price", "new_list_price",
        (F.col("new_list_price") / F.col("old_list_price") - 1).alias("list_change"),
        "old_realised_price", "new_realised_price",
        (F.col("new_realised_price") / F.col("old_realised_price") - 1).alias("realised_change"))


def control_flavours(grid: DataFrame, products: DataFrame) -> DataFrame:
    """Flavours never relaunched and not seasonal, used as the demand control."""
    relaunched = relaunches(products).select("flavor").distinct()
    return grid.select("flavor").distinct().join(relaunched, "flavor", "left_anti").where(
        ~F.startswith(F.col("flavor"), F.lit("seasonal_")))


def daily_units(grid: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-flavour daily shop+club units, and the control flavours' daily total."""
    units = grid.select("flavor", "day", (F.col("shop_units") + F.col("sub_units")).alias("units"))
    controls = units.join(control_flavours(grid, products), "flavor").groupBy("day").agg(
        F.sum("units").alias("units"))
    return units, controls


def did_at(points: DataFrame, units: DataFrame, controls: DataFrame, window: int = 120) -> DataFrame:
    """Difference in differences at each (key..., flavor, at) point: log change of f against controls.

    ``points`` has ``flavor`` and a date ``at``; pre = [at - window, at - 1], post = [at, at + window - 1].
    """
    keys = [c for c in points.columns]
    days = points.select(*keys, F.explode(F.sequence(F.date_sub("at", window), F.date_add("at", window - 1)))
                         .alias("day"))
    post = F.col("day") >= F.col("at")
    f = days.join(units, ["flavor", "day"], "left").groupBy(*keys).agg(
        F.sum(F.when(~post, F.col("units"))).alias("pre_f"), F.sum(F.when(post, F.col("units"))).alias("post_f"))
    c = days.join(controls, "day", "left").groupBy(*keys).agg(
        F.sum(F.when(~post, F.col("units"))).alias("pre_c"), F.sum(F.when(post, F.col("units"))).alias("post_c"))
    j = f.join(c, keys)
    sums = ["pre_f", "post_f", "pre_c", "post_c"]
    j = j.select(*keys, *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in sums])
    ok = (F.col("pre_f") > 0) & (F.col("post_f") > 0) & (F.col("pre_c") > 0) & (F.col("post_c") > 0)
    delta = F.when(ok, F.log(F.col("post_f") / F.col("pre_f")) - F.log(F.col("post_c") / F.col("pre_c")))
    se = F.when(ok, F.sqrt(1 / F.col("pre_f") + 1 / F.col("post_f") + 1 / F.col("pre_c") + 1 / F.col("post_c")))
    return j.select("*", delta.alias("delta"), se.alias("se"))


def did_effect(grid: DataFrame, products: DataFrame, window: int = 120) -> DataFrame:
    """Log difference-in-differences of each relaunch with a Poisson interval."""
    units, controls = daily_units(grid, products)
    points = relaunches(products).select("new_sku", "flavor", "switch_date", F.col("switch_date").alias("at"))
    d = did_at(points, units, controls, window)
    return d.select(
        "new_sku", "flavor", "switch_date", "pre_f", "post_f", "pre_c", "post_c", "delta",
        (F.exp("delta") - 1).alias("effect"), "se",
        (F.exp(F.col("delta") - 1.96 * F.col("se")) - 1).alias("ci_low"),
        (F.exp(F.col("delta") + 1.96 * F.col("se")) - 1).alias("ci_high"))


def did_placebo(grid: DataFrame, products: DataFrame, effects: DataFrame, window: int = 120,
                step_days: int = 14) -> DataFrame:
    """The same estimator at dates where nothing happened: empirical p-value and spread."""
    units, controls = daily_units(grid, products)
    span = grid.agg(F.min("day").alias("_g"), F.max("day").alias("_e"))
    first = F.date_add("_g", window)
    last = F.date_sub("_e", window - 1)
    cand = effects.select("new_sku", "flavor", "switch_date").crossJoin(span).where(first <= last).select(
        "new_sku", "flavor", "switch_date",
        F.explode(F.sequence(first, last, F.expr(f"INTERVAL {step_days} DAYS"))).alias("at"))
    cand = cand.where(F.abs(F.datediff("at", "switch_date")) >= window).drop("switch_date")
    d = did_at(cand, units, controls, window).where(F.col("delta").isNotNull())
    real = effects.select("new_sku", F.col("delta").alias("_real"))
    per = d.join(real, "new_sku").groupBy("new_sku", "flavor").agg(
        F.count(F.lit(1)).alias("placebos"),
        F.avg((F.abs("delta") >= F.abs("_real")).cast("double")).alias("_p"),
        F.stddev_pop(F.exp("delta") - 1).alias("placebo_sd"), F.first("_real").alias("_real"))
    out = effects.select("new_sku", "flavor").join(per.drop("flavor"), "new_sku", "left")
    return out.select("new_sku", "flavor", F.coalesce(F.col("placebos"), F.lit(0)).cast("bigint").alias("placebos"),
                      F.when(F.col("_real").isNotNull() & (F.col("placebos") > 0), F.col("_p")).alias("placebo_p"),
                      "placebo_sd")


def did_bootstrap(grid: DataFrame, products: DataFrame, window: int = 120, block_days: int = 7,
                  n_boot: int = 2000, seed: int = 7) -> DataFrame:
    """Percentile interval of the relaunch effect from resampled weekly blocks on each side of the switch.

    Each side is cut into whole weeks (the week nearest the switch first); sides are
    resampled independently with flavour and controls kept together. Block choice is
    a hash of (seed, draw, side, slot), so results repeat on any cluster.
    """
    units, controls = daily_units(grid, products)
    blocks = window // block_days
    points = relaunches(products).select("new_sku", "flavor", "switch_date")
    sides = points.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks * block_days - 1))).alias("_k"))
    day = F.when(F.col("side") == 1, F.date_add("switch_date", F.col("_k"))).otherwise(
        F.date_sub("switch_date", F.col("_k") + 1))
    daily = sides.select("new_sku", "flavor", "side", (F.col("_k") / block_days).cast("int").alias("block"),
                         day.alias("day"))
    f = daily.join(units, ["flavor", "day"], "left").join(controls.withColumnRenamed("units", "_c"), "day", "left")
    block_sums = f.groupBy("new_sku", "side", "block").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("f"), F.coalesce(F.sum("_c"), F.lit(0)).alias("c"))
    draws = points.select("new_sku", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("draw"))
    slots = draws.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("slot"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("new_sku"), F.col("draw"), F.col("side"), F.col("slot")),
                  F.lit(blocks)).cast("int")
    chosen = slots.select("new_sku", "draw", "side", pick.alias("block")).join(block_sums, ["new_sku", "side", "block"])
    per_draw = chosen.groupBy("new_sku", "draw").agg(
        F.sum(F.when(F.col("side") == 0, F.col("f"))).alias("pre_f"), F.sum(F.when(F.col("side") == 1, F.col("f"))).alias("post_f"),
        F.sum(F.when(F.col("side") == 0, F.col("c"))).alias("pre_c"), F.sum(F.when(F.col("side") == 1, F.col("c"))).alias("post_c"))
    ok = (F.col("pre_f") > 0) & (F.col("post_f") > 0) & (F.col("pre_c") > 0) & (F.col("post_c") > 0)
    delta = F.log(F.col("post_f") / F.col("pre_f")) - F.log(F.col("post_c") / F.col("pre_c"))
    eff = per_draw.where(ok).select("new_sku", (F.exp(delta) - 1).alias("effect"))
    return points.join(eff.groupBy("new_sku").agg(
        F.count(F.lit(1)).alias("draws"),
        F.percentile("effect", 0.025).alias("boot_ci_low"), F.percentile("effect", 0.975).alias("boot_ci_high")),
        "new_sku", "left")


def overdispersion(grid: DataFrame) -> DataFrame:
    """Daily variance over mean of shop units per flavour on sellable days."""
    alive = grid.where("alive")
    agg = alive.groupBy("flavor").agg(F.count(F.lit(1)).alias("days"), F.avg("shop_units").alias("mean_units"),
                                      F.var_samp("shop_units").alias("var_units"))
    ok = (F.col("mean_units") != 0) & (F.col("days") >= 2)
    return agg.withColumn("dispersion", F.when(ok, F.col("var_units") / F.col("mean_units")))


def demand_mix(grid: DataFrame, recent_months: int = 12) -> DataFrame:
    """Each flavour's unit share overall and in the recent months, months with sales and shop share."""
    g = grid.withColumn("_units", F.col("shop_units") + F.col("sub_units")).withColumn(
        "_month", F.trunc("day", "month"))
    last = g.agg(F.max("_month").alias("_last"))
    g = g.crossJoin(last).withColumn("_recent", F.col("_month") > F.add_months("_last", -recent_months))
    per_month = g.groupBy("flavor", "_month").agg(F.sum("_units").alias("_mu"))
    months = per_month.groupBy("flavor").agg(F.count_if(F.col("_mu") > 0).alias("months_with_sales"))
    per = g.groupBy("flavor").agg(
        F.sum("_units").alias("total_units"), F.sum(F.when(F.col("_recent"), F.col("_units"))).alias("_recent_units"),
        F.sum("shop_units").alias("_shop"))
    totals = per.agg(F.sum("total_units").alias("_all"), F.sum("_recent_units").alias("_all_recent"))
    return per.join(months, "flavor").crossJoin(totals).select(
        "flavor", F.col("total_units").cast("bigint").alias("total_units"),
        F.try_divide(F.col("total_units"), F.col("_all")).alias("share_all"),
        F.try_divide(F.col("_recent_units"), F.col("_all_recent")).alias("share_recent"),
        F.col("months_with_sales").cast("bigint").alias("months_with_sales"),
        F.try_divide(F.col("_shop"), F.when(F.col("total_units") != 0, F.col("total_units"))).alias("shop_share"),
        F.startswith(F.col("flavor"), F.lit("seasonal_")).alias("is_seasonal"))


def stockout_alerts(grid: DataFrame, ref_days: int = 45, min_expected: float = 20.0,
                    min_reference: int = 20) -> DataFrame:
    """First day of each sales gap on which the gap can no longer be chance, from earlier days only.

    ``grid``: demand grid with closed seasons not alive (:func:`in_season`). The flavour's share of
    shop lines over the ``ref_days`` before the gap gives the lines expected since the gap began; the
    alert is due once they reach ``min_expected`` while subscription boxes still carry the flavour.
    """
    g = with_others(grid)
    gaps = zero_runs(grid, min_len=1).select("flavor", "run_start", "run_end")
    near = gaps.join(g, "flavor").where(F.col("day").between(F.date_sub("run_start", ref_days), F.col("run_end")))
    share = near.where(F.col("alive") & (F.col("day") < F.col("run_start"))).groupBy("flavor", "run_start").agg(
        F.count(F.lit(1)).alias("_days"),
        (F.sum("shop_lines") / F.greatest(F.sum("x_shop_lines"), F.lit(1))).alias("_share")
    ).where(F.col("_days") >= min_reference)
    so_far = Window.partitionBy("flavor", "run_start").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = near.where(F.col("day") >= F.col("run_start")).join(share, ["flavor", "run_start"]).select(
        "flavor", "run_start", "run_end", "day", (F.col("_share") * F.sum("x_shop_lines").over(so_far)).alias("_lines"),
        F.sum("sub_units").over(so_far).alias("_boxes"))
    first = F.min_by(F.struct("day", "_lines", "_boxes"), F.col("day")).alias("_a")
    last_day = grid.agg(F.max("day").alias("_last"))
    return days.where((F.col("_lines") >= min_expected) & (F.col("_boxes") > 0)).groupBy(
        "flavor", "run_start", "run_end").agg(first).crossJoin(last_day).select(
        "flavor", "run_start", F.col("_a.day").alias("alert_date"),
        F.datediff("_a.day", "run_start").cast("int").alias("days_to_alert"),
        F.col("_a._lines").alias("expected_lines"), F.col("_a._boxes").cast("bigint").alias("sub_units"),
        F.when(F.col("run_end") < F.col("_last"), F.col("run_end")).alias("run_end"))


def corrected_monthly_demand(grid: DataFrame, imputed: DataFrame) -> DataFrame:
    """Units per flavour and month with the sales lost in stockouts added back."""
    month = F.trunc("day", "month").alias("month")
    sold = grid.groupBy("flavor", month).agg(
        F.sum(F.col("shop_units") + F.col("sub_units")).cast("bigint").alias("observed_units"))
    lost = imputed.groupBy("flavor", month).agg(F.sum("imputed_units").alias("_units"), F.sum("lost_eur").alias("_eur"))
    lost_units = F.coalesce("_units", F.lit(0.0))
    return sold.join(lost, ["flavor", "month"], "left").select(
        "flavor", "month", "observed_units", lost_units.alias("lost_units"),
        (F.col("observed_units") + lost_units).alias("units"), F.coalesce("_eur", F.lit(0.0)).alias("lost_eur"),
        (lost_units > 0).alias("has_stockout"))


def purchase_plan(grid: DataFrame, monthly: DataFrame, months: int = 12) -> DataFrame:
    """Mean and peak monthly demand of each flavour on sale, over the last ``months`` months.

    ``monthly``: :func:`corrected_monthly_demand`. Months in which the flavour was never alive do not count.
    """
    last = grid.agg(F.max("day").alias("_last"))
    alive = grid.where("alive").crossJoin(last)
    on_sale = alive.where(F.col("day") == F.col("_last")).select("flavor")
    recent = alive.where(F.trunc("day", "month") > F.add_months(F.trunc("_last", "month"), -months)).select(
        "flavor", F.trunc("day", "month").alias("month")).distinct()
    peak = F.max_by(F.struct("month", "units"), F.struct("units", -F.unix_date("month"))).alias("_peak")
    return monthly.join(recent, ["flavor", "month"]).join(on_sale, "flavor").groupBy("flavor").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.avg("units").alias("mean_units"), peak,
        F.sum("lost_units").alias("lost_units")).select(
        "flavor", "months", "mean_units", F.col("_peak.month").alias("peak_month"),
        F.col("_peak.units").alias("peak_units"),
        (F.col("_peak.units") - F.col("mean_units")).alias("safety_stock_units"), "lost_units")


def sku_version_demand(lines: DataFrame, shop_orders: DataFrame, shipments: DataFrame, products: DataFrame,
                       versions: DataFrame) -> DataFrame:
    """Monthly shop and subscription demand of every SKU of the relaunched flavours.

    ``versions``: version number per SKU (``catalogue.sku_versions``).
    """
    skus = products.where(F.col("flavor").isNotNull()).select("product_sku", "flavor").join(
        versions.select("product_sku", "version_number"), "product_sku", "left")
    relaunched = skus.where(F.col("version_number") > 1).select("flavor").distinct()
    skus = F.broadcast(skus.join(relaunched, "flavor"))
    shop = lines.join(skus, "product_sku").join(shop_orders.select("order_id", "order_date"), "order_id").select(
        "product_sku", "flavor", "version_number", F.trunc("order_date", "month").alias("month"),
        F.col("quantity").alias("shop_units"), F.lit(0).alias("sub_units"), F.col("line_amount_eur").alias("eur"))
    boxes = shipments.withColumnRenamed("capsule_sku", "product_sku").join(skus, "product_sku").select(
        "product_sku", "flavor", "version_number", F.col("ship_month").alias("month"), F.lit(0).alias("shop_units"),
        F.col("quantity").alias("sub_units"), F.col("shipment_value_eur").alias("eur"))
    sold = shop.unionByName(boxes).groupBy("product_sku", "month", "flavor", "version_number").agg(
        F.sum("shop_units").alias("shop_units"), F.sum("sub_units").alias("sub_units"), F.sum("eur").alias("eur"))
    return sold.select("product_sku", "month", "flavor", "version_number", "shop_units", "sub_units",
                       (F.col("shop_units") + F.col("sub_units")).alias("units"), "eur")


def known_stockouts(log: DataFrame) -> DataFrame:
    """One row per stockout: warehouses that report the same flavour and start day are merged."""
    return log.groupBy("flavor", F.to_date("start_date").alias("known_start")).agg(
        F.to_date(F.max("end_date")).alias("known_end"), F.sum("lost_lines").alias("lost_lines"))


def score_detection(found: DataFrame, known: DataFrame) -> DataFrame:
    """Score detected stockouts against the known ones of the same flavour.

    ``found``: flavor, run_start, run_end, expected_lines; ``known``: :func:`known_stockouts`. One row
    per known stockout and per detection that meets none. ``status``: 'true_positive' when the days of
    a detection and of a known stockout overlap, else 'miss' or 'false_positive'. Several detections
    in one known stockout count together. ``days_error`` and ``size_error`` compare the detected
    length and lost order lines with the known ones (0 = exact, 0.1 = a tenth too much).
    """
    overlap = (found["flavor"] == known["flavor"]) & (found["run_start"] <= known["known_end"]) & (
        known["known_start"] <= found["run_end"])
    met = known.join(found, overlap, "left").drop(found["flavor"])
    scored = met.groupBy("flavor", "known_start", "known_end", "lost_lines").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
        F.sum("expected_lines").alias("expected_lines"))
    alone = found.join(known, overlap, "left_anti")
    days = F.datediff("run_end", "run_start") - F.datediff("known_end", "known_start")
    status = F.when(F.col("run_start").isNull(), "miss").when(F.col("known_start").isNull(), "false_positive").otherwise(
        "true_positive")
    return scored.unionByName(alone.select("flavor", "run_start", "run_end", "expected_lines"),
                              allowMissingColumns=True).select(
        "flavor", status.alias("status"), "known_start", "known_end", "run_start", "run_end", "lost_lines",
        "expected_lines", days.cast("int").alias("days_error"),
        (F.try_divide("expected_lines", "lost_lines") - 1).alias("size_error"))
