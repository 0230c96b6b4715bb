"""Capsule demand queries: grid, zero-sale runs, stockouts, lost sales and relaunch effects."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brewstat.operators import demand as d
from brewstat.plans.workspace import Workspace
from brewstat.session import materialize
from brewstat.sources.raw import read_stock_log


class Demand:
    """The demand grid and the stockout tests of one source folder (grid-sized, written once)."""

    def __init__(self, ws: Workspace):
        self.ws = ws
        self.grid = materialize(d.demand_grid(ws.lines, ws.shipments, ws.products, ws.shop_orders))

    @cached_property
    def season_grid(self) -> DataFrame:
        """The grid with closed seasons not alive: they are no stockouts."""
        return materialize(d.in_season(self.grid))

    @cached_property
    def tests(self) -> DataFrame:
        return materialize(d.run_tests(self.season_grid, d.zero_runs(self.season_grid)))

    @cached_property
    def lost(self) -> DataFrame:
        """Units and euros lost on each day of a detected stockout."""
        return d.impute_lost_sales(self.grid, self.tests)

    @cached_property
    def monthly(self) -> DataFrame:
        """Demand per flavour and month with lost sales added back."""
        return d.corrected_monthly_demand(self.grid, self.lost)


def demand(spark: SparkSession, root: str) -> Demand:
    """The session's demand grid and stockout tests for a source folder (built once, shared by the demand queries)."""
    ws = Workspace.of(spark, root)
    return ws.memo("demand", lambda: Demand(ws))


def demand_grid(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled day x flavour grid of shop and club demand with the catalogue-alive flag."""
    return demand(spark, root).grid


def rolling_mean_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean of daily shop lines per flavour."""
    from brewstat.operators.timeseries import rolling_mean

    grid = demand(spark, root).grid
    return rolling_mean(grid.select("flavor", "day", "shop_lines"), ["flavor"], "day", "shop_lines", 7).withColumnRenamed(
        "rolling_mean", "rolling_mean_lines")


def zero_sale_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of five or more sellable days without a shop sale per flavour, ranked by length."""
    return d.zero_runs(demand(spark, root).grid)


def detect_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Poisson test of each zero-sale run against demand expected from the other flavours."""
    return demand(spark, root).tests.drop("share_units")


def impute_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Shop units and euros lost on each day of a detected stockout."""
    return demand(spark, root).lost


def stockout_event_context(spark: SparkSession, root: str) -> DataFrame:
    """Observed, imputed and control units from 60 days before to 60 days after each stockout."""
    dm = demand(spark, root)
    return d.event_context(dm.grid, dm.tests, dm.lost)


def relaunch_price_change(spark: SparkSession, root: str) -> DataFrame:
    """List and realised shop price change from each SKU to its relaunch."""
    ws = Workspace.of(spark, root)
    return d.relaunch_price_change(ws.products, ws.lines, ws.shop_orders)


def relaunch_did_effect(spark: SparkSession, root: str) -> DataFrame:
    """Difference-in-differences effect of each relaunch on flavour demand with a 95% interval."""
    dm = demand(spark, root)
    return d.did_effect(dm.grid, dm.ws.products)


def relaunch_placebo(spark: SparkSession, root: str) -> DataFrame:
    """The relaunch estimator at dates without a relaunch: empirical p-value and spread."""
    dm = demand(spark, root)
    effects = materialize(d.did_effect(dm.grid, dm.ws.products))
    return d.did_placebo(dm.grid, dm.ws.products, effects)


def relaunch_did_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Block-bootstrap interval of each relaunch effect (2,000 draws of weekly blocks per side)."""
    dm = demand(spark, root)
    return d.did_bootstrap(dm.grid, dm.ws.products)


def demand_overdispersion(spark: SparkSession, root: str) -> DataFrame:
    """Variance over mean of daily shop units per flavour, to judge the Poisson assumption."""
    return d.overdispersion(demand(spark, root).grid)


def demand_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each flavour's share of capsule units overall and recently, months with sales and shop share."""
    return d.demand_mix(demand(spark, root).grid)


def stockout_detection_score(spark: SparkSession, root: str) -> DataFrame:
    """Detected stockouts against the stock log: hits, false alarms, misses and the error in length and size."""
    found = demand(spark, root).tests.where("is_stockout").select("flavor", "run_start", "run_end", "expected_lines")
    return d.score_detection(found, d.known_stockouts(read_stock_log(spark, root)))


def stockout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on flavours that stopped selling in the shop while boxes still carry them, from earlier days only."""
    return d.stockout_alerts(demand(spark, root).season_grid)


def corrected_monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Capsule demand per flavour and month with the sales lost in stockouts added back."""
    return demand(spark, root).monthly


def purchase_plan(spark: SparkSession, root: str) -> DataFrame:
    """How much of each flavour on sale to buy: mean and peak month of the last year, and the safety stock between."""
    dm = demand(spark, root)
    return d.purchase_plan(dm.grid, dm.monthly)


def sku_version_demand(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand of each SKU version of the relaunched flavours."""
    ws = Workspace.of(spark, root)
    return d.sku_version_demand(ws.lines, ws.shop_orders, ws.shipments, ws.products, ws.sku_versions)


# DuckDB statement of the relaunch price change, used to test the Spark job.
RELAUNCH_PRICE_CHANGE_SQL = """
WITH l AS (SELECT order_id, product_sku, sum(quantity) AS q, round(sum(quantity * unit_price), 2) AS amount
           FROM shop_order_lines GROUP BY order_id, product_sku),
r AS (SELECT product_sku, CASE WHEN sum(q) <> 0 THEN sum(amount) / sum(q) END AS price
      FROM l JOIN shop_orders USING (order_id) GROUP BY product_sku)
SELECT o.product_sku AS old_sku, n.product_sku AS new_sku, o.flavor, CAST(n.launch_date AS DATE) AS switch_date,
       o.unit_price AS old_list_price, n.unit_price AS new_list_price, n.unit_price / o.unit_price - 1 AS list_change,
       ro.price AS old_realised_price, rn.price AS new_realised_price, rn.price / ro.price - 1 AS realised_change
FROM products o JOIN products n ON n.product_sku = o.replaced_by_sku
LEFT JOIN r ro ON ro.product_sku = o.product_sku LEFT JOIN r rn ON rn.product_sku = n.product_sku
"""
