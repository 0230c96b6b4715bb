"""Lazily built layers over one folder of raw feeds: staging -> intermediate -> marts.

Staging layers are lazy DataFrames. The six layers that many later steps
reuse - identity, the subscription timeline, the monthly panel, the person dimension,
the touches with their persons and the per-touch attribution mart - are written once to the cluster's checkpoint folder when
first used (``materialize=True``, the default). Analyses then start from those
rows: plans stay small, nothing upstream is recomputed, and a lost executor
cannot send a long chain back to the raw scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import catalogue, identity, marts, staging
from brewstat.operators import subscriptions as subs_ops
from brewstat.session import dealt, materialize
from brewstat.sources.raw import RawSource


# Rows of the large feeds for each partition: a task then sorts and sums about 100 MB.
ROWS_PER_TASK = 200_000


def tasks_for(spark: SparkSession, *feeds: DataFrame) -> int:
    """Partitions for steps over whole feeds. They follow the rows, so that a task's memory doesn't grow with them."""
    return max(spark.sparkContext.defaultParallelism, -(-sum(feed.count() for feed in feeds) // ROWS_PER_TASK))


class Workspace:
    """All derived tables of one source folder, built on first use.

    :meth:`of` returns the session's workspace for a folder, so queries run in one
    session share the written layers the way analyses share built marts. Use
    :meth:`forget` after the source folder changes.
    """

    _open: dict[tuple[str, str], "Workspace"] = {}

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.raw = RawSource(spark, root)
        self._materialize = materialize
        self._memo: dict[str, object] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, root)
        ws = cls._open.get(key)
        if ws is None or ws.spark is not spark:
            ws = cls._open[key] = cls(spark, root)
        return ws

    @classmethod
    def forget(cls, root: str | None = None) -> None:
        for key in [k for k in cls._open if root is None or k[1] == root]:
            del cls._open[key]

    def memo(self, key: str, build):
        """Build a derived object once per workspace (attribution inputs, demand grid, ...)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _shared(self, df: DataFrame, name: str = "layer") -> DataFrame:
        return materialize(df, name) if self._materialize else df

    @cached_property
    def tasks(self) -> int:
        """Partitions that follow the rows of the large feeds."""
        return tasks_for(self.spark, self.raw.payments, self.raw.shipments, self.raw.shop_order_lines)

    # ---- staging -------------------------------------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw.customers)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.raw.subscriptions)

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_subscription_events(self.raw.subscription_events)

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_payments(dealt(self.raw.payments, self.tasks, "payment_id"))

    @cached_property
    def shop_orders(self) -> DataFrame:
        return staging.stage_shop_orders(self.raw.shop_orders)

    @cached_property
    def machine_orders(self) -> DataFrame:
        return staging.stage_machine_orders(self.raw.machine_orders)

    @cached_property
    def lines(self) -> DataFrame:
        # By order alone, so that totals and joins per order need no second shuffle.
        return staging.consolidate_order_lines(dealt(self.raw.shop_order_lines, self.tasks, "order_id"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw.products)

    @cached_property
    def shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw.shipments)

    @cached_property
    def machines(self) -> DataFrame:
        return staging.stage_machines(self.raw.machines)

    @cached_property
    def stores(self) -> DataFrame:
        return staging.stage_stores(self.raw.stores)

    @cached_property
    def touchpoints(self) -> DataFrame:
        return staging.stage_touchpoints(self.raw.marketing_touchpoints)

    # ---- intermediate --------------------------------------------------------------------------------------
    @cached_property
    def identity(self) -> DataFrame:
        return self._shared(identity.resolve_identity(self.customers))

    @cached_property
    def continuity(self) -> DataFrame:
        return catalogue.sku_continuity(self.products)

    @cached_property
    def sku_versions(self) -> DataFrame:
        return catalogue.sku_versions(self.continuity)

    @cached_property
    def horizon(self) -> DataFrame:
        raw = self.raw
        return subs_ops.history_horizon(
            (raw.subscriptions, "start_date"), (raw.subscriptions, "cancel_date"),
            (raw.subscription_events, "event_date"), (raw.shipments, "ship_date"), (raw.payments, "payment_date"),
        )

    @cached_property
    def subscriptions_with_person(self) -> DataFrame:
        return self.subscriptions.join(identity.person_lookup(self.identity), "customer_id", "left")

    @cached_property
    def timeline(self) -> DataFrame:
        carry = (*subs_ops.SUBSCRIPTION_ATTRIBUTES, "customer_key", "acquisition_channel")
        return self._shared(subs_ops.subscription_timeline(
            self.subscriptions_with_person, self.events, self.payments, self.horizon, carry, self.tasks))

    @cached_property
    def state(self) -> DataFrame:
        return subs_ops.monthly_state(self.timeline)

    @cached_property
    def charges(self) -> DataFrame:
        return subs_ops.charges_with_plan(self.timeline)

    @cached_property
    def price_list(self) -> DataFrame:
        return subs_ops.plan_price_list(self.charges)

    @cached_property
    def revenue(self) -> DataFrame:
        return subs_ops.amortize_revenue(self.charges, self.tasks)

    @cached_property
    def panel(self) -> DataFrame:
        # The timeline holds every charge once, so copies needn't be looked for again.
        charges = self.charges.withColumnRenamed("month_start", "payment_month")
        return self._shared(subs_ops.subscriptions_monthly(
            self.state, self.price_list, charges, self.revenue, self.shipments, self.tasks), "panel")

    @cached_property
    def conversions(self) -> DataFrame:
        return marts.trial_conversions(self.machine_orders, self.subscriptions, self.identity)

    @cached_property
    def first_subscription(self) -> DataFrame:
        return marts.first_subscription_by_person(self.subscriptions, self.identity)

    @cached_property
    def person_touches(self) -> DataFrame:
        return self._shared(marts.person_touches(self.touchpoints, self.identity, self.first_subscription), "touches")

    @cached_property
    def journeys(self) -> DataFrame:
        return marts.marketing_journeys(self.person_touches)

    @cached_property
    def shared_claims(self) -> DataFrame:
        return marts.shared_claim_weights(self.person_touches)

    @cached_property
    def attribution(self) -> DataFrame:
        return self._shared(marts.marketing_attribution(self.person_touches, self.shared_claims))

    # ---- marts ---------------------------------------------------------------------------------------------
    @cached_property
    def shop_facts(self) -> DataFrame:
        return marts.shop_order_facts(self.lines, self.shop_orders, self.identity, self.sku_versions,
                                      self.products, self.stores)

    @cached_property
    def shipment_facts(self) -> DataFrame:
        return marts.shipment_facts(self.shipments, self.subscriptions, self.identity, self.sku_versions,
                                    self.products)

    @cached_property
    def machine_facts(self) -> DataFrame:
        return marts.machine_order_facts(self.machine_orders, self.identity, self.machines, self.stores,
                                         self.conversions)

    @cached_property
    def subscription_dim(self) -> DataFrame:
        return marts.subscription_dim(self.subscriptions, self.identity, self.horizon)

    @cached_property
    def customer_dim(self) -> DataFrame:
        return self._shared(marts.customer_dim(self.identity, self.subscriptions, self.payments, self.machine_orders,
                                               self.shop_orders, self.lines, self.tasks), "customers")

    @cached_property
    def history_end(self) -> DataFrame:
        """One row, ``history_end``: the latest date in any subscription, shop or marketing feed."""
        raw = self.raw
        h = subs_ops.history_horizon(
            (raw.subscriptions, "start_date"), (raw.subscriptions, "cancel_date"),
            (raw.subscription_events, "event_date"), (raw.shipments, "ship_date"),
            (raw.payments, "payment_date"), (raw.shop_orders, "order_date"), (raw.machine_orders, "order_date"),
            (raw.marketing_touchpoints, "timestamp"),
        )
        return h.select(F.col("horizon_date").alias("history_end"))

