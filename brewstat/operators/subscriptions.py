"""Subscription life: month spine, as-of plan and pause state, price list, revenue and the panel.

The heart is :func:`subscription_timeline`: for every subscription it lays out
one row per month of life, one row per month that has lifecycle events and one
row per charge, and runs a single window over them, partitioned by
subscription. The window carries the latest plan and pause state forward (an
as-of join without a join), so monthly states and each charge's plan come from
one exchange instead of a (subscription, month) join of charges to states.
A subscription's rows are bounded by its months of life plus its own events and
charges, so no window partition grows with the size of the business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstat.functions.normalize import month_start, months_between_starts, plan_months
from brewstat.session import dealt

_EVENT, _MONTH, _CHARGE = 0, 1, 2

STATE_COLUMNS = (
    "subscription_id", "month_start", "month_end", "months_since_start", "plan_at_month", "is_paused",
    "is_active_eom", "is_active_net_of_pauses", "is_churn_month", "payment_failed_events", "pause_events",
    "downgrade_events", "upgrade_events", "is_dunning_month",
)

# Subscription attributes carried onto every monthly row.
SUBSCRIPTION_ATTRIBUTES = (
    "customer_id", "tier", "start_date", "cohort_month", "cancel_date", "is_involuntary_churn",
    "had_welcome_discount", "is_gifted",
)


def history_horizon(*dated: tuple[DataFrame, str]) -> DataFrame:
    """One row, ``horizon_month``: the month of the latest of the given date columns."""
    parts = [df.agg(F.max(F.to_date(col)).alias(f"_d{i}")) for i, (df, col) in enumerate(dated)]
    out = parts[0]
    for one in parts[1:]:
        out = out.crossJoin(one)
    latest = F.greatest(*[F.col(f"_d{i}") for i in range(len(parts))])
    return out.select(month_start(latest).alias("horizon_month"), latest.alias("horizon_date"))


def subscription_timeline(subscriptions: DataFrame, events: DataFrame, payments: DataFrame,
                          horizon: DataFrame, carry: tuple[str, ...] = SUBSCRIPTION_ATTRIBUTES,
                          tasks: int | None = None) -> DataFrame:
    """Monthly and charge rows of every subscription with the plan and pause state in force.

    ``subscriptions``: staged subscriptions (plus any extra columns named in ``carry``);
    ``events``: staged events; ``payments``: staged (distinct) charges; ``horizon``: one row.
    Rows have ``_kind`` 1 (month of life) or 2 (charge). ``tasks`` is the number of partitions that
    subscriptions are dealt over, the session's own by default.
    """
    subs = subscriptions.crossJoin(F.broadcast(horizon.select("horizon_month"))).withColumn(
        "end_month", F.coalesce(month_start(F.col("cancel_date")), F.col("horizon_month"))
    )
    subs = subs.where(F.col("end_month") >= F.col("cohort_month"))
    # Each source is dealt out by itself, subscriptions before their months are laid out: they then
    # meet in the window without another shuffle.
    subs = dealt(subs, tasks, "subscription_id")
    # Joined on after the window, so that the rows it sorts and keeps in memory stay narrow.
    attributes = subs.groupBy("subscription_id").agg(*[F.max(c).alias(c) for c in (*carry, "end_month")])
    month_rows = subs.select(
        "subscription_id",
        F.explode(F.sequence("cohort_month", "end_month", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        F.lit(_MONTH).alias("_kind"),
    )

    is_plan = F.col("event_type").isin("created", "upgraded", "downgraded")
    is_pause = F.col("event_type").isin("paused", "resumed")
    order = F.struct("event_date", "event_id")
    event_rows = dealt(events, tasks, "subscription_id").groupBy("subscription_id", F.col("event_month").alias("month_start")).agg(
        F.max_by(F.struct(F.col("new_plan").alias("plan")), F.when(is_plan, order)).alias("_plan_state"),
        F.max_by(F.col("event_type") == "paused", F.when(is_pause, order)).alias("_pause_state"),
        F.count_if(F.col("event_type") == "payment_failed").alias("_failed"),
        F.count_if(F.col("event_type") == "paused").alias("_pauses"),
        F.count_if(F.col("event_type") == "downgraded").alias("_downgrades"),
        F.count_if(F.col("event_type") == "upgraded").alias("_upgrades"),
    ).withColumn("_kind", F.lit(_EVENT))

    charge_rows = dealt(payments, tasks, "subscription_id").select(
        "subscription_id", F.col("payment_month").alias("month_start"), "payment_id", "payment_date",
        "amount_eur", "status", "is_collected", F.lit(_CHARGE).alias("_kind"),
    )

    rows = month_rows.unionByName(event_rows, allowMissingColumns=True).unionByName(charge_rows, allowMissingColumns=True)
    running = Window.partitionBy("subscription_id").orderBy("month_start", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy("subscription_id").orderBy("month_start", "_kind")
    same_month_events = (F.lag("_kind").over(ordered) == _EVENT) & (
        F.lag("month_start").over(ordered) == F.col("month_start"))

    def month_event_count(c: str) -> F.Column:
        return F.when(same_month_events, F.lag(c).over(ordered)).otherwise(F.lit(0)).cast("bigint")

    filled = rows.select(
        "subscription_id", "month_start", "_kind", "payment_id", "payment_date", "amount_eur", "status",
        "is_collected",
        F.last("_plan_state", ignorenulls=True).over(running)["plan"].alias("plan_at_month"),
        F.coalesce(F.last("_pause_state", ignorenulls=True).over(running), F.lit(False)).alias("is_paused"),
        month_event_count("_failed").alias("payment_failed_events"),
        month_event_count("_pauses").alias("pause_events"),
        month_event_count("_downgrades").alias("downgrade_events"),
        month_event_count("_upgrades").alias("upgrade_events"),
    ).where(F.col("_kind") != _EVENT).join(attributes, "subscription_id", "left")
    in_life = F.col("month_start").between(F.col("cohort_month"), F.col("end_month"))
    return filled.withColumn("_in_life", F.coalesce(in_life, F.lit(False))).withColumn(
        "months_since_start", months_between_starts(F.col("month_start"), F.col("cohort_month")))


def monthly_state(timeline: DataFrame) -> DataFrame:
    """Month rows of the timeline with the three active flags and churn/dunning flags.

    Keeps the carried subscription attributes next to :data:`STATE_COLUMNS`.
    """
    month_end = F.last_day("month_start")
    active = F.col("cancel_date").isNull() | (F.col("cancel_date") > month_end)
    return timeline.where(F.col("_kind") == _MONTH).select(
        "*",
        month_end.alias("month_end"),
        active.alias("is_active_eom"),
        (active & ~F.col("is_paused")).alias("is_active_net_of_pauses"),
        F.coalesce(month_start(F.col("cancel_date")) == F.col("month_start"), F.lit(False)).alias("is_churn_month"),
        (F.col("payment_failed_events") > 0).alias("is_dunning_month"),
    ).drop("_kind", "payment_id", "payment_date", "amount_eur", "status", "is_collected", "_in_life")


def charges_with_plan(timeline: DataFrame) -> DataFrame:
    """Charge rows with the plan in force in their month; plan is NULL outside the months of life."""
    return timeline.where(F.col("_kind") == _CHARGE).withColumn(
        "plan_at_month", F.when(F.col("_in_life"), F.col("plan_at_month"))
    ).drop("_kind")


def price_counts(charges: DataFrame) -> DataFrame:
    """How often each amount was collected per (tier, plan); month-0 charges of discounted subscriptions skipped."""
    usable = charges.where(
        F.col("is_collected") & F.col("_in_life")
        & ~((F.col("months_since_start") == 0) & F.coalesce(F.col("had_welcome_discount"), F.lit(False)))
    )
    return usable.groupBy("tier", F.col("plan_at_month").alias("plan"), "amount_eur").agg(
        F.count(F.lit(1)).alias("charges"))


def median_prices(counts: DataFrame) -> DataFrame:
    """Median collected charge per (tier, plan) from :func:`price_counts`."""
    return counts.groupBy("tier", "plan").agg(
        F.sum("charges").alias("payments_observed"), F.percentile("amount_eur", 0.5, F.col("charges")).alias("_median")
    ).select(
        "tier", "plan", plan_months(F.col("plan")).alias("plan_months"), "payments_observed",
        F.round("_median", 2).alias("cycle_price_eur"),
        F.round(F.col("_median") / plan_months(F.col("plan")), 2).alias("monthly_price_eur"),
    )


def plan_price_list(charges: DataFrame) -> DataFrame:
    """Price of each tier and plan: the median of its collected charges."""
    return median_prices(price_counts(charges))


def amortize_revenue(charges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Spread each collected charge evenly over the months its plan covers, from its month on.

    ``tasks`` is the number of partitions that subscriptions are dealt over, the session's own by default.
    """
    n = F.coalesce(plan_months(F.col("plan_at_month")), F.lit(1))
    # Charges are dealt out before they are spread, so that one row of each is shuffled and not one per month.
    charged = dealt(charges.where("is_collected").select(
        "subscription_id", "month_start", (F.col("amount_eur") / n).alias("_slice"), n.alias("_n")), tasks, "subscription_id")
    slices = charged.select("subscription_id", "month_start", "_slice", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k"))
    return slices.groupBy("subscription_id", F.add_months("month_start", F.col("_k")).alias("revenue_month")).agg(
        F.round(F.sum("_slice"), 2).alias("recognized_revenue_eur"))


PANEL_COLUMNS = (
    "subscription_id", "month_start", "customer_key", "acquisition_channel", "tier", "plan_at_month",
    "is_active_eom", "is_paused", "is_active_net_of_pauses", "is_voluntary_churn_month", "contracted_mrr_eur",
    "paused_mrr_eur", "collected_eur", "failed_amount_eur", "payments_collected", "payments_failed",
    "recognized_revenue_eur", "shipments", "capsules_shipped", "shipment_value_eur", "shipments_late",
)


def _with_prices(months: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each month's contracted and paused recurring revenue."""
    # The price list has a row per tier and plan: broadcast, so that the panel is not dealt out by so few keys.
    priced = months.join(
        F.broadcast(prices.select("tier", F.col("plan").alias("plan_at_month"), "monthly_price_eur")),
        ["tier", "plan_at_month"], "left",
    )
    price = F.coalesce(F.col("monthly_price_eur"), F.lit(0.0))
    return priced.withColumns({
        "contracted_mrr_eur": F.round(F.when(F.col("is_active_net_of_pauses"), price).otherwise(0.0), 2),
        "paused_mrr_eur": F.round(F.when(F.col("is_paused"), price).otherwise(0.0), 2),
    }).drop("monthly_price_eur")


def repriced(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Panel rows with their recurring revenue at other ``prices``."""
    return _with_prices(panel, prices).select(*panel.columns)


def subscriptions_monthly(state: DataFrame, prices: DataFrame, payments: DataFrame, revenue: DataFrame,
                          shipments: DataFrame, tasks: int | None = None) -> DataFrame:
    """The monthly panel: state + MRR + cash + recognised revenue + shipments per subscription-month.

    Cash, revenue and shipments are laid beside the state rows of their subscription and month and summed
    there, so that each is shuffled once, by subscription. ``state`` must carry ``customer_key`` and
    ``acquisition_channel``. Extra state columns are kept. ``tasks`` is the number of partitions that
    subscriptions are dealt over, the session's own by default.
    """
    zero = F.lit(0)
    keys = ["subscription_id", "month_start"]
    booked = (
        payments.select(
            "subscription_id", F.col("payment_month").alias("month_start"),
            F.when(F.col("is_collected"), F.col("amount_eur")).alias("_collected"),
            F.when(F.col("status") == "failed", F.col("amount_eur")).alias("_failed"),
            F.col("is_collected").cast("int").alias("_n_collected"),
            (F.col("status") == "failed").cast("int").alias("_n_failed"),
        )
        .unionByName(shipments.select(
            "subscription_id", F.col("ship_month").alias("month_start"), F.lit(1).alias("_shipments"),
            F.col("quantity").alias("_capsules"), F.col("shipment_value_eur").alias("_ship_value"),
            (~F.col("is_on_time")).cast("int").alias("_late")), allowMissingColumns=True)
    )
    earned = revenue.select("subscription_id", F.col("revenue_month").alias("month_start"),
                            F.col("recognized_revenue_eur").alias("_revenue"))
    months = _with_prices(dealt(state, tasks, "subscription_id"), prices).withColumn("_is_month", F.lit(True))
    rows = months.unionByName(
        dealt(booked, tasks, "subscription_id").dropna(subset=keys), allowMissingColumns=True).unionByName(
        earned.dropna(subset=keys), allowMissingColumns=True)
    same_month = Window.partitionBy(*keys)
    measures = [c for c in rows.columns if c not in months.columns]
    return rows.select(*months.columns, *[F.sum(c).over(same_month).alias(c) for c in measures]).where("_is_month").select(
        "*",
        (F.col("is_churn_month") & ~F.coalesce(F.col("is_involuntary_churn"), F.lit(False))).alias(
            "is_voluntary_churn_month"),
        F.round(F.coalesce(F.col("_collected"), zero), 2).alias("collected_eur"),
        F.round(F.coalesce(F.col("_failed"), zero), 2).alias("failed_amount_eur"),
        F.coalesce(F.col("_n_collected"), zero).cast("bigint").alias("payments_collected"),
        F.coalesce(F.col("_n_failed"), zero).cast("bigint").alias("payments_failed"),
        F.round(F.coalesce(F.col("_revenue"), zero), 2).alias("recognized_revenue_eur"),
        F.coalesce(F.col("_shipments"), zero).cast("bigint").alias("shipments"),
        F.coalesce(F.col("_capsules"), zero).cast("bigint").alias("capsules_shipped"),
        F.round(F.coalesce(F.col("_ship_value"), zero), 2).alias("shipment_value_eur"),
        F.coalesce(F.col("_late"), zero).cast("bigint").alias("shipments_late"),
    ).drop("_is_month", *measures)


def first_years(panel: DataFrame, subscriptions: DataFrame, age: int) -> DataFrame:
    """First-year revenue of every subscription that started at least ``age`` months before the panel's last month.

    One row per subscription: customer_key, channel, ``revenue_12_eur`` over the first 12
    months, and ``is_kept``, whether it was active at the end of the month a year after its
    first. Months after the end of a subscription add nothing.
    """
    last = F.broadcast(panel.agg(F.max("month_start").alias("last_month")))
    old = subscriptions.select("subscription_id", F.col("cohort_month").alias("first_month")).crossJoin(last).where(
        F.col("first_month") <= F.add_months("last_month", -age))
    month = F.months_between("month_start", "first_month")
    return old.join(panel, "subscription_id").groupBy("subscription_id").agg(
        F.first("customer_key").alias("customer_key"), F.first("acquisition_channel").alias("channel"),
        F.coalesce(F.sum(F.when(month < 12, F.col("recognized_revenue_eur"))), F.lit(0.0)).alias("revenue_12_eur"),
        F.coalesce(F.max(F.when(month == 12, F.col("is_active_eom"))), F.lit(False)).alias("is_kept"))


# DuckDB statement of the monthly state: range joins to the events instead of the
# timeline window, as an independent check of the Spark job.
SUBSCRIPTION_MONTHLY_STATE_SQL = """
WITH s AS (SELECT subscription_id, CAST(date_trunc('month', start_date) AS DATE) AS cm,
                  CAST(cancel_date AS DATE) AS cd FROM subscriptions),
h AS (SELECT CAST(date_trunc('month', greatest(
        (SELECT max(start_date) FROM subscriptions), (SELECT max(cancel_date) FROM subscriptions),
        (SELECT max(event_date) FROM subscription_events), (SELECT max(ship_date) FROM shipments),
        (SELECT max(payment_date) FROM payments))) AS DATE) AS hm),
m AS (SELECT s.subscription_id, s.cm, s.cd,
             CAST(unnest(generate_series(s.cm, coalesce(CAST(date_trunc('month', s.cd) AS DATE), h.hm),
                                         INTERVAL 1 MONTH)) AS DATE) AS month_start
      FROM s, h WHERE coalesce(CAST(date_trunc('month', s.cd) AS DATE), h.hm) >= s.cm),
e AS (SELECT subscription_id, CAST(event_date AS DATE) AS ed, event_id, event_type, new_plan FROM subscription_events),
plan AS (SELECT m.subscription_id, m.month_start, arg_max_null(e.new_plan, (e.ed, e.event_id)) AS plan_at_month
         FROM m JOIN e ON e.subscription_id = m.subscription_id AND e.ed <= last_day(m.month_start)
         WHERE e.event_type IN ('created', 'upgraded', 'downgraded') GROUP BY ALL),
pause AS (SELECT m.subscription_id, m.month_start, arg_max_null(e.event_type = 'paused', (e.ed, e.event_id)) AS paused
          FROM m JOIN e ON e.subscription_id = m.subscription_id AND e.ed <= last_day(m.month_start)
          WHERE e.event_type IN ('paused', 'resumed') GROUP BY ALL),
cnt AS (SELECT subscription_id, CAST(date_trunc('month', ed) AS DATE) AS month_start,
               count(*) FILTER (WHERE event_type = 'payment_failed') AS payment_failed_events,
               count(*) FILTER (WHERE event_type = 'paused') AS pause_events,
               count(*) FILTER (WHERE event_type = 'downgraded') AS downgrade_events,
               count(*) FILTER (WHERE event_type = 'upgraded') AS upgrade_events
        FROM e GROUP BY ALL)
SELECT m.subscription_id, m.month_start, last_day(m.month_start) AS month_end,
       CAST(year(m.month_start) * 12 + month(m.month_start) - year(m.cm) * 12 - month(m.cm) AS INTEGER)
         AS months_since_start,
       plan.plan_at_month, coalesce(pause.paused, false) AS is_paused,
       (m.cd IS NULL OR m.cd > last_day(m.month_start)) AS is_active_eom,
       (m.cd IS NULL OR m.cd > last_day(m.month_start)) AND NOT coalesce(pause.paused, false)
         AS is_active_net_of_pauses,
       coalesce(CAST(date_trunc('month', m.cd) AS DATE) = m.month_start, false) AS is_churn_month,
       coalesce(cnt.payment_failed_events, 0) AS payment_failed_events, coalesce(cnt.pause_events, 0) AS pause_events,
       coalesce(cnt.downgrade_events, 0) AS downgrade_events, coalesce(cnt.upgrade_events, 0) AS upgrade_events,
       coalesce(cnt.payment_failed_events, 0) > 0 AS is_dunning_month
FROM m LEFT JOIN plan USING (subscription_id, month_start) LEFT JOIN pause USING (subscription_id, month_start)
LEFT JOIN cnt USING (subscription_id, month_start)
"""


_CHARGES_IN_STATE_SQL = """
st AS (""" + SUBSCRIPTION_MONTHLY_STATE_SQL + """),
pay AS (SELECT DISTINCT payment_id, subscription_id, CAST(date_trunc('month', payment_date) AS DATE) AS pm, amount,
               status FROM payments WHERE status IN ('success', 'retried_success')),
charged AS (SELECT pay.*, st.plan_at_month, st.months_since_start, st.month_start IS NOT NULL AS in_life
            FROM pay LEFT JOIN st ON st.subscription_id = pay.subscription_id AND st.month_start = pay.pm)
"""

# DuckDB statement of the price list, used to test the Spark job.
PLAN_PRICE_LIST_SQL = """
WITH """ + _CHARGES_IN_STATE_SQL + """,
priced AS (SELECT s.tier, c.plan_at_month AS plan, c.amount
           FROM charged c JOIN subscriptions s USING (subscription_id)
           WHERE c.in_life AND NOT (c.months_since_start = 0 AND coalesce(s.had_welcome_discount, false)))
SELECT tier, plan,
       CAST(CASE plan WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'annual' THEN 12 END AS INTEGER) AS plan_months,
       count(*) AS payments_observed, round(median(amount), 2) AS cycle_price_eur,
       round(median(amount) / CASE plan WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'annual' THEN 12 END, 2)
         AS monthly_price_eur
FROM priced GROUP BY tier, plan
"""

# DuckDB statement of the amortised revenue, used to test the Spark job.
AMORTIZE_REVENUE_SQL = """
WITH """ + _CHARGES_IN_STATE_SQL + """,
n AS (SELECT subscription_id, pm, amount,
             coalesce(CASE WHEN in_life THEN CASE plan_at_month WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3
                                                                WHEN 'annual' THEN 12 END END, 1) AS months
      FROM charged),
parts AS (SELECT subscription_id, pm, amount / months AS part, unnest(range(0, months)) AS k FROM n)
SELECT subscription_id, CAST(pm + to_months(CAST(k AS INTEGER)) AS DATE) AS revenue_month,
       round(sum(part), 2) AS recognized_revenue_eur
FROM parts GROUP BY ALL
"""


def _panel_sql() -> str:
    from brewstat.operators.identity import RESOLVE_IDENTITY_SQL

    return """
WITH st AS (""" + SUBSCRIPTION_MONTHLY_STATE_SQL + """),
pl AS (""" + PLAN_PRICE_LIST_SQL + """),
am AS (""" + AMORTIZE_REVENUE_SQL + """),
idn AS (""" + RESOLVE_IDENTITY_SQL + """),
sub AS (SELECT subscription_id, customer_id, tier,
               coalesce(cancel_reason = 'involuntary_payment_failure', false) AS invol FROM subscriptions),
pay AS (SELECT DISTINCT payment_id, subscription_id, CAST(date_trunc('month', payment_date) AS DATE) AS month_start,
               amount, status FROM payments),
pa AS (SELECT subscription_id, month_start,
              sum(amount) FILTER (WHERE status IN ('success', 'retried_success')) AS coll,
              sum(amount) FILTER (WHERE status = 'failed') AS failed,
              count(*) FILTER (WHERE status IN ('success', 'retried_success')) AS nc,
              count(*) FILTER (WHERE status = 'failed') AS nf
       FROM pay GROUP BY ALL),
sh AS (SELECT subscription_id, CAST(date_trunc('month', ship_date) AS DATE) AS month_start, count(*) AS n,
              sum(quantity) AS q, sum(cost) AS v, count(*) FILTER (WHERE NOT on_time) AS late
       FROM shipments GROUP BY ALL)
SELECT st.subscription_id, st.month_start, idn.customer_key, idn.acquisition_channel, sub.tier, st.plan_at_month,
       st.is_active_eom, st.is_paused, st.is_active_net_of_pauses,
       st.is_churn_month AND NOT sub.invol AS is_voluntary_churn_month,
       round(CASE WHEN st.is_active_net_of_pauses THEN coalesce(pl.monthly_price_eur, 0) ELSE 0 END, 2)
         AS contracted_mrr_eur,
       round(CASE WHEN st.is_paused THEN coalesce(pl.monthly_price_eur, 0) ELSE 0 END, 2) AS paused_mrr_eur,
       round(coalesce(pa.coll, 0), 2) AS collected_eur, round(coalesce(pa.failed, 0), 2) AS failed_amount_eur,
       coalesce(pa.nc, 0) AS payments_collected, coalesce(pa.nf, 0) AS payments_failed,
       round(coalesce(am.recognized_revenue_eur, 0), 2) AS recognized_revenue_eur,
       coalesce(sh.n, 0) AS shipments, coalesce(sh.q, 0) AS capsules_shipped,
       round(coalesce(sh.v, 0), 2) AS shipment_value_eur, coalesce(sh.late, 0) AS shipments_late
FROM st JOIN sub USING (subscription_id)
LEFT JOIN idn ON idn.customer_id = sub.customer_id
LEFT JOIN pl ON pl.tier = sub.tier AND pl.plan = st.plan_at_month
LEFT JOIN pa USING (subscription_id, month_start)
LEFT JOIN am ON am.subscription_id = st.subscription_id AND am.revenue_month = st.month_start
LEFT JOIN sh USING (subscription_id, month_start)
"""


# DuckDB statement of the monthly panel, composed from the statements above, used to test the Spark job.
SUBSCRIPTIONS_MONTHLY_SQL = _panel_sql()
