"""Fact and dimension marts: orders, shipments, machines, journeys, attribution, persons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstat.operators.ranking import rank_within
from brewstat.session import dealt


def trial_conversions(machine_orders: DataFrame, subscriptions: DataFrame, identity: DataFrame,
                      window_days: int = 120) -> DataFrame:
    """Trial machine orders linked to the same person's first subscription 1..window_days later.

    ``machine_orders``: staged machine orders; ``subscriptions``: staged subscriptions. Whoever
    subscribed by the order day is no conversion, so only a person's very first subscription can
    be one: each order meets that one row, never all subscriptions of the person.
    """
    person = identity.select("customer_id", "customer_key")
    trials = machine_orders.where(F.col("bundled_capsules_trial") & F.col("customer_id").isNotNull()).join(
        person, "customer_id", "left").select("order_id", "customer_key", "order_date")
    subs = subscriptions.join(person, "customer_id").select("customer_key", "subscription_id", "start_date")
    first = subs.groupBy("customer_key").agg(F.min(F.struct("start_date", "subscription_id")).alias("_first"))
    starts = subs.select("customer_key", F.col("start_date").alias("order_date"), F.lit(True).alias("_same_day")).distinct()
    lag = F.datediff("_first.start_date", "order_date")
    converts = lag.between(1, window_days)
    return trials.join(first, "customer_key", "left").join(starts, ["customer_key", "order_date"], "left").select(
        "order_id", "customer_key", "order_date", F.coalesce(lag <= 0, F.lit(False)).alias("was_already_subscriber"),
        F.when(converts, F.col("_first.subscription_id")).alias("converted_subscription_id"),
        F.when(converts, F.col("_first.start_date")).alias("conversion_date"),
        F.when(converts, lag).cast("int").alias("days_to_subscription"),
        F.coalesce(converts, F.lit(False)).alias("is_converted"),
        F.coalesce("_same_day", F.lit(False)).alias("same_day_match"),
    )


def first_subscription_by_person(subscriptions: DataFrame, identity: DataFrame) -> DataFrame:
    """Earliest subscription start of every person."""
    return subscriptions.join(identity.select("customer_id", "customer_key"), "customer_id").groupBy(
        "customer_key").agg(F.min("start_date").alias("first_subscription_date"))


def with_person(rows: DataFrame, identity: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add ``customer_key`` and the ``extra`` columns of ``identity``.

    Rows without a customer id are not joined, so they are neither shuffled nor pile up on NULL. ``rows`` are read twice.
    """
    person = identity.select("customer_id", "customer_key", *extra)
    known = rows.where(F.col("customer_id").isNotNull()).join(person, "customer_id", "left")
    return known.unionByName(rows.where(F.col("customer_id").isNull()), allowMissingColumns=True)


TOUCH_COLUMNS = (
    "touchpoint_id", "customer_id", "channel", "campaign_id", "cost_eur", "touchpoint_at", "touchpoint_date",
    "influencer_code", "influencer_creator",
)


def person_touches(touchpoints: DataFrame, identity: DataFrame, first_subscription: DataFrame) -> DataFrame:
    """:data:`TOUCH_COLUMNS` of staged touches with ``customer_key`` and the person's ``first_subscription_date``."""
    known = identity.select("customer_id", "customer_key").join(first_subscription, "customer_key", "left")
    return with_person(touchpoints.select(*TOUCH_COLUMNS), known, ["first_subscription_date"])


def marketing_journeys(touches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rank each person's touches by (time, id); anonymous touches pass through unranked.

    ``touches``: :func:`person_touches`; they are read more than once. Anonymous touches (no
    resolvable person, often ~40%) are never shuffled, and the per-person rank is skew-safe
    (:func:`rank_within`), so one very active person cannot own a task. Columns in ``carry`` are kept.
    """
    known = touches.where(F.col("customer_key").isNotNull())
    anonymous = touches.where(F.col("customer_key").isNull())
    ranked = rank_within(known, ["customer_key"], ["touchpoint_at", "touchpoint_id"], "touch_rank", size="journey_length")
    identified = ranked.select(
        "touchpoint_id", "customer_key", "channel", "touchpoint_at", "touchpoint_date", "cost_eur", "campaign_id",
        "influencer_code", "influencer_creator",
        F.col("touch_rank").cast("int").alias("touch_rank"), F.col("journey_length").cast("int").alias("journey_length"),
        (F.col("touch_rank") == 1).alias("is_first_touch"),
        (F.col("touch_rank") == F.col("journey_length")).alias("is_last_touch"),
        "first_subscription_date",
        F.datediff("first_subscription_date", "touchpoint_date").cast("int").alias("days_to_conversion"),
        F.coalesce(F.col("touchpoint_date") <= F.col("first_subscription_date"), F.lit(False)).alias(
            "is_pre_conversion"),
        *carry,
    )
    nulls = {
        "touch_rank": "int", "journey_length": "int", "is_first_touch": "boolean", "is_last_touch": "boolean",
        "first_subscription_date": "date", "days_to_conversion": "int", "is_pre_conversion": "boolean",
    }
    anon = anonymous.select(
        "touchpoint_id", F.lit(None).cast("string").alias("customer_key"), "channel", "touchpoint_at",
        "touchpoint_date", "cost_eur", "campaign_id", "influencer_code", "influencer_creator",
        *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()], *carry,
    )
    return identified.unionByName(anon)


JOURNEY_COLUMNS = (
    "touchpoint_id", "customer_key", "channel", "touchpoint_at", "touch_rank", "journey_length", "is_first_touch",
    "is_last_touch", "first_subscription_date", "days_to_conversion", "is_pre_conversion",
)


def shared_claim_weights(touches: DataFrame) -> DataFrame:
    """Influencer touches whose (person, day, code) is claimed by several creators, with 1/n weights."""
    coded = touches.where(F.col("customer_key").isNotNull() & F.col("influencer_code").isNotNull())
    keys = ["customer_key", "touchpoint_date", "influencer_code"]
    groups = coded.groupBy(*keys).agg(F.countDistinct("influencer_creator").alias("creators")).where(
        F.col("creators") > 1)
    return coded.join(groups, keys).select(
        "touchpoint_id", "customer_key", "touchpoint_date", "influencer_code",
        F.col("creators").cast("bigint").alias("creators"),
        (F.lit(1.0) / F.col("creators")).alias("claim_weight"),
        (F.col("cost_eur") / F.col("creators")).alias("weighted_cost_eur"),
    )


def marketing_attribution(touches: DataFrame, shared: DataFrame) -> DataFrame:
    """Journeys with each touch's linear credit, claim-weighted cost and attribution status.

    ``touches``: :func:`person_touches`; ``shared``: their :func:`shared_claim_weights`. Only touches
    that can share a claim, those of known persons with an influencer code, are joined to the weights.
    """
    can_share = F.col("customer_key").isNotNull() & F.col("influencer_code").isNotNull()
    claimed = touches.where(can_share).join(
        shared.select("touchpoint_id", F.col("claim_weight").alias("_w")), "touchpoint_id", "left")
    j = marketing_journeys(claimed.unionByName(touches.where(~can_share), allowMissingColumns=True), ["_w"])
    weight = F.coalesce(F.col("_w"), F.lit(1.0))
    status = (
        F.when(F.col("customer_key").isNull(), "unattributable")
        .when(F.col("_w").isNotNull(), "ambiguous_shared_code")
        .when(F.col("channel") == "direct_unknown", "unattributable")
        .otherwise("attributable")
    )
    return j.select(
        "*",
        weight.alias("claim_weight"),
        (F.col("cost_eur") * weight).alias("weighted_cost_eur"),
        F.round(F.lit(1.0) / F.col("journey_length"), 6).alias("linear_credit"),
        status.alias("attribution_status"),
    ).drop("_w")


ATTRIBUTION_COLUMNS = (
    "touchpoint_id", "customer_key", "channel", "cost_eur", "claim_weight", "weighted_cost_eur", "linear_credit",
    "attribution_status",
)


def shop_order_facts(lines: DataFrame, shop_orders: DataFrame, identity: DataFrame, versions: DataFrame,
                     products: DataFrame, stores: DataFrame) -> DataFrame:
    """Consolidated lines with person, canonical SKU, store city and order totals on each line.

    Persons are looked up per order, and order totals are summed where the lines meet their order, so
    lines are shuffled once, by order. An order has one line per product, which bounds the window.
    The catalogues are broadcast: their size does not follow the orders, and lines dealt out by SKU would pile up
    on the best sellers.
    """
    orders = with_person(shop_orders.select("order_id", "customer_id", "order_date", "sales_channel", "store_id"), identity)
    order = Window.partitionBy("order_id")
    return (
        lines.join(orders, "order_id")
        .withColumns({
            "order_total_eur": F.round(F.sum("line_amount_eur").over(order), 2),
            "order_units": F.sum("quantity").over(order).cast("bigint"),
            "order_line_count": F.count(F.lit(1)).over(order).cast("bigint"),
        })
        .join(F.broadcast(versions), "product_sku", "left")
        .join(F.broadcast(products.select("product_sku", "flavor", "product_type")), "product_sku", "left")
        .join(F.broadcast(stores.select("store_id", "city")), "store_id", "left")
        .select(
            "order_id", "product_sku", "order_date", "sales_channel", "customer_key", "store_id", "city",
            "canonical_sku", "version_number", "flavor", "product_type", "quantity", "line_amount_eur",
            "order_total_eur", "order_units", "order_line_count",
        )
    )


def shipment_facts(shipments: DataFrame, subscriptions: DataFrame, identity: DataFrame, versions: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Shipments with subscription, person, tier and canonical SKU."""
    subs = subscriptions.select("subscription_id", "customer_id", "tier").join(
        identity.select("customer_id", "customer_key"), "customer_id", "left")
    return (
        shipments.join(subs, "subscription_id")
        .join(F.broadcast(versions.withColumnRenamed("product_sku", "capsule_sku")), "capsule_sku", "left")
        .join(F.broadcast(products.select(F.col("product_sku").alias("capsule_sku"), "flavor")), "capsule_sku", "left")
        .select(
            "shipment_id", "subscription_id", "customer_key", "tier", "ship_date", "ship_month", "capsule_sku",
            "canonical_sku", "version_number", "flavor", "quantity", "shipment_value_eur", "is_on_time",
        )
    )


def machine_order_facts(machine_orders: DataFrame, identity: DataFrame, machines: DataFrame, stores: DataFrame,
                        conversions: DataFrame) -> DataFrame:
    """Machine orders with person, list price, discount rate, store city and trial flags."""
    list_price = F.col("price")
    discount = F.when(list_price > 0, F.round(F.lit(1.0) - F.col("price_paid") / list_price, 4)).otherwise(F.lit(0.0))
    return (
        machine_orders.join(identity.select("customer_id", "customer_key"), "customer_id", "left")
        .join(machines.select("machine_model_id", "price"), "machine_model_id", "left")
        .join(stores.select("store_id", "city"), "store_id", "left")
        .join(conversions.select("order_id", "is_converted", "was_already_subscriber", "days_to_subscription"),
              "order_id", "left")
        .select(
            "order_id", "customer_key", "machine_model_id", "order_date", "sales_channel", "store_id", "city",
            "price_paid", list_price.alias("list_price"), discount.alias("discount_rate"), "bundled_capsules_trial",
            "is_converted", "was_already_subscriber", "days_to_subscription",
        )
    )


def subscription_dim(subscriptions: DataFrame, identity: DataFrame, horizon: DataFrame) -> DataFrame:
    """Subscriptions with person, channel, observed lifetime in days and the censoring flag."""
    until = F.coalesce(F.col("cancel_date"), F.last_day("horizon_month"))
    return (
        subscriptions.join(identity.select("customer_id", "customer_key", "acquisition_channel"), "customer_id",
                           "left")
        .crossJoin(F.broadcast(horizon.select("horizon_month")))
        .select(
            "subscription_id", "customer_key", "acquisition_channel", "tier", "current_plan", "start_date",
            "cohort_month", "cancel_date", "cancel_reason", "is_gifted", "had_welcome_discount",
            until.alias("observed_until"),
            F.datediff(until, F.col("start_date")).cast("int").alias("observed_days"),
            F.col("cancel_date").isNull().alias("is_right_censored"),
        )
    )


def customer_dim(identity: DataFrame, subscriptions: DataFrame, payments: DataFrame, machine_orders: DataFrame,
                 shop_orders: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per person: key record's attributes plus roll-ups of everything the person did.

    Charges are summed per subscription, then activity from every source is reduced per sign-up
    record (customer_id), mapped to persons and summed again. ``tasks`` is the number of partitions that
    activity is dealt over, the session's own by default.
    """
    subs = subscriptions.select("subscription_id", "customer_id", "start_date", "cancel_date")
    charged = dealt(payments, tasks, "subscription_id").groupBy("subscription_id").agg(
        F.sum(F.when(F.col("is_collected"), F.col("amount_eur"))).alias("_sub_rev"), F.max("payment_date").alias("_last"))
    charges = charged.join(dealt(subs.select("subscription_id", "customer_id"), tasks, "subscription_id"), "subscription_id").drop(
        "subscription_id")
    order_amounts = lines.groupBy("order_id").agg(F.sum("line_amount_eur").alias("_shop_rev"))
    shop = shop_orders.where(F.col("customer_id").isNotNull()).join(order_amounts, "order_id", "left").select(
        "customer_id", F.lit(1).alias("_shop_n"), "_shop_rev", F.col("order_date").alias("_last"))
    machines = machine_orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(1).alias("_mach_n"), F.col("price_paid").alias("_mach_rev"),
        F.col("order_date").alias("_last"))
    sub_rows = subs.select("customer_id", F.lit(1).alias("_subs"), F.col("cancel_date").isNull().alias("_active"),
                           F.col("start_date").alias("_last"))
    sums = ["_subs", "_sub_rev", "_mach_n", "_mach_rev", "_shop_n", "_shop_rev"]
    activity = sub_rows.unionByName(charges, allowMissingColumns=True).unionByName(
        machines, allowMissingColumns=True).unionByName(shop, allowMissingColumns=True)
    per_record = dealt(activity, tasks, "customer_id").groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in sums], F.bool_or("_active").alias("_active"), F.max("_last").alias("_last"))
    per_person = per_record.join(identity.select("customer_id", "customer_key"), "customer_id").groupBy(
        "customer_key").agg(*[F.sum(c).alias(c) for c in sums], F.bool_or("_active").alias("_active"),
                            F.max("_last").alias("_last"))
    key_records = identity.where(F.col("customer_id") == F.col("customer_key")).select(
        "customer_key", F.col("first_signup_date").alias("signup_date"), "acquisition_channel", "home_store_id",
        F.col("identity_group_size").alias("records"))
    z = F.lit(0)
    sub_rev = F.round(F.coalesce(F.col("_sub_rev"), z), 2)
    mach_rev = F.round(F.coalesce(F.col("_mach_rev"), z), 2)
    shop_rev = F.round(F.coalesce(F.col("_shop_rev"), z), 2)
    return key_records.join(per_person, "customer_key", "left").select(
        "customer_key", "signup_date", "acquisition_channel", "home_store_id", "records",
        F.coalesce(F.col("_subs"), z).cast("bigint").alias("subscriptions"),
        F.coalesce(F.col("_active"), F.lit(False)).alias("has_active_subscription"),
        sub_rev.alias("subscription_revenue_eur"),
        F.coalesce(F.col("_mach_n"), z).cast("bigint").alias("machine_orders"),
        mach_rev.alias("machine_revenue_eur"),
        F.coalesce(F.col("_shop_n"), z).cast("bigint").alias("shop_orders"),
        shop_rev.alias("shop_revenue_eur"),
        F.round(sub_rev + mach_rev + shop_rev, 2).alias("lifetime_revenue_eur"),
        F.col("_last").alias("last_activity_date"),
    )


# DuckDB statement of the person dimension (identity by window, roll-ups by joins), used to test the Spark job.
CUSTOMER_DIM_SQL = """
WITH c AS (SELECT customer_id, CAST(signup_date AS DATE) AS signup_date, home_store_id,
                  CASE WHEN acquisition_channel IS NULL OR trim(acquisition_channel) = '' THEN 'direct_unknown'
                       ELSE translate(lower(trim(acquisition_channel)), '- ', '__') END AS acquisition_channel,
                  CASE WHEN email_raw IS NULL THEN '#' || customer_id ELSE
                    replace(split_part(split_part(lower(trim(email_raw)), '@', 1), '+', 1), '.', '') || '@' ||
                    CASE split_part(lower(trim(email_raw)), '@', 2)
                         WHEN 'googlemail.com' THEN 'gmail.com' WHEN 'me.com' THEN 'icloud.com'
                         WHEN 'outlook.com' THEN 'hotmail.com' WHEN 'yahoo.es' THEN 'yahoo.com'
                         WHEN 'mailbox-mobile.example' THEN 'mailbox.example'
                         WHEN 'postal-eu.example' THEN 'postal.example'
                         ELSE split_part(lower(trim(email_raw)), '@', 2) END END AS person
           FROM customers),
ident AS (SELECT customer_id, arg_min(customer_id, (signup_date, customer_id)) OVER (PARTITION BY person) AS customer_key,
                 count(*) OVER (PARTITION BY person) AS records, min(signup_date) OVER (PARTITION BY person) AS first_signup
          FROM c),
keyrec AS (SELECT i.customer_key, i.first_signup, i.records, c.acquisition_channel, c.home_store_id
           FROM ident i JOIN c USING (customer_id) WHERE i.customer_id = i.customer_key),
subs AS (SELECT i.customer_key, count(*) AS n, bool_or(s.cancel_date IS NULL) AS active,
                max(CAST(s.start_date AS DATE)) AS last
         FROM subscriptions s JOIN ident i USING (customer_id) GROUP BY 1),
pay AS (SELECT DISTINCT payment_id, subscription_id, CAST(payment_date AS DATE) AS pd, amount, status FROM payments),
subrev AS (SELECT i.customer_key, sum(CASE WHEN p.status IN ('success', 'retried_success') THEN p.amount END) AS rev,
                  max(p.pd) AS last
           FROM pay p JOIN subscriptions s USING (subscription_id) JOIN ident i ON i.customer_id = s.customer_id
           GROUP BY 1),
mach AS (SELECT i.customer_key, count(*) AS n, sum(m.price_paid) AS rev, max(CAST(m.order_date AS DATE)) AS last
         FROM machine_orders m JOIN ident i USING (customer_id) GROUP BY 1),
l AS (SELECT order_id, round(sum(quantity * unit_price), 2) AS amount FROM shop_order_lines GROUP BY order_id, product_sku),
a AS (SELECT order_id, sum(amount) AS amount FROM l GROUP BY order_id),
shop AS (SELECT i.customer_key, count(*) AS n, sum(a.amount) AS rev, max(CAST(o.order_date AS DATE)) AS last
         FROM shop_orders o JOIN ident i USING (customer_id) LEFT JOIN a USING (order_id) GROUP BY 1)
SELECT k.customer_key, k.first_signup AS signup_date, k.acquisition_channel, k.home_store_id,
       CAST(k.records AS BIGINT) AS records, coalesce(subs.n, 0) AS subscriptions,
       coalesce(subs.active, false) AS has_active_subscription,
       round(coalesce(subrev.rev, 0), 2) AS subscription_revenue_eur, coalesce(mach.n, 0) AS machine_orders,
       round(coalesce(mach.rev, 0), 2) AS machine_revenue_eur, coalesce(shop.n, 0) AS shop_orders,
       round(coalesce(shop.rev, 0), 2) AS shop_revenue_eur,
       round(round(coalesce(subrev.rev, 0), 2) + round(coalesce(mach.rev, 0), 2) + round(coalesce(shop.rev, 0), 2), 2)
         AS lifetime_revenue_eur,
       greatest(subs.last, subrev.last, mach.last, shop.last) AS last_activity_date
FROM keyrec k LEFT JOIN subs USING (customer_key) LEFT JOIN subrev USING (customer_key)
LEFT JOIN mach USING (customer_key) LEFT JOIN shop USING (customer_key)
"""


def _shop_order_facts_sql() -> str:
    from brewstat.operators.catalogue import SKU_CONTINUITY_SQL
    from brewstat.operators.identity import RESOLVE_IDENTITY_SQL

    return """
WITH l AS (SELECT order_id, product_sku, CAST(sum(quantity) AS BIGINT) AS quantity,
                  round(sum(quantity * unit_price), 2) AS amount
           FROM shop_order_lines GROUP BY order_id, product_sku),
o AS (SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, store_id,
             CASE WHEN replace(lower(trim(channel)), '-', '_') IN ('online', 'web', 'ecommerce') THEN 'online'
                  WHEN replace(lower(trim(channel)), '-', '_') IN ('store', 'boutique', 'retail') THEN 'store'
                  ELSE 'unknown' END AS sales_channel
      FROM shop_orders),
b AS (SELECT l.*, o.customer_id, o.order_date, o.sales_channel, o.store_id FROM l JOIN o USING (order_id)),
t AS (SELECT order_id, round(sum(amount), 2) AS order_total_eur, CAST(sum(quantity) AS BIGINT) AS order_units,
             count(*) AS order_line_count FROM b GROUP BY order_id),
idn AS (""" + RESOLVE_IDENTITY_SQL + """),
cont AS (""" + SKU_CONTINUITY_SQL + """),
ver AS (SELECT product_sku, min(canonical_sku) AS canonical_sku, arg_min(version_number, canonical_sku) AS version_number
        FROM cont GROUP BY product_sku)
SELECT b.order_id, b.product_sku, b.order_date, b.sales_channel, idn.customer_key, b.store_id, st.city,
       ver.canonical_sku, ver.version_number, p.flavor, p.product_type, b.quantity, b.amount AS line_amount_eur,
       t.order_total_eur, t.order_units, t.order_line_count
FROM b JOIN t USING (order_id)
LEFT JOIN idn ON idn.customer_id = b.customer_id
LEFT JOIN ver ON ver.product_sku = b.product_sku
LEFT JOIN products p ON p.product_sku = b.product_sku
LEFT JOIN stores st ON st.store_id = b.store_id
"""


# DuckDB statement of the shop order facts, used to test the Spark job.
SHOP_ORDER_FACTS_SQL = _shop_order_facts_sql()


def _subscription_dim_sql() -> str:
    from brewstat.operators.identity import RESOLVE_IDENTITY_SQL

    return """
WITH idn AS (""" + RESOLVE_IDENTITY_SQL + """),
h AS (SELECT last_day(CAST(date_trunc('month', greatest(
        (SELECT max(start_date) FROM subscriptions), (SELECT max(cancel_date) FROM subscriptions),
        (SELECT max(event_date) FROM subscription_events), (SELECT max(ship_date) FROM shipments),
        (SELECT max(payment_date) FROM payments))) AS DATE)) AS horizon_end)
SELECT s.subscription_id, idn.customer_key, idn.acquisition_channel, s.tier, s.plan AS current_plan,
       CAST(s.start_date AS DATE) AS start_date, CAST(date_trunc('month', s.start_date) AS DATE) AS cohort_month,
       CAST(s.cancel_date AS DATE) AS cancel_date, s.cancel_reason, s.gifted AS is_gifted, s.had_welcome_discount,
       coalesce(CAST(s.cancel_date AS DATE), h.horizon_end) AS observed_until,
       CAST(date_diff('day', CAST(s.start_date AS DATE), coalesce(CAST(s.cancel_date AS DATE), h.horizon_end))
            AS INTEGER) AS observed_days,
       s.cancel_date IS NULL AS is_right_censored
FROM subscriptions s CROSS JOIN h LEFT JOIN idn ON idn.customer_id = s.customer_id
"""


# DuckDB statement of the subscription dimension, used to test the Spark job.
SUBSCRIPTION_DIM_SQL = _subscription_dim_sql()


def _machine_order_facts_sql() -> str:
    from brewstat.operators.identity import RESOLVE_IDENTITY_SQL

    return """
WITH idn AS (""" + RESOLVE_IDENTITY_SQL + """),
tr AS (SELECT m.order_id, i.customer_key, CAST(m.order_date AS DATE) AS od
       FROM machine_orders m LEFT JOIN idn i USING (customer_id)
       WHERE m.bundled_capsules_trial AND m.customer_id IS NOT NULL),
ps AS (SELECT i.customer_key, s.subscription_id, CAST(s.start_date AS DATE) AS sd
       FROM subscriptions s JOIN idn i USING (customer_id)),
tc AS (SELECT tr.order_id, coalesce(bool_or(ps.sd <= tr.od), false) AS already,
              min(ps.sd) FILTER (WHERE date_diff('day', tr.od, ps.sd) BETWEEN 1 AND 120) AS conv_date, tr.od
       FROM tr LEFT JOIN ps ON ps.customer_key = tr.customer_key GROUP BY tr.order_id, tr.od)
SELECT m.order_id, i.customer_key, m.machine_model_id, CAST(m.order_date AS DATE) AS order_date,
       CASE WHEN replace(lower(trim(m.channel)), '-', '_') IN ('online', 'web', 'ecommerce') THEN 'online'
            WHEN replace(lower(trim(m.channel)), '-', '_') IN ('store', 'boutique', 'retail') THEN 'store'
            ELSE 'unknown' END AS sales_channel,
       m.store_id, st.city, m.price_paid, mc.price AS list_price,
       CASE WHEN mc.price > 0 THEN round(1 - m.price_paid / mc.price, 4) ELSE 0 END AS discount_rate,
       m.bundled_capsules_trial,
       CASE WHEN tc.order_id IS NOT NULL THEN NOT tc.already AND tc.conv_date IS NOT NULL END AS is_converted,
       tc.already AS was_already_subscriber,
       CASE WHEN NOT tc.already THEN CAST(date_diff('day', tc.od, tc.conv_date) AS INTEGER) END AS days_to_subscription
FROM machine_orders m LEFT JOIN idn i USING (customer_id) LEFT JOIN machines mc USING (machine_model_id)
LEFT JOIN stores st USING (store_id) LEFT JOIN tc USING (order_id)
"""


# DuckDB statement of the machine order facts (trial match by a grouped range join), used to test the Spark job.
MACHINE_ORDER_FACTS_SQL = _machine_order_facts_sql()


def _shipment_facts_sql() -> str:
    from brewstat.operators.catalogue import SKU_CONTINUITY_SQL
    from brewstat.operators.identity import RESOLVE_IDENTITY_SQL

    return """
WITH idn AS (""" + RESOLVE_IDENTITY_SQL + """),
cont AS (""" + SKU_CONTINUITY_SQL + """),
ver AS (SELECT product_sku, min(canonical_sku) AS canonical_sku, arg_min(version_number, canonical_sku) AS version_number
        FROM cont GROUP BY product_sku)
SELECT sh.shipment_id, sh.subscription_id, idn.customer_key, s.tier, CAST(sh.ship_date AS DATE) AS ship_date,
       CAST(date_trunc('month', sh.ship_date) AS DATE) AS ship_month, sh.capsule_sku, ver.canonical_sku,
       ver.version_number, p.flavor, sh.quantity, sh.cost AS shipment_value_eur, sh.on_time AS is_on_time
FROM shipments sh JOIN subscriptions s USING (subscription_id)
LEFT JOIN idn ON idn.customer_id = s.customer_id
LEFT JOIN ver ON ver.product_sku = sh.capsule_sku
LEFT JOIN products p ON p.product_sku = sh.capsule_sku
"""


# DuckDB statement of the shipment facts, used to test the Spark job.
SHIPMENT_FACTS_SQL = _shipment_facts_sql()
