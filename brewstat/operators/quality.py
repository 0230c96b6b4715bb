"""Data-quality checks: not-null, unique, accepted values, relationships and lifecycle invariants.

Each check is one aggregate (or one anti join) per table, so a table is scanned
once for all its not-null and accepted-value counts; results are small long tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstat.sources.raw import ACCEPTED_VALUES, NEVER_NULL

# Foreign keys the project's data tests check: (child table, column, parent table, parent key).
RELATIONSHIPS = (
    ("subscriptions", "customer_id", "customers", "customer_id"),
    ("subscription_events", "subscription_id", "subscriptions", "subscription_id"),
    ("payments", "subscription_id", "subscriptions", "subscription_id"),
    ("shipments", "subscription_id", "subscriptions", "subscription_id"),
    ("shipments", "capsule_sku", "products", "product_sku"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_order_lines", "order_id", "shop_orders", "order_id"),
    ("shop_order_lines", "product_sku", "products", "product_sku"),
    ("machine_orders", "customer_id", "customers", "customer_id"),
    ("marketing_touchpoints", "customer_id", "customers", "customer_id"),
)

REPORT_TABLES = ("customers", "subscriptions", "subscription_events", "payments", "shipments", "shop_orders",
                 "shop_order_lines", "machine_orders", "marketing_touchpoints", "products")


def _result(table: str, check: str, agg: DataFrame) -> DataFrame:
    return agg.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"), "column_name",
                      F.col("failing_rows").cast("bigint").alias("failing_rows"))


def check_not_null_and_values(df: DataFrame, table: str, not_null: Sequence[str],
                              accepted: dict[str, Sequence[str]]) -> DataFrame | None:
    """One scan: NULL counts of ``not_null`` columns and out-of-set counts of ``accepted`` columns."""
    exprs = [F.count_if(F.col(c).isNull()).alias(f"nn:{c}") for c in not_null]
    exprs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(f"av:{c}") for c, vals in accepted.items()]
    if not exprs:
        return None
    names = [e for e in [f"nn:{c}" for c in not_null] + [f"av:{c}" for c in accepted]]
    long = df.agg(*exprs).unpivot([], names, "_name", "failing_rows")
    kind = F.when(F.col("_name").startswith("nn:"), "not_null").otherwise("accepted_values")
    return long.select(F.lit(table).alias("table_name"), kind.alias("check"),
                       F.substring_index("_name", ":", -1).alias("column_name"),
                       F.col("failing_rows").cast("bigint").alias("failing_rows"))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose non-NULL key appears more than once (every copy counted)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    agg = counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failing_rows"))
    return _result(table, "unique", agg.withColumn("column_name", F.lit(column)))


def check_relationship(child: DataFrame, table: str, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child keys without a parent row."""
    keys = parent.select(F.col(key).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    agg = orphans.agg(F.count(F.lit(1)).alias("failing_rows")).withColumn("column_name", F.lit(column))
    return _result(table, "relationship", agg)


def raw_quality_report(table: Callable[[str], DataFrame]) -> DataFrame:
    """Failing-row counts of every data test over the raw tables; ``passed`` when zero."""
    parts: list[DataFrame] = []
    for name in REPORT_TABLES:
        df = table(name)
        first = df.columns[0]
        fks = [c for (t, c, _, _) in RELATIONSHIPS if t == name and c in NEVER_NULL[name]]
        not_null = list(dict.fromkeys([first, *fks]))
        accepted = {c: v for (t, c), v in ACCEPTED_VALUES.items() if t == name}
        nn = check_not_null_and_values(df, name, not_null, accepted)
        if nn is not None:
            parts.append(nn)
        if name != "shop_order_lines":
            parts.append(check_unique(df, name, first))
    for child, col, parent, key in RELATIONSHIPS:
        parts.append(check_relationship(table(child), child, col, table(parent), key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def lifecycle_violations(table: Callable[[str], DataFrame]) -> DataFrame:
    """Rows breaking the documented lifecycle invariants, one count per rule (repeated rows once)."""
    d = F.to_date
    subs = table("subscriptions").distinct().select("subscription_id", "customer_id", d("start_date").alias("_start"),
                                                    d("cancel_date").alias("_cancel"))
    cancel = subs.select("subscription_id", "_cancel").where(F.col("_cancel").isNotNull())
    products = table("products").select("product_sku", d("launch_date").alias("_launch"),
                                        d("discontinue_date").alias("_disc"))
    outside = (F.col("_day") < F.col("_launch")) | (F.col("_disc").isNotNull() & (F.col("_day") > F.col("_disc")))
    orders = table("shop_orders").distinct()
    lines = table("shop_order_lines").distinct()
    customers = table("customers").distinct().select("customer_id", d("signup_date").alias("_signup"))

    def after_cancel(name: str, date_col: str) -> DataFrame:
        rows = table(name).distinct().withColumn("_day", d(date_col)).join(cancel, "subscription_id")
        return rows.where(F.col("_day") > F.col("_cancel"))

    rules = {
        "event_after_cancel": after_cancel("subscription_events", "event_date"),
        "payment_after_cancel": after_cancel("payments", "payment_date"),
        "shipment_after_cancel": after_cancel("shipments", "ship_date"),
        "order_without_lines": orders.join(lines.select("order_id").distinct(), "order_id", "left_anti"),
        "line_outside_catalogue": lines.join(orders.select("order_id", d("order_date").alias("_day")), "order_id")
        .join(products, "product_sku").where(outside),
        "shipment_outside_catalogue": table("shipments").distinct().withColumn("_day", d("ship_date"))
        .join(products.withColumnRenamed("product_sku", "capsule_sku"), "capsule_sku").where(outside),
        "sale_before_store_open": orders.join(table("stores").select("store_id", d("opening_date").alias("_open")),
                                              "store_id").where(d("order_date") < F.col("_open")),
        "touch_after_signup": table("marketing_touchpoints").distinct().join(customers, "customer_id")
        .where(d("timestamp") > F.col("_signup")),
        "subscription_before_signup": subs.join(customers, "customer_id").where(F.col("_start") < F.col("_signup")),
    }
    out = None
    for rule, rows in rules.items():
        part = rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


# Child id columns whose values must name an existing parent row when staged.
INGEST_PARENTS = {
    "subscriptions": (("customer_id", "customers", "customer_id"),),
    "subscription_events": (("subscription_id", "subscriptions", "subscription_id"),),
    "payments": (("subscription_id", "subscriptions", "subscription_id"),),
    "shipments": (("subscription_id", "subscriptions", "subscription_id"), ("capsule_sku", "products", "product_sku")),
    "shop_orders": (("customer_id", "customers", "customer_id"), ("store_id", "stores", "store_id")),
    "shop_order_lines": (("order_id", "shop_orders", "order_id"), ("product_sku", "products", "product_sku")),
    "machine_orders": (("customer_id", "customers", "customer_id"),
                       ("machine_model_id", "machines", "machine_model_id"), ("store_id", "stores", "store_id")),
    "marketing_touchpoints": (("customer_id", "customers", "customer_id"),),
}


def classify_rows(df: DataFrame, name: str, table: Callable[[str], DataFrame]) -> DataFrame:
    """Distinct rows of a raw table with ``failed_rule`` (NULL when the row is kept).

    Rows without a parent id are looked up by a key of their own, which no parent has, so
    that they don't all meet in one task.
    """
    rows = df.distinct().withColumn("_own", F.concat(F.lit("#"), F.xxhash64(*df.columns).cast("string")))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NEVER_NULL[name]]
    for i, (col, parent, key) in enumerate(INGEST_PARENTS.get(name, ())):
        flag = f"_has_parent_{i}"
        keys = table(parent).select(F.col(key).alias("_key")).distinct().withColumn(flag, F.lit(True))
        rows = rows.withColumn("_id", F.coalesce(col, "_own")).join(keys, F.col("_id") == F.col("_key"), "left").drop("_id", "_key")
        reasons.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"relationship:{col}")))
    failed = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    return rows.withColumn("failed_rule", failed).select(*df.columns, "failed_rule")
