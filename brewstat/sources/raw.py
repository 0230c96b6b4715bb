"""The twelve raw feeds: declared schemas, data-test metadata and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _B, _I, _TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S), ("signup_date", _TS), ("acquisition_channel", _S), ("home_store_id", _S), ("email_raw", _S)
    ),
    "subscriptions": _schema(
        ("subscription_id", _S), ("customer_id", _S), ("plan", _S), ("tier", _S), ("start_date", _TS),
        ("status", _S), ("cancel_date", _TS), ("cancel_reason", _S), ("had_welcome_discount", _B), ("gifted", _B),
    ),
    "subscription_events": _schema(
        ("event_id", _S), ("subscription_id", _S), ("event_type", _S), ("event_date", _TS),
        ("previous_plan", _S), ("new_plan", _S),
    ),
    "payments": _schema(
        ("payment_id", _S), ("subscription_id", _S), ("payment_date", _TS), ("amount", _D), ("status", _S)
    ),
    "shipments": _schema(
        ("shipment_id", _S), ("subscription_id", _S), ("ship_date", _TS), ("capsule_sku", _S),
        ("quantity", _I), ("cost", _D), ("on_time", _B),
    ),
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_date", _TS), ("channel", _S), ("store_id", _S)
    ),
    "shop_order_lines": _schema(("order_id", _S), ("product_sku", _S), ("quantity", _I), ("unit_price", _D)),
    "machine_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("machine_model_id", _S), ("order_date", _TS), ("channel", _S),
        ("store_id", _S), ("price_paid", _D), ("bundled_capsules_trial", _B),
    ),
    "marketing_touchpoints": _schema(
        ("touchpoint_id", _S), ("customer_id", _S), ("channel", _S), ("campaign_id", _S), ("cost", _D),
        ("timestamp", _TS), ("resolved_to_conversion", _B), ("loaded_at", _TS),
    ),
    "products": _schema(
        ("product_sku", _S), ("product_type", _S), ("flavor", _S), ("launch_date", _TS),
        ("discontinue_date", _TS), ("replaced_by_sku", _S), ("unit_price", _D),
    ),
    "machines": _schema(
        ("machine_model_id", _S), ("name", _S), ("launch_date", _TS), ("discontinue_date", _TS), ("price", _D)
    ),
    "stores": _schema(("store_id", _S), ("city", _S), ("opening_date", _TS)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns each feed promises never to leave NULL.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "signup_date"),
    "subscriptions": ("subscription_id", "customer_id", "plan", "tier", "start_date", "status",
                      "had_welcome_discount", "gifted"),
    "subscription_events": ("event_id", "subscription_id", "event_type", "event_date"),
    "payments": ("payment_id", "subscription_id", "payment_date", "amount", "status"),
    "shipments": ("shipment_id", "subscription_id", "ship_date", "capsule_sku", "quantity", "cost", "on_time"),
    "shop_orders": ("order_id", "order_date"),
    "shop_order_lines": ("order_id", "product_sku", "quantity", "unit_price"),
    "machine_orders": ("order_id", "machine_model_id", "order_date", "price_paid", "bundled_capsules_trial"),
    "marketing_touchpoints": ("touchpoint_id", "campaign_id", "cost", "timestamp", "resolved_to_conversion",
                              "loaded_at"),
    "products": ("product_sku", "product_type", "launch_date", "unit_price"),
    "machines": ("machine_model_id", "name", "launch_date", "price"),
    "stores": ("store_id", "city", "opening_date"),
}

# Allowed values of the enumerated columns, exactly as the feeds spell them.
ACCEPTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("subscriptions", "plan"): ("monthly", "quarterly", "annual"),
    ("subscriptions", "tier"): ("classic", "intense", "decaf", "explorer"),
    ("subscriptions", "status"): ("active", "paused", "cancelled"),
    ("subscriptions", "cancel_reason"): ("price", "taste", "moved", "no_reason", "involuntary_payment_failure"),
    ("subscription_events", "event_type"): ("created", "paused", "resumed", "upgraded", "downgraded",
                                            "payment_failed", "payment_retried_ok", "cancelled"),
    ("payments", "status"): ("success", "failed", "retried_success"),
}


def table_path(root: str, name: str) -> str:
    """Path of a raw feed under a folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


STOCK_LOG_SCHEMA = _schema(("stockout_id", _S), ("warehouse_id", _S), ("flavor", _S), ("start_date", _TS),
                           ("end_date", _TS), ("lost_lines", T.LongType()))


def read_stock_log(spark: SparkSession, root: str) -> DataFrame:
    """The warehouses' log of known stockouts; it checks the analyses and feeds no mart."""
    return spark.read.schema(STOCK_LOG_SCHEMA).parquet(table_path(root, "stockouts"))


class RawSource:
    """Lazy accessor for the raw feeds under one folder: ``raw.customers`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        return read_raw(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
