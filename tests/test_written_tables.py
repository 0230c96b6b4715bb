"""Tables that jobs write: read back and compared with what they hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewstat.operators import marts as mart_ops
from brewstat.plans import demand, marts, reporting
from brewstat.session import materialize
from brewstat.sources.export import export_csv
from tests.conftest import data_root

D = dt.date


def test_partitioned_layer_keeps_rows_and_column_order(spark):
    rows = [(D(2024, 1 + k % 3, 1), k) for k in range(30)]
    frame = spark.createDataFrame(rows, "month date, n int")
    stored = materialize(frame, "months", ["month"])
    assert stored.columns == ["month", "n"] and sorted(map(tuple, stored.collect())) == sorted(rows)
    assert "month=2024-02-01" in "".join(stored.inputFiles())
    assert materialize(frame.limit(0), "months", ["month"]).count() == 0


def test_staged_catalogue_is_written(spark, tmp_path):
    products = marts.stage_catalogue(spark, data_root("sf0.01"), str(tmp_path))
    assert "was_replaced" in products.columns
    shipments = spark.read.parquet(str(tmp_path / "shipments"))
    assert shipments.where(F.trunc("ship_date", "month") != F.col("ship_month")).count() == 0 < shipments.count()
    assert {"machines", "stores"} <= {p.name for p in tmp_path.iterdir()}


def test_dashboard_tables_have_their_columns_and_lost_euros_add_up(spark, tmp_path):
    root = data_root("sf0.01")
    index = {r.dataset: r for r in reporting.dashboard_export(spark, root).collect()}
    assert set(index) == set(reporting.DASHBOARD_COLUMNS) and all(r["rows"] > 0 for r in index.values())
    lost = [spark.read.option("header", True).csv(index[name].path).agg(F.sum(F.col("lost_eur").cast("double"))).first()[0]
            for name in ("capsule_demand", "stockouts")]
    assert lost == pytest.approx([demand.impute_lost_sales(spark, root).agg(F.sum("lost_eur")).first()[0]] * 2)
    with pytest.raises(ValueError, match="undeclared"):
        export_csv(spark.range(3).withColumn("more", F.lit(1)), ["id"], str(tmp_path / "none"))


def test_only_the_first_subscription_can_convert_a_trial(spark):
    people = spark.createDataFrame([(c, c) for c in "ABC"], "customer_id string, customer_key string")
    orders = spark.createDataFrame(
        [("1", "A", D(2024, 1, 1), True), ("2", "B", D(2024, 1, 1), True), ("3", "C", D(2024, 1, 1), True)],
        "order_id string, customer_id string, order_date date, bundled_capsules_trial boolean")
    subs = spark.createDataFrame(
        [("S2", "A", D(2024, 2, 1)), ("S1", "A", D(2024, 2, 1)), ("S3", "B", D(2023, 12, 1)), ("S4", "B", D(2024, 1, 1)),
         ("S5", "B", D(2024, 2, 1))], "subscription_id string, customer_id string, start_date date")
    got = {r.order_id: (r.converted_subscription_id, r.days_to_subscription, r.was_already_subscriber, r.same_day_match)
           for r in mart_ops.trial_conversions(orders, subs, people).collect()}
    assert got == {"1": ("S1", 31, False, False), "2": (None, None, True, True), "3": (None, None, False, False)}
