"""Plan shape: column pruning at the scans and no cartesian products or whole-table windows over facts."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from brewstat.plans import attribution, marts
from tests.conftest import data_root


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [marts.shop_order_facts, marts.customer_dim, attribution.tracking_loss,
                                   marts.order_grain_check])
def test_no_cartesian_product(spark, query):
    plan = executed(query(spark, data_root("sf0.01")))
    assert "CartesianProduct" not in plan


def test_touch_scan_reads_only_needed_columns(spark):
    plan = executed(attribution.tracking_loss(spark, data_root("sf0.01")))
    schema = re.search(r"marketing_touchpoints\.parquet.*?ReadSchema: (struct<[^\n]*?>)\n", plan, re.S)
    assert schema is not None
    assert "campaign_id" not in schema.group(1) and "cost" not in schema.group(1)


def _identity(spark, root):
    from brewstat.operators import identity
    from brewstat.plans.workspace import Workspace

    return identity.resolve_identity(Workspace(spark, root, materialize=False).customers)


@pytest.mark.parametrize("query", [marts.marketing_journeys, _identity])
def test_per_person_windows_are_partitioned(spark, query):
    plan = executed(query(spark, data_root("sf0.01")))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows
    assert all(spec.strip() for spec in windows)


@pytest.mark.parametrize("query", [marts.marketing_journeys, _identity])
def test_rows_of_a_person_are_spread_over_days(spark, query):
    plan = executed(query(spark, data_root("sf0.01")))
    ranks = re.findall(r"row_number\(\) windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert ranks and all("_day" in spec for spec in ranks)


def test_transitions_need_no_window_per_person(spark):
    plan = executed(attribution.markov_transitions(spark, data_root("sf0.01")))
    assert "windowspecdefinition(customer_key" not in plan


def test_touches_are_shuffled_once_for_their_rank_and_credit(spark):
    from brewstat.operators import marts as ops
    from brewstat.plans.workspace import Workspace

    ws = Workspace.of(spark, data_root("sf0.01"))
    touches = ws.person_touches
    plan = executed(ops.marketing_attribution(touches, ops.shared_claim_weights(touches)))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("hashpartitioning(_key" in line and "_day" in line for line in moved) <= 3
    assert not any("hashpartitioning(customer_key#" in line and "_date" not in line for line in moved)


def test_rows_without_a_parent_id_are_spread(spark):
    from pyspark.sql import functions as F

    from brewstat.operators.quality import classify_rows
    from brewstat.sources.raw import RAW_SCHEMAS

    day = dt.datetime(2025, 1, 1)  # made-up orders, none with a customer
    tables = {"shop_orders": [(f"o{i}", None, day, "web", None) for i in range(200)], "customers": [], "stores": []}
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = classify_rows(spark.createDataFrame(tables["shop_orders"], RAW_SCHEMAS["shop_orders"]), "shop_orders",
                             lambda name: spark.createDataFrame(tables[name], RAW_SCHEMAS[name]))
        found = rows.groupBy(F.spark_partition_id()).agg(F.count("order_id"), F.count("failed_rule")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) > 1 and sum(r[1] for r in found) == 200 and sum(r[2] for r in found) == 0


def test_subscription_attributes_stay_out_of_the_timeline_window(spark):
    from brewstat.plans.workspace import Workspace

    plan = executed(Workspace(spark, data_root("sf0.01"), materialize=False).timeline)
    windows = [line for line in plan.splitlines() if "Window [" in line and "_plan_state" in line]
    assert windows and not any("max(tier" in line or "max(customer_key" in line for line in windows)


def test_partitions_follow_the_rows_of_the_feeds(spark, monkeypatch):
    from brewstat.plans import workspace

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1000)
    ws = workspace.Workspace(spark, data_root("sf0.01"), materialize=False)
    assert ws.tasks > spark.sparkContext.defaultParallelism
    for table, keys in ((ws.timeline, ["subscription_id"]), (ws.revenue, ["subscription_id"]),
                        (ws.customer_dim, ["customer_id"]), (ws.payments, ["payment_id"])):
        by = ", ".join(rf"{key}#\d+" for key in keys)
        assert re.search(rf"Exchange hashpartitioning\({by}, {ws.tasks}\), REPARTITION_BY_NUM", executed(table))


def test_panel_sources_are_shuffled_once_and_before_charges_are_spread(spark, monkeypatch):
    from brewstat.plans import workspace

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1000)
    built = workspace.Workspace(spark, data_root("sf0.01"))
    ws = workspace.Workspace(spark, data_root("sf0.01"), materialize=False)
    ws.timeline = built.timeline
    moved = [line for line in executed(ws.panel).splitlines() if f", {ws.tasks})" in line and "Exchange hashpartitioning(" in line]
    assert moved and all(re.search(r"hashpartitioning\((subscription_id|payment_id)#\d+, \d+\)", line) for line in moved)
    assert "Exchange hashpartitioning(subscription_id#" in executed(ws.revenue).split("Generate")[1]
    assert not any("month_start" in spec for spec in re.findall(r"Exchange hashpartitioning\((.*?)\)", executed(ws.panel)))


def test_order_lines_are_shuffled_once_for_their_facts(spark):
    from brewstat.plans.workspace import Workspace

    plan = executed(Workspace(spark, data_root("sf0.01")).shop_facts)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "order_id#" in line]
    assert 1 <= len(moved) <= 2  # the lines, and their orders unless those are broadcast


def test_rows_without_a_customer_are_not_shuffled_for_their_person(spark):
    from brewstat.operators.marts import with_person

    rows = spark.createDataFrame([("t1", "c1"), ("t2", None), ("t3", "c9")], "touchpoint_id string, customer_id string")
    identity = spark.createDataFrame([("c1", "p1")], "customer_id string, customer_key string")
    found = with_person(rows, identity)
    assert {(r.touchpoint_id, r.customer_key) for r in found.collect()} == {("t1", "p1"), ("t2", None), ("t3", None)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = executed(with_person(rows, identity))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"Exchange [^\n]*\n([^\n]*)", plan)
    assert len(shuffled) == 2 and all("isnotnull(customer_id#" in below for below in shuffled)


def test_charges_are_summed_per_subscription_before_persons_are_looked_up(spark):
    from brewstat.plans.workspace import Workspace

    plan = executed(Workspace(spark, data_root("sf0.01"), materialize=False).customer_dim)
    assert re.search(r"HashAggregate\(keys=\[subscription_id#\d+\], functions=\[sum\(", plan)


def test_timeline_sources_meet_without_a_second_shuffle(spark, monkeypatch):
    from brewstat.plans import workspace

    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 1000)
    plan = executed(workspace.Workspace(spark, data_root("sf0.01"), materialize=False).timeline)
    between = plan[plan.index("Window ["):plan.index("Union")]
    assert "Exchange" not in between
    months = plan[plan.index("Generate explode(sequence("):]
    assert re.match(r"[^\n]*\n(?:[^\n]*(?:Project|Filter)[^\n]*\n)*[^\n]*Exchange hashpartitioning\(subscription_id#", months)
