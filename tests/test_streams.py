"""The streaming jobs on landing folders whose first files hold no rows."""

from __future__ import annotations

import datetime as dt

from brewstat.session import scratch_dir
from brewstat.sources.raw import RAW_SCHEMAS
from brewstat.streaming import feeds

NOON = dt.datetime(2025, 3, 1, 12)


def _land_in_parts(spark, table, parts, start):
    landing = scratch_dir(spark, "landing")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{landing}/{i}")
        start(landing).awaitTermination()


def test_touches_arrive_after_an_empty_file(spark):
    target, checkpoint = scratch_dir(spark, "touches"), scratch_dir(spark, "touches-checkpoint")
    touch = ("t1", "c1", "Paid-Social", "SOC-1", 1.5, NOON, False, NOON)  # made up for this test
    later = ("t2", None, None, "INFL-CODE-ana", 0.0, NOON, True, NOON)

    def start(landing):
        return feeds.stream_touchpoints(spark, landing, target, checkpoint, recursive=True)

    _land_in_parts(spark, "marketing_touchpoints", [[], [touch], [touch, later]], start)
    found = feeds.read_touchpoints(spark, target).orderBy("touchpoint_id").collect()
    assert [(r.touchpoint_id, r.channel, r.influencer_creator) for r in found] == [
        ("t1", "paid_social", None), ("t2", "direct_unknown", "ana")]


def test_charges_arrive_after_an_empty_file(spark):
    charges, daily = scratch_dir(spark, "charges"), scratch_dir(spark, "daily")
    checkpoint = scratch_dir(spark, "daily-checkpoint")
    paid = ("p1", "s1", NOON, 10.0, "success")  # made up for this test
    failed = ("p2", "s1", NOON, 4.0, "failed")
    _land_in_parts(spark, "payments", [[], [paid], [paid, failed]], lambda landing: feeds.stream_daily_cash(
        spark, landing, charges, daily, checkpoint, recursive=True))
    assert [tuple(r) for r in feeds.read_daily_cash(spark, daily).collect()] == [(NOON.date(), 2, 1, 10.0, 4.0)]
