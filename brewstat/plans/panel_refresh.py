"""Keeping the stored monthly panel current by recomputing only the subscriptions that changed.

Beside the panel, a refresh stores what it has seen: the source files, the resolved persons, the
history's last month and how often each price was charged. The next refresh compares the files. New files of
a subscription feed name the subscriptions that changed; only their months are worked out again, and their charges
replace the old ones in the price counts. Stored months of all other subscriptions are kept, at today's prices.

Everything is recomputed when that isn't enough: on the first run, when a file was changed or removed, when sign-ups
came in (they can merge persons), and when the refresh reaches further back than the last one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import identity as identity_ops
from brewstat.operators import staging
from brewstat.operators import subscriptions as subs_ops
from brewstat.plans.workspace import Workspace, tasks_for
from brewstat.session import dealt, materialize, scratch_dir
from brewstat.sources.marts import merge_months, read_months, write_mart
from brewstat.sources.raw import RawSource
from brewstat.sources.releases import publish, published_release, read_published, write_release

INCREMENTAL_COLUMNS = ("subscription_id", "month_start", "customer_key", "is_active_eom", "is_paused",
                       "contracted_mrr_eur", "collected_eur", "recognized_revenue_eur")
FEEDS = ("subscriptions", "subscription_events", "payments", "shipments")


def source_files(raw: RawSource) -> DataFrame:
    """(feed, file, size, modified) of every file that holds rows of the panel's sources."""
    return reduce(DataFrame.unionByName, [raw.table(feed).select(
        F.lit(feed).alias("feed"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified")).distinct() for feed in (*FEEDS, "customers")])


def rows_in(raw: RawSource, feed: str, files: DataFrame) -> DataFrame:
    """The feed's rows that stand in ``files``."""
    rows = raw.table(feed)
    names = files.where(F.col("feed") == feed).select(F.col("file").alias("_file"))
    return rows.select("*", F.col("_metadata.file_path").alias("_file")).join(names, "_file", "left_semi").select(*rows.columns)


def _timeline(feeds: dict[str, DataFrame], people: DataFrame, horizon: DataFrame, tasks: int | None = None) -> DataFrame:
    carry = (*subs_ops.SUBSCRIPTION_ATTRIBUTES, "customer_key", "acquisition_channel")
    subscriptions = staging.stage_subscriptions(feeds["subscriptions"]).join(people, "customer_id", "left")
    return materialize(subs_ops.subscription_timeline(
        subscriptions, staging.stage_subscription_events(feeds["subscription_events"]),
        staging.stage_payments(dealt(feeds["payments"], tasks, "payment_id")), horizon, carry, tasks), "timeline")


def changed_subscriptions(raw: RawSource, seen: DataFrame, files: DataFrame, grew: bool) -> DataFrame:
    """Ids of subscriptions with rows in files not ``seen`` yet; if the history ``grew``, open ones too."""
    new = files.join(seen, ["feed", "file"], "left_anti")
    ids = [rows_in(raw, feed, new).select("subscription_id") for feed in FEEDS]
    if grew:
        ids.append(raw.subscriptions.where("cancel_date IS NULL").select("subscription_id"))
    return materialize(reduce(DataFrame.unionByName, ids).where("subscription_id IS NOT NULL").distinct(), "changed")


def record_of(spark: SparkSession, path: str) -> dict[str, DataFrame] | None:
    """What the last refresh recorded: ``files``, price ``counts``, and ``history`` with its last month and first fresh month."""
    release = published_release(spark, f"{path}/record")
    return release and {name: spark.read.parquet(f"{path}/record/releases/{release}/{name}")
                        for name in ("files", "counts", "history")}


def must_rebuild(seen: dict[str, DataFrame] | None, files: DataFrame, from_month: str) -> bool:
    """Whether the changed subscriptions can't be told from the new files."""
    if seen is None or seen["history"].where(F.col("from_month") > F.to_date(F.lit(from_month))).count():
        return True
    gone = seen["files"].join(files, files.columns, "left_anti")
    signups = files.where("feed = 'customers'").join(seen["files"], files.columns, "left_anti")
    return bool(gone.unionByName(signups).count())


def refresh_panel(spark: SparkSession, root: str, path: str, from_month: str) -> DataFrame:
    """Bring the months from ``from_month`` (yyyy-mm-dd) on of the panel stored below ``path`` up to date; returns the panel.

    These months then equal those of a full rebuild; earlier ones stay as they are. A second run changes
    nothing. A job that dies on the way leaves the record of seen files as it was, so the next run does its work again.
    """
    ws = Workspace(spark, root)
    raw, panel = ws.raw, f"{path}/panel"
    files, horizon = materialize(source_files(raw), "files"), materialize(ws.horizon, "horizon")
    seen = record_of(spark, path)
    rebuild = must_rebuild(seen, files, from_month)
    feeds = {feed: raw.table(feed) for feed in FEEDS}
    if rebuild:
        publish(spark, f"{path}/people", write_release(
            identity_ops.person_lookup(identity_ops.resolve_identity(ws.customers)), f"{path}/people"))
    else:
        grew = seen["history"].join(horizon, "horizon_month", "left_anti").count() > 0
        changed = changed_subscriptions(raw, seen["files"], files, grew)
        feeds = {feed: rows.join(changed, "subscription_id", "left_semi") for feed, rows in feeds.items()}
    people = read_published(spark, f"{path}/people")
    tasks = tasks_for(spark, raw.payments, raw.shipments) if rebuild else None
    timeline = _timeline(feeds, people, horizon, tasks)
    charges = subs_ops.charges_with_plan(timeline)
    counts = subs_ops.price_counts(charges)
    if not rebuild:
        earlier = {feed: rows_in(raw, feed, seen["files"]).join(changed, "subscription_id", "left_semi") for feed in FEEDS}
        replaced = subs_ops.price_counts(subs_ops.charges_with_plan(_timeline(earlier, people, seen["history"])))
        counts = seen["counts"].unionByName(counts).unionByName(replaced.withColumn("charges", -F.col("charges"))).groupBy(
            "tier", "plan", "amount_eur").agg(F.sum("charges").alias("charges")).where("charges > 0")
    counts = materialize(counts, "counts")
    prices = subs_ops.median_prices(counts)
    rows = subs_ops.subscriptions_monthly(
        subs_ops.monthly_state(timeline), prices, charges.withColumnRenamed("month_start", "payment_month"),
        subs_ops.amortize_revenue(charges, tasks), staging.stage_shipments(feeds["shipments"]), tasks).select(
        *subs_ops.PANEL_COLUMNS)
    if not rebuild:
        kept = read_months(spark, panel).where(F.col("month_start") >= F.to_date(F.lit(from_month)))
        rows = rows.unionByName(subs_ops.repriced(kept.join(changed, "subscription_id", "left_anti"), prices))
    merged = merge_months(rows, panel, "month_start", from_month)
    release = uuid.uuid4().hex[:12]
    history = horizon.select("horizon_month", F.to_date(F.lit(from_month)).alias("from_month"))
    for name, table in (("files", files), ("counts", counts), ("history", history)):
        write_mart(table, f"{path}/record/releases/{release}/{name}")
    publish(spark, f"{path}/record", release)
    return merged.select(*INCREMENTAL_COLUMNS)


def incremental_panel_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored panel by merging into an empty mart, then refresh its last three months in place."""
    path = scratch_dir(spark, "panel")
    first, last = Workspace.of(spark, root).horizon.select(
        F.lit("1900-01-01").alias("first"), F.add_months("horizon_month", -2).cast("string").alias("last")).first()
    refresh_panel(spark, root, path, first)
    return refresh_panel(spark, root, path, last)
