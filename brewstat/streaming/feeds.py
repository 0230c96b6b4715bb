"""Structured Streaming jobs for the two feeds that arrive continuously: marketing touches and charges.

Both read Parquet files from a landing folder in arrival order and write with
``foreachBatch``. Each micro-batch is de-duplicated on its business key and
anti-joined against the rows already staged in the same month partitions, so a
re-delivered row or a batch replayed after a failure never lands twice: the
sink is idempotent and the checkpoint makes the stream resume where it stopped.
No watermark drops anything, so touches that arrive weeks late are still kept.
State is the staged table itself, partitioned by month, instead of an
ever-growing de-duplication state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from brewstat.operators.staging import stage_payments, stage_touchpoints
from brewstat.sources.raw import RAW_SCHEMAS

TOUCH_COLUMNS = ("touchpoint_id", "customer_id", "channel", "campaign_id", "cost", "touchpoint_at", "touchpoint_date",
                 "touchpoint_month", "influencer_code", "influencer_creator", "is_resolved_to_conversion")


def _existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Rows stored under ``path``; its files may all be missing yet, as a batch without rows writes none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _new_rows(batch: DataFrame, target: str, key: str, month: str) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored in the target's partitions for the batch's months."""
    stored = _existing(batch.sparkSession, target, batch.select(key, month).schema)
    if stored is None:
        return batch
    months = batch.select(month).distinct()
    return batch.join(stored.join(F.broadcast(months), month, "left_semi"), [key, month], "left_anti")


def _source(spark: SparkSession, table: str, landing: str, max_files: int, recursive: bool) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing)


def _staged_touches(touches: DataFrame) -> DataFrame:
    return stage_touchpoints(touches).withColumnRenamed("cost_eur", "cost").select(*TOUCH_COLUMNS)


def stream_touchpoints(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True,
                       recursive: bool = False) -> StreamingQuery:
    """Keep ``target`` (partitioned by touchpoint_month) equal to the staged, de-duplicated touches."""
    source = _source(spark, "marketing_touchpoints", landing, max_files_per_trigger, recursive)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _new_rows(_staged_touches(batch), target, "touchpoint_id", "touchpoint_month").write.mode("append").partitionBy(
            "touchpoint_month").parquet(target)

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_daily_cash(spark: SparkSession, landing: str, charges: str, daily: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True,
                      recursive: bool = False) -> StreamingQuery:
    """Keep ``daily`` equal to collected and failed cash per payment date, each payment_id counted once.

    Distinct charges are appended to ``charges`` (partitioned by payment_month);
    the daily rows of every month a batch touches are recomputed from there and
    replace that month's partition (dynamic partition overwrite).
    """
    source = _source(spark, "payments", landing, max_files_per_trigger, recursive)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        staged = stage_payments(batch)
        fresh = _new_rows(staged, charges, "payment_id", "payment_month")
        fresh.write.mode("append").partitionBy("payment_month").parquet(charges)
        months = staged.select("payment_month").distinct()
        touched = spark.read.schema(staged.schema).parquet(charges).join(F.broadcast(months), "payment_month", "left_semi")
        daily_cash(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "payment_month").parquet(daily)

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_cash(charges: DataFrame) -> DataFrame:
    """Per payment date: distinct charges, collected ones, collected and failed euros."""
    return charges.groupBy("payment_month", "payment_date").agg(
        F.countDistinct("payment_id").alias("charges"),
        F.countDistinct(F.when(F.col("is_collected"), F.col("payment_id"))).alias("collected_charges"),
        F.round(F.coalesce(F.sum(F.when(F.col("is_collected"), F.col("amount_eur"))), F.lit(0.0)), 2).alias(
            "collected_eur"),
        F.round(F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("amount_eur"))), F.lit(0.0)), 2).alias(
            "failed_eur"))


def read_daily_cash(spark: SparkSession, daily: str) -> DataFrame:
    empty = daily_cash(stage_payments(spark.createDataFrame([], RAW_SCHEMAS["payments"])))
    return spark.read.schema(empty.schema).parquet(daily).select(
        "payment_date", "charges", "collected_charges", "collected_eur", "failed_eur")


def read_touchpoints(spark: SparkSession, target: str) -> DataFrame:
    empty = _staged_touches(spark.createDataFrame([], RAW_SCHEMAS["marketing_touchpoints"]))
    return spark.read.schema(empty.schema).parquet(target).select(*TOUCH_COLUMNS)
