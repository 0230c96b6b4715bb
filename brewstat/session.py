"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "brewstat", shuffle_partitions: int = 8,
                  driver_memory: str = "16g") -> SparkSession:
    """Local session with adaptive execution on, UTC dates and no web UI.

    On a cluster, submit with the cluster's own settings instead; the library
    itself never changes session settings.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over ``tasks`` partitions; left as they are without a number."""
    return rows.repartition(tasks, *keys) if tasks else rows


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    The folder lives in the shared storage the cluster names in
    ``spark.checkpoint.dir``; nothing is ever written to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    root = root.rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set (tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df: DataFrame, name: str = "layer", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's checkpoint folder and return it read back.

    Used for layers that many later steps reuse (identity, the timeline, the
    panel, the attribution window, small result tables): later plans start from
    the written rows instead of re-analysing and re-running the whole chain, the
    layer is computed exactly once, and a lost executor cannot send a long chain
    back to the raw scans. With ``partition_by`` the rows are first gathered by those columns
    into files of even size. The folder comes from ``spark.checkpoint.dir`` and is deleted
    when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns) if partition_by else spark.read.parquet(path)
