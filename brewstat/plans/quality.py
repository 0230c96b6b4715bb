"""Data-quality and ingest queries over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.operators import quality as q
from brewstat.sources.raw import RAW_TABLES, RawSource
from brewstat.session import materialize, scratch_dir


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of the not-null, unique, accepted-value and relationship tests on the raw tables."""
    return q.raw_quality_report(RawSource(spark, root).table)


def lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking lifecycle invariants (activity after cancellation, sales outside catalogue life, ...)."""
    return q.lifecycle_violations(RawSource(spark, root).table)


def ingest(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read every raw table with its declared schema, quarantine bad rows and write staged copies.

    Kept rows go to ``target/<table>``, quarantined rows with their failed rule to
    ``target/_quarantine/<table>``; a rerun overwrites both. Returns the counts.
    """
    raw = RawSource(spark, root)
    summary = None
    for name in RAW_TABLES:
        df = raw.table(name)
        classified = q.classify_rows(df, name, raw.table)
        for c in df.columns:
            if dict(df.dtypes)[c] == "timestamp_ntz" and name != "marketing_touchpoints":
                classified = classified.withColumn(c, F.to_date(c))
        classified = materialize(classified, f"checked-{name}")  # read three times below
        classified.where(F.col("failed_rule").isNull()).drop("failed_rule").write.mode("overwrite").parquet(
            f"{target}/{name}")
        classified.where(F.col("failed_rule").isNotNull()).write.mode("overwrite").parquet(
            f"{target}/_quarantine/{name}")
        counts = df.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(
            classified.agg(F.count(F.lit(1)).alias("rows_distinct"),
                           F.count_if(F.col("failed_rule").isNotNull()).alias("rows_quarantined")))
        part = counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_distinct", "rows_quarantined",
                             (F.col("rows_distinct") - F.col("rows_quarantined")).alias("rows_kept"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


def ingest_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into a fresh folder under the cluster's checkpoint directory and report the counts."""
    return ingest(spark, root, scratch_dir(spark, "staged"))
