"""Approximate aggregates that stay cheap on the full history.

Distinct counts use HyperLogLog++ sketches (partial aggregation, fixed memory per
group). Groups whose estimate is small are recounted exactly over only their
own rows, so small counts are exact while large ones keep the sketch's bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, alias: str, rsd: float = 0.01,
                    exact_below: int = 150) -> DataFrame:
    """Distinct non-NULL ``col`` per group: sketch estimate, replaced by an exact count when small."""
    keys = list(keys)
    rows = df.where(F.col(col).isNotNull()).select(*keys, col)
    est = rows.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = rows.join(small, keys, "left_semi").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000, names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Exact group sizes and Greenwald-Khanna quantiles (values that occur in the group)."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select(*keys, "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
