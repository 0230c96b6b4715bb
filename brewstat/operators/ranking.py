"""Ranking inside groups without letting one hot group own a task.

A plain ``row_number()`` over a key sends every row of the key to one task; a
placeholder email or a bot account holding a third of all rows would then run on one
core. Here rows are numbered inside (key, day) and shifted by the key's rows on earlier
days, so a hot key is spread over the days of history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, size: str = "",
                lowest: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row among rows with equal ``keys``, by ``order``.

    ``order`` starts with a date or timestamp and must make the order total within a key
    (end it with a unique id). Null keys form a group of their own, null times come first.
    ``size`` names a column for the number of rows with the same keys, and ``lowest`` has
    further columns with the smallest value of an expression among them. Both come from the
    counts per day, so the rows are not shuffled again for them.
    """
    lowest = lowest or {}
    # Packed, null keys and days compare equal, so window and join share one shuffle.
    placed = df.withColumn("_key", F.struct(*keys)).withColumn("_day", F.struct(F.to_date(order[0]).alias("day")))
    counts = placed.groupBy("_key", "_day").agg(
        F.count(F.lit(1)).alias("_n"), *[F.min(value).alias(name) for name, value in lowest.items()])
    whole = Window.partitionBy("_key")
    earlier = whole.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_key", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *[F.sum("_n").over(whole).alias(size)] * bool(size), *[F.min(name).over(whole).alias(name) for name in lowest])
    local = F.row_number().over(Window.partitionBy("_key", "_day").orderBy(*order))
    return placed.withColumn("_inside", local).join(offsets, ["_key", "_day"]).withColumn(
        out, (F.col("_before") + F.col("_inside")).cast("int")).drop("_key", "_day", "_before", "_inside")


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str,
              right_cols: Sequence[str], tie: str | None = None) -> DataFrame:
    """Left join each left row to the latest right row with ``right_ts`` at or before ``left_ts``.

    ``tie`` breaks ties between right rows of equal time. Both sides are lined up per key and day, where a
    window carries the latest right row forward; a left row without one that day takes the last
    right row of the key's earlier days. No range join is formed, and a hot key is spread over
    the days of history. Null keys match each other; null times come before all others.
    """
    on, right_cols = list(on), list(right_cols)
    left_cols = [c for c in left.columns if c not in on]
    tie_col = F.col(tie) if tie else F.lit(None).cast("string")
    r = right.select(F.struct(*on).alias("_key"), F.col(right_ts).alias("_t"), F.lit(0).alias("_side"), tie_col.alias("_tie"),
                     F.struct(*right_cols).alias("_found"))
    l = left.select(F.struct(*on).alias("_key"), F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                    F.struct(*left_cols).alias("_left"))
    rows = r.unionByName(l, allowMissingColumns=True).withColumn("_day", F.struct(F.to_date("_t").alias("day")))
    days = rows.groupBy("_key", "_day").agg(
        F.max_by("_found", F.when(F.col("_side") == 0, F.struct("_t", "_tie"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_t", "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    matched = rows.withColumn("_match", F.last("_found", ignorenulls=True).over(so_far)).where(F.col("_side") == 1).join(
        carried, ["_key", "_day"]).withColumn("_match", F.coalesce("_match", "_carried"))
    return matched.select(*[F.col("_key")[c].alias(c) for c in on], *[F.col("_left")[c].alias(c) for c in left_cols],
                          *[F.col("_match")[c].alias(c) for c in right_cols])
