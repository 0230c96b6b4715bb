"""Reading the corpus tables and numbering their rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstat.session import materialize


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def carrying(docs: DataFrame, **needed: str) -> DataFrame:
    """``docs`` packed into one struct column ``_row``, beside the ``needed`` columns under new names.

    Operators that return whole rows work on this form, so no column of the
    caller's can clash with theirs; :func:`unpacked` gives the rows back.
    """
    return docs.select(F.struct("*").alias("_row"), *[docs[c].alias(name) for name, c in needed.items()])


def unpacked(rows: DataFrame, **added: Column) -> DataFrame:
    """The rows packed by :func:`carrying`; ``added`` columns replace columns of the same name."""
    names = [f.name for f in rows.schema["_row"].dataType if f.name not in added]
    return rows.select(*[F.col("_row").getField(n).alias(n) for n in names],
                       *[column.alias(name) for name, column in added.items()])


def stored_position(rows: DataFrame) -> Column:
    """A number that sorts ``rows`` in the order in which Spark wrote them.

    Spark packs the files it reads by size, so row order alone is lost on a large table. File names hold
    the number of the task that wrote them and of its file. Rows that were not read from files keep the order they have.
    """
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    task, part = (F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
                  for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    file = F.coalesce(task, F.lit(0)) * 1000 + F.coalesce(part, F.lit(0))
    return F.shiftleft(file, 34) + F.col("_metadata.row_index")


def numbered(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Store ``rows`` and number those of equal ``key`` from 0 without gaps, as column ``out``.

    A window over the key would put a hot key into one task. Here each row's place
    in its input split is stored with it; rows are numbered inside (key, split) and
    shifted by the key's rows in earlier splits, so no task holds more of a key than
    one split does.
    """
    placed = materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    # Packed keys compare equal where both are null, so window and join share one shuffle.
    placed = placed.withColumn("_split", F.shiftright("_at", 33)).withColumn("_key", F.struct(key))
    inside = Window.partitionBy("_key", "_split").orderBy("_at")
    earlier = Window.partitionBy("_key").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_key", "_split").agg(F.count(F.lit(1)).alias("_n")).select(
        "_key", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = placed.withColumn("_inside", F.row_number().over(inside) - 1)
    return local.join(offsets, ["_key", "_split"]).withColumn(out, F.col("_before") + F.col("_inside")).drop(
        "_key", "_split", "_before", "_inside", "_at")
