"""Result hand-off and flat exports: JSON with ISO dates, CSV with declared columns and 10 significant digits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNIFICANT_DIGITS = 10


def _clean_floats(df: DataFrame, digits: int | None = None) -> DataFrame:
    """NaN and infinities become NULL; floats optionally keep ``digits`` significant digits."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
            c = F.when(finite, F.format_string(f"%.{digits}g", c).cast("double") if digits else c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_json(df: DataFrame, path: str) -> None:
    """Hand a result to the next stage as JSON lines (ISO dates, NaN and infinity as null)."""
    _clean_floats(df).write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def read_json(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a result handed on by :func:`write_json`."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def export_csv(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Write ``columns`` of ``df`` as CSV with a header; any other column is an error.

    Floats keep ten significant digits; NULL, NaN and infinity are written empty.
    Returns the exported frame.
    """
    extra = [c for c in df.columns if c not in columns]
    missing = [c for c in columns if c not in df.columns]
    if extra or missing:
        raise ValueError(f"undeclared columns {extra}, missing columns {missing}")
    out = _clean_floats(df.select(*columns), SIGNIFICANT_DIGITS)
    out.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
    return out
