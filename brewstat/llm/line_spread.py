"""Removing boilerplate lines: lines that stand on many different sites.

The spread of a line is the number of distinct sites it occurs on. Short lines can
agree by chance, long ones hardly can, so a few sites are enough for those. Lines that occur
too rarely to reach the limit are set aside by a plain count. For the others,
HyperLogLog sketches of the sites are built where the rows are and merged per line
hash. Only lines whose estimate is too close to the limit to call get an exact
distinct count. The first document that has such a line keeps it, so no text is lost
from the corpus altogether. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import read
from brewstat.session import materialize

MIN_SITES = 10
# Sites that are enough for a line of so many characters.
LONG_SITES = 4
LONG_CHARS = 40
# log2 of a sketch's registers, and its relative standard error.
SKETCH_BITS = 12
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def has_word(line: Column) -> Column:
    return line.rlike(r"[^ \t-\r]")


def trimmed(line: Column) -> Column:
    """The line without the white space at its ends."""
    return F.regexp_replace(line, r"^[ \t-\r]+|[ \t-\r]+$", "")


def line_hash(line: Column) -> Column:
    return F.xxhash64(trimmed(line))


def spread_lines(lines: DataFrame) -> DataFrame:
    """The hashes (column ``line``) of ``lines`` (line, limit, site, doc) that stand on ``limit`` sites or more.

    ``first`` is the smallest ``doc`` that has the line.
    """
    frequent = lines.groupBy("line", "limit").agg(F.count("site").alias("n")).where("n >= limit").select("line")
    seen = lines.join(frequent, "line")
    spread = materialize(seen.groupBy("line", "limit").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc").alias("first")), "spread")
    margin = F.greatest(F.lit(1.0), 4 * SKETCH_ERROR * F.col("limit"))
    unsure = spread.where(F.abs(F.col("sites") - F.col("limit")) <= margin).select("line", "first")
    exact = lines.join(unsure, "line").groupBy("line", "limit", "first").agg(F.countDistinct("site").alias("sites"))
    return spread.where(F.col("sites") > F.col("limit") + margin).select("line", "first").union(
        exact.where("sites >= limit").select("line", "first"))


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES,
                        long_sites: int = LONG_SITES) -> DataFrame:
    """One row per document: doc_id, ``n_lines``, ``n_removed`` and ``text`` without boilerplate lines.

    Lines end at \\n and are compared without the white space at their ends; lines
    without a word stay. ``min_sites`` is the limit for short lines, ``long_sites`` for
    long ones. A boilerplate line stays in one document, the one with the smallest doc_id
    that has it. A null text stays null, a row without a site adds nothing to the spread,
    and repeated rows are treated alike.
    """
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select("doc_id", "text", F.col(site).alias("site"), named.alias("doc"))
    lines = materialize(rows.select("doc", "site", F.explode(F.split("text", "\n")).alias("line")).where(
        has_word(F.col("line"))).withColumn("line", trimmed(F.col("line"))).select(
            "doc", "site", F.when(F.length("line") >= LONG_CHARS, min(min_sites, long_sites)).otherwise(
                min_sites).alias("limit"), F.xxhash64("line").alias("line")), "lines")
    removed = lines.select("doc", "line").join(spread_lines(lines), "line").where("doc <> first").groupBy("doc").agg(
        F.collect_set("line").alias("removed"))
    split = rows.join(removed, "doc", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(F.filter(
        "lines", lambda x: ~(has_word(x) & F.array_contains("removed", line_hash(x)))))
    return split.withColumn("kept", kept).select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"))


def cross_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that stand on ten sources or more, four for long ones; one copy of each stays."""
    return without_boilerplate(read(spark, root, "documents"))
