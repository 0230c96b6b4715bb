"""Product catalogue: relaunch chains followed to each flavour's first SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstat.session import materialize


def sku_continuity(products: DataFrame) -> DataFrame:
    """One row per (SKU, root) on the chain of ``replaced_by_sku`` that starts at the root.

    Roots are SKUs no other SKU names as replacement. Each round joins what is reached
    with jumps twice as long as in the round before, so a chain of n SKUs takes log2(n)
    rounds. On a chain that runs into a cycle every SKU counts where it is met first; SKUs
    only on a cycle get no row.
    """
    cat = products.select("product_sku", "replaced_by_sku").distinct()
    known = cat.select(F.col("product_sku").alias("replaced_by_sku"))
    jumps = cat.join(known, "replaced_by_sku", "left_semi").select(
        F.col("product_sku").alias("at"), F.col("replaced_by_sku").alias("to"))
    followed = materialize(jumps, "jumps")
    reached = materialize(cat.join(cat.select(F.col("replaced_by_sku").alias("product_sku")), "product_sku", "left_anti").select(
        F.col("product_sku").alias("canonical_sku"), "product_sku", F.lit(1).alias("version_number")), "reached")
    jumps, width, found = followed, 1, 0
    while (n := reached.count()) > found:
        further = reached.join(jumps, F.col("product_sku") == F.col("at")).select(
            "canonical_sku", F.col("to").alias("product_sku"), F.col("version_number") + width)
        reached = materialize(reached.union(further).groupBy("canonical_sku", "product_sku").agg(
            F.min("version_number").alias("version_number")), "reached")
        jumps = materialize(jumps.join(jumps.select(F.col("at").alias("to"), F.col("to").alias("then")), "to").select(
            "at", F.col("then").alias("to")), "jumps")
        width, found = 2 * width, n
    return reached.join(followed.select(F.col("at").alias("product_sku"), "to"), "product_sku", "left").select(
        "product_sku", "canonical_sku", "version_number", (F.col("version_number") > 1).alias("is_relaunch"),
        F.col("to").isNotNull().alias("has_successor"))


def sku_versions(continuity: DataFrame) -> DataFrame:
    """One row per SKU: its root (the least one when several) and version number."""
    best = F.min_by(F.struct("canonical_sku", "version_number"), F.col("canonical_sku"))
    return continuity.groupBy("product_sku").agg(best.alias("_b")).select(
        "product_sku", F.col("_b.canonical_sku").alias("canonical_sku"),
        F.col("_b.version_number").alias("version_number"),
    )


def never_ending(products: DataFrame) -> DataFrame:
    """SKUs (column product_sku) from which ``replaced_by_sku`` can be followed for ever.

    Each round doubles the steps taken. A SKU with a successor after as many steps as
    there are products has met a cycle.
    """
    links = products.select("product_sku", "replaced_by_sku").distinct()
    ahead = materialize(links.join(links.select(F.col("product_sku").alias("replaced_by_sku")).distinct(), "replaced_by_sku").select(
        "product_sku", F.col("replaced_by_sku").alias("to")), "ahead")
    steps, products_known = 1, links.count()
    while steps <= products_known and not ahead.isEmpty():
        onward = ahead.select(F.col("product_sku").alias("to"), F.col("to").alias("then"))
        ahead = materialize(ahead.join(onward, "to").select("product_sku", F.col("then").alias("to")).distinct(), "ahead")
        steps *= 2
    return ahead.select("product_sku").distinct()


def sku_chain_audit(products: DataFrame) -> DataFrame:
    """Every relaunch link with its fault, if any, and the days on which neither version was on sale.

    Faults, first match: the successor is missing from the catalogue, the chain runs into
    a cycle, another product names the same successor, or the flavours differ.
    """
    successor = products.select(
        F.col("product_sku").alias("replaced_by_sku"), F.col("flavor").alias("next_flavor"),
        F.to_date("launch_date").alias("next_launch"), F.lit(True).alias("exists"))
    named = products.groupBy("replaced_by_sku").agg(F.count_distinct("product_sku").alias("named_by"))
    links = products.where("replaced_by_sku IS NOT NULL").join(successor, "replaced_by_sku", "left").join(
        named, "replaced_by_sku", "left").join(never_ending(products).withColumn("loops", F.lit(True)), "product_sku", "left")
    fault = F.when(F.col("exists").isNull(), "missing").when(F.col("loops"), "cycle").when(F.col("named_by") > 1, "shared").when(
        ~F.col("flavor").eqNullSafe(F.col("next_flavor")), "other_flavour")
    return links.select("product_sku", "replaced_by_sku", fault.alias("fault"),
                        (F.date_diff("next_launch", F.to_date("discontinue_date")) - 1).alias("days_off_sale"))


SKU_CONTINUITY_SQL = """
WITH RECURSIVE successor AS (
  SELECT DISTINCT a.product_sku, b.product_sku AS next_sku
  FROM products a LEFT JOIN products b ON a.replaced_by_sku = b.product_sku
),
ahead(first_sku, sku, steps) AS (
  SELECT product_sku, product_sku, 0 FROM successor
  UNION ALL
  SELECT first_sku, next_sku, steps + 1 FROM ahead JOIN successor ON sku = product_sku
  WHERE next_sku IS NOT NULL AND steps < (SELECT count(*) FROM successor)
)
SELECT sku AS product_sku, first_sku AS canonical_sku, CAST(min(steps) + 1 AS INTEGER) AS version_number,
       min(steps) > 0 AS is_relaunch, any_value(next_sku) IS NOT NULL AS has_successor
FROM ahead JOIN successor ON sku = product_sku
WHERE first_sku NOT IN (SELECT replaced_by_sku FROM products WHERE replaced_by_sku IS NOT NULL)
GROUP BY sku, first_sku
"""
