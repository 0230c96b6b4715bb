"""Mixing sources to target weights by Pfair scheduling.

The corpus is laid out in slots of ``BLOCK_ROWS`` documents. The j-th block of a
source with target weight w may start at slot floor((j - 1) / w) and is due by slot
ceil(j / w). Among the blocks that may start, the one with the earliest deadline
takes the slot. Weights add up to 1, so every block meets its deadline, and after any
number of slots each source is less than one block away from its weight.

Such a schedule is one long chain of decisions. It is cut into periods of ``PERIOD``
slots that are worked out side by side: :func:`schedule` finds how many blocks each
source has had at both ends of a period, and deals the blocks between.

Sources too small for a lane of their own share one, in which single documents
are mixed by a second schedule. Sources of nearly equal weight form a class and take
turns. Classes are the leaves of a binary tree; each node deals its places to its two
children by their weights, evenly spread. A document's place follows from its number
in its source alone, so any number of sources can share the lane.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstat.llm.tables import carrying, numbered, read, unpacked
from brewstat.session import materialize

BLOCK_ROWS = 64
# Sources with at least 1/LANES of the weight have a lane of their own.
LANES = 256
# Slots worked out together. A lane needs a block in every period, so its weight must be at least 1/PERIOD.
PERIOD = 512
# Denominator of the lanes' weights. Over a billion slots, rounding moves a lane by less than a block.
UNIT = 1 << 30
TEMPER = 0.5
# Classes of weights in the shared lane per doubling: members are within 2.2 % of the middle of their class.
CLASSES = 16
# Levels of the tree of classes, and the denominator of the shares at its nodes.
LEVELS = 12
PARTS = 1 << 22


def tempered_weights(docs: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Target weights (source, weight): the sources' row counts, each raised to ``temper``.

    1 keeps the natural mix and 0 makes all sources equal.
    """
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(temper)).alias("weight"))


def lane_shares(targets: DataFrame) -> DataFrame:
    """Lanes (lane, share) for target weights (source, weight); the shares are whole and add up to ``UNIT``.

    Sources with under 1/``LANES`` of the weight, and rows without a source, share the
    null lane, which has the sum of their weights. If that is under 1/``LANES`` too, the
    lightest other source joins them. So there are at most ``LANES`` lanes.
    """
    total = F.broadcast(targets.agg(F.sum("weight").alias("total")))
    lanes = targets.join(total).groupBy(
        F.when(F.col("weight") * LANES >= F.col("total"), F.col("source")).alias("lane"), "total").agg(
        F.sum("weight").alias("weight"))
    every = Window.partitionBy(F.lit(0))
    rest = F.sum(F.when(F.col("lane").isNull(), F.col("weight"))).over(every)
    lightest = F.min(F.when(F.col("lane").isNotNull(), F.struct("weight", "lane"))).over(every)["lane"]
    joins = F.coalesce((rest * LANES < F.col("total")) & (F.col("lane") == lightest), F.lit(False))
    lanes = lanes.withColumn("lane", F.when(~joins, F.col("lane"))).groupBy("lane").agg(F.sum("weight").alias("weight"))
    # Rounding the running sum, not the single weights, makes the shares add up.
    upto = F.sum("weight").over(every.orderBy("lane").rowsBetween(Window.unboundedPreceding, 0)) / F.sum("weight").over(every)
    ends = lanes.select("lane", F.round(upto * UNIT).cast("long").alias("end"))
    return ends.select("lane", (F.col("end") - F.lag("end", 1, 0).over(every.orderBy("end"))).alias("share"))


def _release(block: str, share: str) -> str:
    return f"(({block}) * total div {share})"


def _deadline(block: str, share: str) -> str:
    return f"((({block} + 1) * total + {share} - 1) div {share})"


def _dealt(had: str, start: str, limit: str) -> str:
    """SQL: deal ``PERIOD`` slots from slot ``start`` on; returns (had, order).

    ``had`` counts the blocks that each lane has had, and ``limit`` those that it may have
    had at the end, which are then all due by the end. ``order`` lists lane and block of every slot.
    """
    return f"""aggregate(sequence(0, {PERIOD - 1}),
        struct({had} AS had, cast(array() AS array<struct<i: int, block: bigint>>) AS order),
        (state, k) -> transform(array(array_min(filter(
                transform(lanes, (x, i) -> struct(
                    if(state.had[i] < {limit}[i] AND {_release("state.had[i]", "x.share")} <= {start} + k,
                       {_deadline("state.had[i]", "x.share")}, NULL) AS deadline, i AS i)),
                c -> c.deadline IS NOT NULL)).i),
            pick -> struct(transform(state.had, (n, i) -> n + int(i = pick)) AS had,
                           concat(state.order, array(struct(pick AS i, state.had[pick] AS block))) AS order))[0])"""


def schedule(periods: DataFrame, shares: DataFrame) -> DataFrame:
    """(lane, block, slot) of all slots in ``periods`` (period), for lanes (lane, share) of any whole shares.

    The blocks had at a period's start must follow from its number alone, so that
    neighbouring periods agree. One period earlier, each lane is given the blocks due by then,
    and the slots left over go to the next deadlines. From there no deadline can be missed, and dealing
    one period leads to a state that the blocks' release times allow as well. Every lane
    gets a block in each period, so it never has had more at the start than at the end.
    """
    lanes = shares.agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("lane", F.lit("")).alias("name"), "lane",
                                             F.col("share").cast("long").alias("share")))).alias("lanes"),
        F.sum("share").cast("long").alias("total"))
    # Row sizes say nothing of the work per period, so the number of tasks is set here.
    tasks = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = periods.repartition(tasks, "period").join(F.broadcast(lanes)).withColumn(
        "boundary", F.explode(F.array(F.col("period"), F.col("period") + 1)))
    ends = ends.withColumn("before", F.greatest(F.col("boundary") - 1, F.lit(0)) * PERIOD)
    ends = ends.withColumn("due", F.expr("transform(lanes, x -> x.share * before div total)"))
    ends = ends.withColumn("next", F.expr(f"""transform(slice(array_sort(filter(
        transform(lanes, (x, i) -> struct({_deadline("due[i]", "x.share")} AS deadline, i AS i)),
        c -> lanes[c.i].share * before % total > 0)), 1, int(before - aggregate(due, 0L, (a, n) -> a + n))), c -> c.i)"""))
    ends = ends.withColumn("had", F.expr("transform(due, (n, i) -> n + int(array_contains(next, i)))"))
    free = f"array_repeat({(1 << 63) - 1}L, size(lanes))"
    ends = ends.withColumn("had", F.when(F.col("boundary") == 0, F.col("had")).otherwise(
        F.expr(_dealt("had", "before", free))["had"]))
    both = ends.groupBy("period").agg(F.min_by("had", "boundary").alias("start"), F.max_by("had", "boundary").alias("end"))
    dealt = both.repartition(tasks, "period").join(F.broadcast(lanes)).select(
        "period", "lanes", F.expr(_dealt("start", f"period * {PERIOD}", "end"))["order"].alias("order"))
    return dealt.select("period", "lanes", F.posexplode("order").alias("k", "at")).select(
        F.expr("lanes[at.i].lane").alias("lane"), "at.block", (F.col("period") * PERIOD + F.col("k")).alias("slot"))


def class_paths(classes: DataFrame) -> DataFrame:
    """Add to (class, members, weight) its ``path``: the steps from its leaf to the root of the tree.

    A step holds the child's part of its node's places, out of ``PARTS``, and whether it
    is the left child. Classes are sorted by weight, so that neighbours are near equal.
    """
    total = "aggregate(slice(leaves, int(shiftleft({0}, level)) + 1, int(shiftleft(1, level))), 0D, (a, x) -> a + x.weight)"
    left, right = total.format("(shiftright(i, level + 1) * 2)"), total.format("(shiftright(i, level + 1) * 2 + 1)")
    leaves = classes.agg(F.sort_array(F.collect_list(F.struct("weight", "class", "members"))).alias("leaves"))
    return leaves.select("leaves", F.posexplode("leaves").alias("i", "leaf")).select("leaf.class", "leaf.members", F.expr(f"""
        transform(filter(transform(sequence(0, {LEVELS - 1}), level -> struct(
                {left} AS l, {right} AS r, shiftright(i, level) % 2 = 0 AS is_left)), n -> n.r > 0),
            n -> transform(array(greatest(1L, least({PARTS - 1}L, bigint(round({PARTS} * n.l / (n.l + n.r)))))),
                part -> struct(if(n.is_left, part, {PARTS} - part) AS part, int(n.is_left) AS is_left))[0])""").alias("path"))


def lane_members(targets: DataFrame, shares: DataFrame) -> DataFrame:
    """(source, lane, member, members, path) of every source; the last three are null outside the shared lane."""
    own = F.broadcast(shares.select(F.col("lane").alias("own")).where("own IS NOT NULL"))
    lanes = targets.join(own, F.col("source") == F.col("own"), "left").withColumnRenamed("own", "lane")
    shared = lanes.where("lane IS NULL").withColumn("class", F.floor(F.log2("weight") * CLASSES))
    shared = numbered(shared, "class", "member")
    classes = class_paths(shared.groupBy("class").agg(F.count(F.lit(1)).alias("members"), F.sum("weight").alias("weight")))
    return lanes.where("lane IS NOT NULL").select("source", "lane").unionByName(
        shared.join(F.broadcast(classes), "class").select("source", "lane", "member", "members", "path"), True)


def placed(rows: DataFrame, members: DataFrame, shares: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add lane, block, release, deadline, slot and position to rows with a ``source``.

    ``members`` are the sources' places in the lanes. There are at most ``LANES`` shares, which
    are broadcast. The schedule covers the periods in which a row may stand, and is joined by block.
    """
    def in_lane(turn: str) -> Column:
        return F.expr(f"aggregate(path, {turn}, (at, s) -> ((2 * at + 1) * {PARTS} - s.is_left) div (2 * s.part))")

    lanes = F.broadcast(shares.select(
        F.col("lane").alias("own"), "share", F.sum("share").over(Window.partitionBy(F.lit(0))).alias("total")))
    ranked = numbered(rows, "source", "nth").join(
        members.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).join(
        lanes, F.col("lane").eqNullSafe(F.col("own")))
    ranked = ranked.withColumn("rank", F.coalesce(in_lane("nth * members + member"), "nth"))
    # In the shared lane a document may take any turn of its round, in which every source of its class has one.
    ranked = ranked.withColumn("first", F.coalesce(in_lane("nth * members"), "rank")).withColumn(
        "last", F.coalesce(in_lane("(nth + 1) * members - 1"), "rank"))
    ranked = materialize(ranked.select(
        *rows.columns, "lane", "share", "total", F.expr(f"rank div {block_rows}").alias("block"),
        (F.col("rank") % block_rows).alias("place"), F.expr(_release(f"first div {block_rows}", "share")).alias("release"),
        F.expr(_deadline(f"last div {block_rows}", "share")).alias("deadline")), "ranks")
    periods = ranked.select(F.explode(F.array(
        F.expr(f"{_release('block', 'share')} div {PERIOD}"),
        F.expr(f"({_deadline('block', 'share')} - 1) div {PERIOD}"))).alias("period")).distinct()
    slots = schedule(periods, shares).select(F.col("lane").alias("own"), F.col("block").alias("nth_block"), "slot")
    return ranked.join(slots, F.col("lane").eqNullSafe(F.col("own")) & (F.col("block") == F.col("nth_block"))).select(
        *rows.columns, "lane", "block", "release", "deadline", "slot",
        (F.col("slot") * block_rows + F.col("place")).alias("position"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, source, lane, block, release, deadline, slot and position.

    Reading the documents by ``position`` gives the mix. ``weights`` (lane, share) are
    whole numbers in proportion to the target weights, each at least 1/``PERIOD`` of their sum; by default
    they are the tempered natural weights. Every document is placed once: positions stay unique, a source
    that runs out leaves its later places empty, and the others keep their proportions.
    Rows without a source, and sources without a lane, belong to the null lane, where
    each source keeps its own tempered weight; release and deadline are those of the
    document there, and of its block elsewhere. Texts play no part; repeated rows each get a
    place, and an empty table gives no rows.
    """
    targets = materialize(tempered_weights(docs), "targets")
    shares = materialize(lane_shares(targets) if weights is None else weights, "weights")
    return placed(docs.select(key, "source"), materialize(lane_members(targets, shares), "members"), shares)


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Whole rows, sorted by their position in the mix, which :func:`mixed_documents` describes."""
    # Places are worked out without the texts.
    stored = materialize(carrying(docs, source="source").withColumn("_doc", F.monotonically_increasing_id()), "documents")
    places = mixed_documents(stored, weights, "_doc").select("_doc", "position")
    return unpacked(stored.join(places, "_doc").orderBy("position"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources by the square root of their sizes."""
    return mixed_documents(read(spark, root, "documents"))
