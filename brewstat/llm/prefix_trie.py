"""Prefix trie of conversations, with totals over every subtree.

Each distinct sequence of first turns is a node. A node is named by its smallest
member and its depth, so a node's ancestors are found by looking up one conversation.

Subtree totals come from a centroid decomposition of the parent edges. A component is
split at its centroid, the deepest node that holds over half of the component's weight.
The total below the centroid goes to every node on the path from it to the component's
top, and the pieces are split again. Components of more than ``LARGEST`` nodes are split
by joins over the whole cluster; smaller ones are finished inside a task. Weight is the
number of turns, copies included, so each round halves every component and the rounds
grow with the logarithm of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstat.llm.tables import numbered
from brewstat.session import materialize

# Nodes of a component that one task takes whole.
LARGEST = 1 << 16
# Turns of one conversation, or ids of one list, that are gathered in one group.
BLOCK = 4096

TOP = ["top_id", "top_depth"]
NODE = ["conv_id", "depth"]


def in_turn_order(turns: DataFrame) -> DataFrame:
    """conv_id, depth (1, 2, ...), role and text of every turn, by turn with nulls first.

    Turns with equal numbers go by role, then by text. Null roles and texts become
    empty. Rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    placed = numbered(rows.repartitionByRange(*order).sortWithinPartitions(*order), "conv_id", "place")
    return placed.select("conv_id", (F.col("place") + 1).alias("depth"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, a 128-bit hash (h0, h1) of the turns so far, bytes of the last text and the turns left.

    The hash is scanned inside blocks of turns and carried from block to block, so no
    task holds a whole conversation.
    """
    halves = [F.xxhash64(F.lit(k), "depth", "role", "text").alias(f"s{k}") for k in (0, 1)]
    steps = turns.select("conv_id", "depth", F.floor(F.col("depth") / BLOCK).alias("block"),
                         F.octet_length("text").cast("long").alias("bytes"), *halves)
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    blocks = steps.groupBy("conv_id", "block").agg(
        F.bit_xor("s0").alias("b0"), F.bit_xor("s1").alias("b1"), F.max("depth").alias("last"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "block", F.max("last").over(whole).alias("length"),
                            *[F.coalesce(F.bit_xor(f"b{k}").over(earlier), F.lit(0)).alias(f"c{k}") for k in (0, 1)])
    running = steps.select("conv_id", "block", "depth", "bytes",
                           *[F.bit_xor(f"s{k}").over(inside).alias(f"r{k}") for k in (0, 1)])
    return running.join(carried, ["conv_id", "block"]).select(
        "conv_id", "depth", *[F.col(f"r{k}").bitwiseXOR(F.col(f"c{k}")).alias(f"h{k}") for k in (0, 1)], "bytes",
        (F.col("length") - F.col("depth")).alias("left"))


def _memberships(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the node there (owner_id), its parent and the node's own counts."""
    prefixes = materialize(_prefixes(turns), "prefixes")
    nodes = prefixes.groupBy("depth", "h0", "h1").agg(
        F.min("conv_id").alias("owner_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("left") + 1).alias("weight"))
    owned = materialize(prefixes.drop("bytes").join(nodes, ["depth", "h0", "h1"]).drop("h0", "h1"), "owned")
    above = owned.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner_id").alias("parent_id"))
    return materialize(owned.join(above, NODE, "left"), "memberships")


def centroid_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the subtree of every node of a forest.

    ``parents`` holds each node's parent by position, -1 for a top; parents stand before
    their children.
    """
    totals = np.zeros_like(values)
    size = [0] * len(parents)
    piece = list(range(len(parents)))  # the top of each node's present component
    pending: dict[int, list[int]] = {}
    for v, parent in enumerate(parents):
        piece[v] = v if parent < 0 else piece[parent]
        pending.setdefault(piece[v], []).append(v)
    stack = list(pending.values())
    while stack:
        nodes = stack.pop()
        top = nodes[0]
        if len(nodes) == 1:
            totals[top] += values[top]
            continue
        for v in nodes:
            size[v] = 1
        centre = top
        for v in reversed(nodes):
            if 2 * size[v] > len(nodes):
                centre = v
                break
            size[parents[v]] += size[v]
        cut, rest = {}, []
        for v in nodes:
            if v == centre:
                continue
            parent = parents[v]
            if v != top and parent == centre:
                piece[v] = v
            elif v != top:
                piece[v] = piece[parent]
            if piece[v] == top:
                rest.append(v)
            else:
                cut.setdefault(piece[v], []).append(v)
        below = values[centre] + sum(values[part].sum(axis=0) for part in cut.values())
        v = centre
        while v != top:
            totals[v] += below
            v = parents[v]
        totals[top] += below
        stack.extend(cut.values())
        if rest:
            stack.append(rest)
    return totals


def _finish(parts: DataFrame) -> DataFrame:
    """Subtree totals inside components that fit a task."""
    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        ids, depths = rows["conv_id"].tolist(), rows["depth"].tolist()
        at = {node: i for i, node in enumerate(zip(ids, depths))}
        tops = zip(rows["top_id"].tolist(), rows["top_depth"].tolist())
        parents = [-1 if (i, d) == top else at[p, d - 1]
                   for i, d, p, top in zip(ids, depths, rows["parent_id"].tolist(), tops)]
        values = centroid_totals(parents, rows[["leaves", "saved"]].to_numpy("int64"))
        return pd.DataFrame({"conv_id": ids, "depth": depths, "leaves": values[:, 0], "saved": values[:, 1]})

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[TOP] == rows[TOP].iloc[-1]).all(axis=1)  # may go on in the next batch
            held = rows[last]
            if not last.all():
                yield summed(rows[~last])
        if held is not None:
            yield summed(held)

    columns = [*TOP, *NODE, "parent_id", "leaves", "saved"]
    kind = parts.schema["conv_id"].dataType.simpleString()
    return parts.select(*[F.coalesce(c, F.lit(0)).alias(c) if c == "parent_id" else c for c in columns]).repartition(
        *TOP).sortWithinPartitions(*TOP, "depth").mapInPandas(
        finished, f"conv_id {kind}, depth long, leaves long, saved long")


def _split(parts: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each component at its centroid: the pieces, and what the nodes above the cuts gain."""
    centres = parts.where("2 * weight > total").groupBy(*TOP).agg(
        F.max(F.struct("depth", "conv_id", "weight")).alias("c")).select(
        *TOP, F.col("c.conv_id").alias("centre_id"), F.col("c.depth").alias("centre_depth"), F.col("c.weight").alias("cut"))
    below = lines.select("conv_id", (F.col("depth") - 1).alias("centre_depth"), F.col("parent_id").alias("centre_id"),
                         F.col("owner_id").alias("child_id"))
    placed = parts.join(centres, TOP).join(below, ["conv_id", "centre_depth", "centre_id"], "left")
    placed = materialize(placed.withColumn("child_id", F.expr("if(depth > centre_depth, child_id, null)")).withColumn(
        "is_centre", F.expr("conv_id = centre_id AND depth = centre_depth")), "placed")
    totals = placed.where("is_centre OR child_id IS NOT NULL").groupBy(*TOP, "centre_id", "centre_depth", "cut").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    line = lines.select(F.col("conv_id").alias("centre_id"), "depth", F.col("owner_id").alias("conv_id"))
    gains = materialize(totals.join(line, "centre_id").where("depth BETWEEN top_depth AND centre_depth").select(
        *NODE, "leaves", "saved", "cut"), "gains")
    moved = placed.where("NOT is_centre").join(gains.select(*NODE, F.col("cut").alias("lost")), NODE, "left").select(
        *NODE, "parent_id", (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"), "leaves", "saved",
        F.coalesce("child_id", "top_id").alias("top_id"),
        F.expr("if(child_id IS NULL, top_depth, centre_depth + 1)").alias("top_depth"))
    return materialize(moved, "components"), gains.drop("cut")


def subtree_totals(nodes: DataFrame, lines: DataFrame, largest: int = LARGEST) -> DataFrame:
    """conv_id, depth and the sums of ``leaves`` and ``saved`` over the subtree of every node.

    ``lines`` holds the node and its parent at each depth of each conversation.
    """
    first = lines.where("depth = 1").select("conv_id", F.col("owner_id").alias("top_id"))
    parts = materialize(nodes.join(first, "conv_id").withColumn("top_depth", F.lit(1).cast("long")), "components")
    found = []
    while True:
        sizes = parts.groupBy(*TOP).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("total"))
        large = materialize(sizes.where(F.col("n") > largest).drop("n"), "large")
        if large.isEmpty():
            found.append(_finish(parts))
            break
        found.append(_finish(parts.join(large, TOP, "left_anti")))
        parts, gains = _split(parts.join(large, TOP), lines)
        found.append(gains)
    return reduce(DataFrame.unionByName, found).groupBy(*NODE).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversation ids in ascending order that end at each node.

    Ids are joined in blocks; the blocks of a node pass through one hash in order, so a
    long list is never held as a whole.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("member_id") / BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("member_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for conv, depth, ids in zip(batch["conv_id"].tolist(), batch["depth"].tolist(), batch["ids"]):
                if node == (conv, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(rows, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    kind = ends.schema["conv_id"].dataType.simpleString()
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(
        hashed, f"conv_id {kind}, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, largest: int = LARGEST) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conv_id`` and ``depth`` name the node: its smallest member and its number of turns.
    The root has depth 0 and no ``parent_conv_id``. ``n_convs`` counts the conversations
    that start with the node's turns, ``n_children`` the next turns, ``n_leaves`` the
    childless nodes of the subtree. ``saved_tokens`` sums (n_convs - 1) times the bytes of
    the last text over the subtree: what storing shared turns once saves. ``ends_sha256``
    digests the conversations that end at the node.

    conv_id is an integer. ``conversations`` (conv_id) may name further conversations,
    which have no turns and end at the root. Order and nulls are as in
    :func:`in_turn_order`; a repeated row is a turn of its own. Without conversations the
    result is empty.
    """
    lines = _memberships(in_turn_order(turns))
    nodes = lines.where("conv_id = owner_id").select(
        *NODE, "parent_id", "n_convs", "weight", (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = materialize(subtree_totals(nodes.drop("n_convs"), lines, largest), "totals")

    named = lines.where("depth = 1").select("conv_id")
    known = named if conversations is None else named.union(
        conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    tops = nodes.where("depth = 1").join(totals, NODE).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum(totals["leaves"]).alias("leaves"), F.sum(totals["saved"]).alias("saved"))
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = materialize(root.crossJoin(tops).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(nodes.schema["conv_id"].dataType).alias("parent_id"),
        "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("leaves"), F.coalesce("saved", F.lit(0)).alias("saved")),
        "root")
    root_id = F.broadcast(root.select(F.col("conv_id").alias("root_id")))

    silent = known.join(named, "conv_id", "left_anti").crossJoin(root_id).select(
        F.col("root_id").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member_id"))
    ends = lines.where("left = 0").select(F.col("owner_id").alias("conv_id"), "depth", F.col("conv_id").alias("member_id"))
    children = nodes.where("depth > 1").groupBy(
        F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    below = nodes.select(*NODE, "parent_id", "n_convs").join(children, NODE, "left").join(totals, NODE).crossJoin(root_id)
    rows = root.unionByName(below.withColumn("parent_id", F.coalesce("parent_id", "root_id")).drop("root_id"))
    return rows.join(_digests(ends.union(silent)), NODE, "left").select(
        *NODE, F.col("parent_id").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
