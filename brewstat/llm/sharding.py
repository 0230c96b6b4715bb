"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that must not be split. Large groups stand
alone; small ones are first bundled by hash, so that the number of pieces to balance
is bounded for any corpus: at most ``BUNDLES`` bundles, and at most
``BUNDLES`` groups that each hold more than one such part of all bytes. Every piece
starts as a partial partition with all its bytes in one shard. The two partitions
with the largest spread are combined again and again, the heaviest shard of one with
the lightest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import carrying, numbered, read, stored_position, unpacked
from brewstat.session import materialize

SHARDS = 16
BUNDLES = 8192


def balanced(sizes: list[int], shards: int) -> list[int]:
    """The shard of each piece, so that the shards' total sizes are nearly equal."""
    # A partial partition: spread, order of creation, and (bytes, pieces) per shard from light to heavy.
    # Pieces are nested pairs, so that combining two partitions takes time for the shards only.
    heap = [(-size, i, [(0, None)] * (shards - 1) + [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        light, heavy = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = sorted(((a + b, (x, y) if x is not None and y is not None else y if x is None else x)
                       for (a, x), (b, y) in zip(light, reversed(heavy))), key=lambda part: part[0])
        heapq.heappush(heap, (both[0][0] - both[-1][0], made, both))
        made += 1
    out = [0] * len(sizes)
    for shard, (_, pieces) in enumerate(heap[0][2] if heap else []):
        open_ = [pieces]
        while open_:
            piece = open_.pop()
            if isinstance(piece, tuple):
                open_.extend(piece)
            elif piece is not None:
                out[piece] = shard
    return out


def text_size(text: str) -> Column:
    """UTF-8 bytes of the text and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_table(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(piece, shard) from ``groups`` (text_hash, bytes); at most twice ``BUNDLES`` rows.

    A group's piece is its hash if the table has it, else its bundle (:func:`bundle`).
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone = F.col("bytes") * BUNDLES > total
    pieces = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("text_hash")).otherwise(
        bundle("text_hash")).alias("piece")).agg(F.sum("bytes").alias("bytes")).orderBy("alone", "piece").collect()
    shard = balanced([p["bytes"] for p in pieces], shards)
    return groups.sparkSession.createDataFrame(
        [(p["alone"], p["piece"], s) for p, s in zip(pieces, shard)], "alone boolean, piece long, shard int")


def bundle(text_hash: str) -> Column:
    return F.pmod(F.col(text_hash), F.lit(BUNDLES))


def with_shard(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``shard`` to rows with a text_hash; ``table`` is bounded, so it is broadcast."""
    alone = table.where("alone").select(F.col("piece").alias("text_hash"), F.col("shard").alias("own_shard"))
    bundled = table.where("NOT alone").select(F.col("piece").alias("bundle"), F.col("shard").alias("bundle_shard"))
    return rows.join(F.broadcast(alone), "text_hash", "left").withColumn("bundle", bundle("text_hash")).join(
        F.broadcast(bundled), "bundle", "left").withColumn("shard", F.coalesce("own_shard", "bundle_shard")).drop(
        "own_shard", "bundle", "bundle_shard")


def group_sizes(rows: DataFrame) -> DataFrame:
    """(text_hash, bytes) of every group of equal texts."""
    return materialize(rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "groups")


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``slot`` numbers the documents of a shard from 0. Equal texts, and all null texts,
    share a shard, so a group larger than an even share makes its shard the largest.
    ``law`` names what is balanced, ``bytes``; ``grown_shard`` is null, as shards
    balanced by bytes are dealt anew when their number changes. Repeated rows each get
    a slot; an empty table gives no rows.
    """
    rows = docs.select("doc_id", text_size("text").alias("size"), F.crc32("text").alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"))
    rows = materialize(rows, "sizes")
    slots = numbered(with_shard(rows, shard_table(group_sizes(rows), shards)), "shard", "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Whole rows with their ``shard`` and ``position``; columns of these names are replaced.

    Reading a shard by ``position`` gives its rows in the order of ``docs`` (:func:`stored_position`).
    Equal texts, and all null texts, share a shard; repeated rows stay, and an empty table gives no rows.
    """
    rows = carrying(docs.withColumn("_position", stored_position(docs)), text="text", _position="_position").select(
        F.col("_row").dropFields("_position").alias("_row"), "_position", text_size("text").alias("size"),
        F.xxhash64("text").alias("text_hash"))
    table = shard_table(group_sizes(rows.select("size", "text_hash")), shards)
    return unpacked(with_shard(rows, table), shard=F.col("shard"), position=F.col("_position"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    return sharded_documents(read(spark, root, "documents"))
