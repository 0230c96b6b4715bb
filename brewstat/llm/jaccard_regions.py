"""Documents that share most of their word shingles: an exact Jaccard join in metric regions.

The Jaccard distance, one less the similarity, obeys the triangle inequality. A region of
documents is cut up by pivots taken from it: each document belongs to its nearest pivot
and is also copied to every pivot that is farther by no more than twice the join distance,
so two documents within that distance always meet. Regions are cut again until they fit a
task, which joins them exactly. Documents that are linked to each other already need no
copies, as only their links to the others are still open.

Most texts are at distance 1 from any other and no pivot tells them apart. They are set
aside first. Shingles are ordered, rare ones first. Documents within the join distance
share a known number of their first shingles; one that shares fewer with all others has
no partner. What is left falls into islands that share no such shingle with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstat.llm.components import connected_components
from brewstat.llm.tables import read
from brewstat.llm.winnowing import gram_hashes
from brewstat.session import materialize

SHINGLE_WORDS = 4
MIN_PERCENT = 85
# Shingles are counted in this many slots (a power of two), whatever the size of the corpus.
SLOTS = 1 << 20
# Shingles of a region that one task joins.
REGION_SHINGLES = 1 << 20
PIVOTS = 16
# Size of the bit table that picks texts before they are shuffled: 4 MB, whatever the number of texts.
TABLE_BITS = 25


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of the whole text.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype="uint64")
    return np.unique(gram_hashes(hashes, min(shingle_words, len(words)))) if words else hashes


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype("int64")


def shingle_levels(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How common the shingles of each slot are over all texts: the logarithm of their count, in quarters.

    Tasks count their own texts; the counts are added up in pieces. The driver gets one
    number per slot.
    """
    width = 1 << 10

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, dtype="int64")
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _slots(shingle_set(text, shingle_words)), 1)
        if counts.any():
            yield pd.DataFrame({"piece": range(SLOTS // width), "counts": [c.tobytes() for c in counts.reshape(-1, width)]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, dtype="int64")
        levels = [np.rint(4 * np.log2(s + 1)).astype("uint8").tobytes() for s in sums.values()]
        yield pd.DataFrame({"piece": list(sums), "levels": levels})

    pieces = texts.select("text").mapInPandas(counted, "piece int, counts binary").repartition("piece").mapInPandas(
        added, "piece int, levels binary").toPandas()
    levels = np.zeros((SLOTS // width, width), dtype="uint8")
    for piece, row in zip(pieces["piece"], pieces["levels"]):
        levels[piece] = np.frombuffer(row, dtype="uint8")
    return levels.ravel()


def spare(size: int, min_percent: int = MIN_PERCENT) -> int:
    """Shingles that a set of ``size`` may hold beyond those it shares with a partner."""
    return size * (100 - min_percent) // 100


def shared_at_least(size: int, min_percent: int = MIN_PERCENT) -> int:
    """Shingles among the first ones of a set that also stand among the first ones of any partner.

    The first ones are ``spare(size) + spare(size) // 3 + 1``. The smallest partner has the
    smallest number to share.
    """
    return spare(-(-size * min_percent // 100), min_percent) // 3 + 1


def _prints(texts: DataFrame, levels: np.ndarray, shingle_words: int, min_percent: int) -> DataFrame:
    """``texts`` with a 128-bit hash of the whole set, its size and its first shingles in place of the text."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    @F.pandas_udf("key0 long, key1 long, size long, needed long, first array<long>")
    def of(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            found = shingle_set(text, shingle_words)
            key = xxhash.xxh3_128_digest(found.tobytes())
            length = spare(len(found), min_percent) * 4 // 3 + 1
            # Equal levels stay in the order of the hashes.
            first = found[np.argsort(shared.value[_slots(found)], kind="stable")[:length]]
            rows.append((*np.frombuffer(key, dtype="int64").tolist(), len(found), shared_at_least(len(found), min_percent),
                         first.view("int64")))
        return pd.DataFrame(rows, columns=["key0", "key1", "size", "needed", "first"])

    return texts.withColumn("print", of("text")).select(
        "doc_id", "text_hash", "print.*", F.monotonically_increasing_id().alias("row"))


def _islands(postings: DataFrame) -> DataFrame:
    """(node, island) of the sets that share enough of their first shingles with others to have a partner.

    Of the ``n`` shingles that a set shares, a partner has at least ``needed``. So the two
    still meet when each keeps only its ``n - needed + 1`` rarest, which leaves out the
    passages that many otherwise different texts have in common.
    """
    dealt = postings.repartition("shingle")
    lists = dealt.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(dealt.join(lists, "shingle"), "shared")
    of_node = Window.partitionBy("node")
    rarest = shared.withColumn("kept", F.count(F.lit(1)).over(of_node) - F.col("needed")).withColumn(
        "place", F.row_number().over(of_node.orderBy("n", "shingle"))).where("place <= kept + 1 AND kept >= 0")
    kept = materialize(rarest.select("node", "shingle"), "rarest")
    first = kept.groupBy("shingle").agg(F.min("node").alias("b"))
    links = kept.join(first, "shingle").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    return connected_components(materialize(links, "island-links")).withColumnRenamed("component", "island")


def spanning_links(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs of ``min_percent`` similarity or more would.

    A set is compared with all others at once, through the sorted shingles of all sets.
    Sets are taken until only the largest component holds sets not yet taken: a link
    still missing would have an end outside it.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    label, taken, links = np.arange(len(sets)), np.zeros(len(sets), dtype=bool), []
    while True:
        largest = np.bincount(label).argmax()
        left = np.flatnonzero(~taken & (label != largest))
        if not len(left):
            return links
        x = left[0]
        taken[x] = True
        starts = np.searchsorted(shingles, sets[x])
        runs = np.searchsorted(shingles, sets[x], side="right") - starts
        at = np.repeat(starts - np.r_[0, np.cumsum(runs)[:-1]], runs) + np.arange(runs.sum())
        both = np.bincount(owners[at], minlength=len(sets))
        near = np.flatnonzero((100 * both >= min_percent * (sizes + sizes[x] - both)) & (label != label[x]))
        for y in near:
            if label[y] != label[x]:
                links.append((int(x), int(y)))
                label[label == label[y]] = label[x]


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The runs of equal ``key`` in sorted batches, one by one."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        edges = np.flatnonzero(np.diff(rows[key].to_numpy())) + 1
        starts = [0, *edges.tolist()]
        for start, end in zip(starts, edges.tolist()):
            yield rows.iloc[start:end]
        held = rows.iloc[starts[-1]:]
    if held is not None and len(held):
        yield held


def _sets(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(s, dtype="uint64") for s in rows["shingles"]]


def _joined(members: DataFrame, bound: int, min_percent: int) -> DataFrame:
    """Links (a, b) inside every region that has an open document.

    A region over ``bound`` is joined in blocks: each block of its open documents meets
    each block of all its documents.
    """
    sizes = members.groupBy("region").agg(
        F.ceil(F.sum("size") / bound).alias("blocks"), F.ceil(F.sum(F.expr("if(open, size, 0)")) / bound).alias("open_blocks"))
    spread = members.join(sizes.where("open_blocks > 0"), "region").withColumn("h", F.xxhash64("node"))
    own, own_open = F.pmod("h", "blocks") + 1, F.pmod("h", "open_blocks") + 1
    everywhere = F.transform(F.sequence(F.lit(1), "open_blocks"), lambda a: F.concat_ws("/", a, own))
    opened = F.transform(F.sequence(F.lit(1), "blocks"), lambda b: F.concat_ws("/", own_open, b))
    cells = F.when(F.col("open"), F.array_union(everywhere, opened)).otherwise(everywhere)
    dealt = spread.select("region", "node", "shingles", F.explode(cells).alias("cell")).select(
        F.xxhash64("region", "cell").alias("cell"), "node", "shingles")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, "cell"):
            rows = rows.drop_duplicates("node")
            if len(rows) > 1:
                nodes = rows["node"].to_numpy("int64")
                found = np.array(spanning_links(_sets(rows), min_percent), dtype="int64").reshape(-1, 2)
                yield pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(linked, "a long, b long")


def _measured(members: DataFrame, level: int, bound: int, min_percent: int) -> DataFrame:
    """``members`` with their nearest pivot (home), the pivots in their window and those they link to.

    The pivots of a region go to each of its blocks, ahead of the documents there.
    """
    reach = 2 * (100 - min_percent) / 100 + 1e-9
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum("size") / bound).alias("blocks"))
    rows = members.join(sizes, "region").withColumn("h", F.xxhash64(F.lit(level), "node"))
    pivots = rows.where(F.pmod("h", "n") < PIVOTS).withColumn("block", F.explode(F.sequence(F.lit(1), "blocks")))
    columns = ["region", "node", "open", "size", "shingles"]
    both = pivots.select(F.xxhash64("region", "block").alias("cell"), F.lit(0).alias("turn"), *columns).union(
        rows.select(F.xxhash64("region", F.pmod(F.shiftright("h", 8), "blocks") + 1), F.lit(1), *columns))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, "cell"):
            first = group[group["turn"] == 0]
            rows = group[group["turn"] == 1].copy()
            names = first["node"].to_numpy("int64")
            pivots = _sets(first)
            homes, windows, links = [], [], []
            for found in _sets(rows):
                both = np.array([np.isin(found, p, assume_unique=True).sum() for p in pivots])
                union = np.array([len(found) + len(p) for p in pivots]) - both
                apart = 1 - both / union if len(pivots) else np.array([])
                homes.append(int(names[apart.argmin()]) if len(pivots) else 0)
                windows.append(names[apart <= apart.min(initial=1) + reach] if len(pivots) else np.array([0]))
                links.append(names[100 * both >= min_percent * union] if len(pivots) else names)
            if homes:
                yield rows.assign(home=homes, windows=pd.Series(windows, rows.index, dtype=object),
                                  links=pd.Series(links, rows.index, dtype=object)).drop(columns=["cell", "turn"])

    return both.repartition("cell").sortWithinPartitions("cell", "turn").mapInPandas(
        measure, "region long, node long, open boolean, size long, shingles binary, home long, windows array<long>, "
                 "links array<long>")


def region_links(members: DataFrame, bound: int = REGION_SHINGLES, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links (a, b) that connect all ``node`` whose sets are similar enough and stand in the same ``region``.

    A region is cut up where that at least halves it; otherwise its pivots don't tell
    its documents apart, and it is joined in blocks.
    """
    members, found, level = members.withColumn("open", F.lit(True)), None, 0
    while True:
        sizes = members.groupBy("region").agg(F.sum("size").alias("total"))
        large = materialize(sizes.where(F.col("total") > bound), "large")
        links = _joined(members.join(large, "region", "left_anti"), bound, min_percent)
        found = materialize(found.union(links) if found else links, "links")
        if large.isEmpty():
            return found
        level += 1
        measured = materialize(_measured(members.join(large.select("region"), "region"), level, bound, min_percent), "measured")
        found = materialize(found.union(measured.select(F.col("node").alias("a"), F.explode("links").alias("b"))), "links")
        labelled = measured.join(connected_components(found), "node", "left")
        main = labelled.where("component IS NOT NULL").groupBy("region", "component").count().groupBy("region").agg(
            F.max_by("component", "count").alias("main"))
        placed = materialize(labelled.join(main, "region", "left").select(
            "region", "node", "size", "shingles", F.expr("NOT coalesce(component = main, false)").alias("open"),
            "home", "windows").withColumn("pivots", F.expr("if(open, windows, array(home))")), "placed")
        parts = placed.select("region", "size", F.explode("pivots").alias("pivot")).groupBy("region", "pivot").agg(
            F.sum("size").alias("part")).groupBy("region").agg(F.max("part").alias("largest"))
        halved = materialize(parts.join(large, "region").where("2 * largest <= total").select("region"), "halved")
        found = materialize(found.union(_joined(placed.join(halved, "region", "left_anti"), bound, min_percent)), "links")
        members = materialize(placed.join(halved, "region").withColumn("pivot", F.explode("pivots")).select(
            F.xxhash64("region", "pivot").alias("region"), "node", "size", "shingles", "open"), "regions")


def _picked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose text_hash may stand among the ``hash`` of ``wanted``.

    A bit table saves shuffling the other texts; the few that pass by chance find no
    partner in the join that follows.
    """
    slot = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    cells = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype="int64")
    table[cells["cell"].to_numpy("int64")] = cells["bits"].to_numpy("int64")
    shared = texts.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        slots = hashes.to_numpy("int64").view("uint64") >> np.uint64(64 - TABLE_BITS)
        return pd.Series((shared.value.view("uint64")[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1)

    return texts.where(listed("text_hash"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      bound: int = REGION_SHINGLES) -> DataFrame:
    """One row per document: doc_id, ``n_shingles`` (distinct ones) and ``component_id``.

    Documents are linked when their shared shingles are at least ``min_percent`` of those
    in either. The component is the smallest doc_id that a chain of links reaches, the
    document's own included. A null, empty or blank text has no shingles and no links.
    Repeated rows stay. Where no document of a component has an id, the component is null.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    prints = materialize(_prints(texts, shingle_levels(texts, shingle_words), shingle_words, min_percent), "prints")
    # Equal sets are one node, named by one of its rows.
    nodes = materialize(prints.where("size > 0").groupBy("key0", "key1").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("lowest")), "nodes")
    named = prints.join(nodes.select(F.col("node").alias("row")), "row")
    islands = materialize(_islands(named.select(
        F.col("row").alias("node"), "needed", F.explode("first").alias("shingle"))), "islands")

    @F.pandas_udf("binary")
    def whole_set(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, shingle_words).tobytes() for text in column])

    wanted = materialize(prints.select(F.col("row").alias("node"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"),
                                       "size").join(islands, "node"), "wanted")
    members = _picked(texts, wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select(
        F.col("island").alias("region"), "node", "size", whole_set("text").alias("shingles"))
    groups = connected_components(region_links(materialize(members, "sets"), bound, min_percent))
    placed = materialize(nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = placed.join(lowest, "component").select("key0", "key1", "component_id")
    return prints.where("size > 0").join(found, ["key0", "key1"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id").union(
        prints.where("size = 0").select("doc_id", "size", "doc_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(read(spark, root, "documents"))
