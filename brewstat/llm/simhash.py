"""Near-duplicate documents by SimHash, found through an index over byte positions.

A fingerprint has 64 bits, eight bytes. Two fingerprints that differ in at most d
bits differ in at most d bytes, so they share at least 8 - d bytes in place. The
index posts every distinct fingerprint under each choice of that many positions with
the bytes it has there; fingerprints that meet under a posting have reached the
guaranteed count of shared bytes, and their bit distance is then verified.

Equal fingerprints are merged before the index is built. Inside a posting only the
links of a spanning forest are kept, not all pairs, so a large group of near copies
costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.components import connected_components
from brewstat.llm.tables import carrying, read, unpacked
from brewstat.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Shingle hashes whose bits are counted at once: bounds a worker's memory for any text length.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the whole text; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. Bit i is set if it is set
    in over half of the shingle hashes, repeats included. A text shorter than a
    shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(texts: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``texts`` with column ``fingerprint`` (long) in place of ``text``."""
    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in column], dtype="int64")

    return texts.withColumn("fingerprint", of(F.col(text).cast("binary"))).drop(text)


def spanning_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same codes as all pairs within ``max_bits`` would.

    Codes not yet reached are compared with one reached code after the other, and
    leave the comparison once they are reached.
    """
    links, waiting = [], codes
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            code = reached.pop()
            near = np.bitwise_count(waiting ^ code) <= max_bits
            if near.any():
                links.extend((int(code), int(x)) for x in waiting[near])
                reached.extend(waiting[near])
                waiting = waiting[~near]
    return links


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    choices = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8), 8 - max_bits)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in choices]
    postings = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias(
        "choice", "mask")).select(
        F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("posting"), "fingerprint")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"posting": [], "fingerprint": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([held, batch]) if len(held) else batch
            last = rows["posting"].to_numpy() == rows["posting"].iloc[-1]  # may go on in the next batch
            held = rows[last]
            yield _links_of(rows[~last], max_bits)
        yield _links_of(held, max_bits)

    return postings.repartition(F.col("posting")).sortWithinPartitions("posting").mapInPandas(linked, "a long, b long")


def _links_of(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links inside each run of equal ``posting``; pairs are compared at once, longer runs one by one."""
    posting, codes = rows["posting"].to_numpy("int64"), rows["fingerprint"].to_numpy("int64").view("uint64")
    starts = np.flatnonzero(np.diff(posting, prepend=posting[:1] - 1)) if len(posting) else np.array([], int)
    sizes = np.diff(starts, append=len(posting))
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + 1]) <= max_bits] if len(pairs) else pairs
    links = [np.column_stack((codes[near], codes[near + 1]))]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if found := spanning_links(codes[start:start + size], max_bits):
            links.append(np.array(found, dtype="uint64"))
    return pd.DataFrame(np.concatenate(links).view("int64"), columns=["a", "b"])


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, text_hash, fingerprint and component (a fingerprint that names the group) of every document."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    printed = materialize(fingerprints(rows, "text", shingle_words), "fingerprints")
    codes = materialize(printed.select("fingerprint").distinct(), "codes")
    linked = connected_components(materialize(near_links(codes, max_bits), "links"))
    groups = codes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    return printed.join(groups, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest doc_id among all documents that a chain of links
    reaches. Null and blank texts have fingerprint 0 and link like any other.
    Repeated rows stay and share a component. Where no document of a component has an
    id, the component is null.
    """
    rows = materialize(grouped(docs, shingle_words, max_bits), "groups")
    lowest = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(lowest, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Whole rows of one document per near-duplicate group: the one with the smallest doc_id.

    A document without an id stays only where its whole group has none. Of rows that
    repeat both id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    firsts = grouped(docs, shingle_words, max_bits).groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    rows = carrying(docs, doc_id="doc_id", text="text").select("_row", "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
    return unpacked(kept.groupBy("doc_id", "text_hash").agg(F.first("_row").alias("_row")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read(spark, root, "documents"))
