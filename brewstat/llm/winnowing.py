"""Benchmark decontamination by winnowing.

Test items and documents are cut into runs of ``SPAN`` words. Of the hashes of the
five-word grams in each run only the smallest is a fingerprint. Equal runs choose
equal fingerprints, so every shared run of ``SPAN`` words shows up as a shared
fingerprint. Items shorter than ``SPAN`` are single runs and are looked up by the
hash of their whole length.

Fingerprints of all test items go into a bit table of fixed size, which every task
gets. Where a document has a fingerprint that is set there, the match is extended:
the runs around it are joined with the runs of the items, word by word. The bit
table only saves work: a chance hit finds no equal run and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstat.llm.tables import carrying, read, unpacked
from brewstat.session import materialize

SPAN = 10
GRAM = 5
# Size of the bit table: 2**26 bits are 8 MB, whatever the number of test items.
TABLE_BITS = 26

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_STEPS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(SPAN)], dtype="uint64")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_FOLDED).split() if text else []


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, dtype="uint64")
    for k in range(size):
        total += words[k:k + n] * _STEPS[k]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def chosen(hashes: np.ndarray, window: int) -> np.ndarray:
    """Mask of the hashes that are the smallest in one of the windows that cover them."""
    n = len(hashes) - window + 1
    mask = np.zeros(len(hashes), dtype=bool)
    if n > 0:
        lowest = hashes[:n].copy()
        for k in range(1, window):
            np.minimum(lowest, hashes[k:k + n], out=lowest)
        for k in range(window):
            mask[k:k + n] |= hashes[k:k + n] == lowest
    return mask


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype="uint64")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype("int64")


def item_runs(items: DataFrame) -> DataFrame:
    """(item_id, run, size, slots): every run of ``SPAN`` words of each item and the table slots of its fingerprints."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                if not words:
                    continue
                size = min(SPAN, len(words))
                hashes = _word_hashes(words)
                for at in range(len(words) - size + 1):
                    run = hashes[at:at + size]
                    if size == SPAN:
                        grams = gram_hashes(run, GRAM)
                        run = grams[chosen(grams, SPAN - GRAM + 1)]
                    else:
                        run = gram_hashes(run, size)
                    rows.append((item, b" ".join(words[at:at + size]).decode(), size, _slots(run).tolist()))
            yield pd.DataFrame(rows, columns=["item_id", "run", "size", "slots"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).mapInPandas(
        cut, "item_id string, run string, size int, slots array<long>")


def bit_table(runs: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The bit table over all fingerprints, and the item lengths below ``SPAN`` that occur.

    At most 2**TABLE_BITS bits reach the driver, as 64-bit words.
    """
    cells = runs.select(F.explode("slots").alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype="int64")
    table[cells["cell"].to_numpy("int64")] = cells["bits"].to_numpy("int64")
    short = [r["size"] for r in runs.where(F.col("size") < SPAN).select("size").distinct().collect()]
    return table.view("uint8"), sorted(short)


def suspects(words: list[bytes], table: np.ndarray, short: list[int]) -> list[tuple[int, int]]:
    """(start, size) of the runs around every fingerprint of the document that is set in the table."""
    hashes = _word_hashes(words)

    def hit(grams: np.ndarray) -> np.ndarray:
        slots = _slots(grams)
        return (table[slots >> 3] >> (slots & 7).astype("uint8")) & 1 == 1

    found = [(int(at), size) for size in short for at in np.flatnonzero(hit(gram_hashes(hashes, size)))]
    grams = gram_hashes(hashes, GRAM)
    reach = SPAN - GRAM + 1
    marks = np.flatnonzero(chosen(grams, reach))
    marks = marks[hit(grams[marks])]
    starts = np.unique((marks[:, None] - np.arange(reach)).ravel())
    return found + [(int(at), SPAN) for at in starts[(starts >= 0) & (starts <= len(words) - SPAN)]]


def document_runs(docs: DataFrame, table: np.ndarray, short: list[int]) -> DataFrame:
    """doc_id, text_hash, n_words and the suspect runs (start, size, run) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast((table, short))

    @F.pandas_udf("n_words long, runs array<struct<start:int,size:int,run:string>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        bits, lengths = shared.value
        counts, runs = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            runs.append([{"start": at, "size": size, "run": b" ".join(words[at:at + size]).decode()}
                         for at, size in (suspects(words, bits, lengths) if words else [])])
        return pd.DataFrame({"n_words": counts, "runs": runs})

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scan(F.col("text").cast("binary")).alias(
        "found")).select("doc_id", "text_hash", "found.n_words", "found.runs")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit, n_items, items_sha256 and contaminated.

    A word is hit if it lies in a run that also occurs in a test item. Items are
    listed by their ids as strings, in string order. Null and empty texts, of documents
    or items, have no words and match nothing; an item without an id counts as one
    without being listed; repeated rows are judged alike.
    """
    runs = materialize(item_runs(items), "runs")
    scanned = materialize(document_runs(docs, *bit_table(runs)).withColumn("row", F.monotonically_increasing_id()),
                          "scanned")
    shared = materialize(scanned.select("row", F.inline("runs")).join(
        runs.select("run", F.coalesce("item_id", F.lit("")).alias("item_id")).distinct(), "run").select(
        "row", "start", "size", "item_id"), "shared")
    ends = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered = shared.select("row", "start", (F.col("start") + F.col("size")).alias("end"), "size").distinct().withColumn(
        "seen", F.coalesce(F.max("end").over(ends), F.lit(0))).groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit"))
    listed = shared.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = covered.join(listed, "row")
    return scanned.drop("runs").join(found, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNotNull(), F.size("items")).otherwise(0).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join(F.array_remove("items", ""), ","), F.lit("")), 256).alias("items_sha256"),
        F.col("items").isNotNull().alias("contaminated"))


def without_test_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Whole rows of the documents that share no run of words with a test item."""
    dirty = contamination(docs, items).where("contaminated").select("text_hash").distinct()
    rows = carrying(docs, text="text").select("_row", F.xxhash64("text").alias("text_hash"))
    return unpacked(rows.join(dirty, "text_hash", "left_anti"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, ten or more in a row."""
    return contamination(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_hash")
