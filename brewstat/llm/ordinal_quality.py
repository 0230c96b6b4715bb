"""Graded text quality by ordinal regression on hashed words.

Ratings are grades 0, 1, ... K. A cumulative-link model gives every text one score,
the sum of its words' weights, and cuts the score by ordered thresholds:
P(grade > k) = sigmoid(score - threshold k). All grades share the weights, so rare
grades learn from the frequent ones. The weights are fitted by maximum likelihood
on a bounded sample of rated documents, and every document is then scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import read

# Weights are kept for this many hash values of words.
BUCKETS = 1 << 18
# Most rated documents that the model is fitted on.
FIT_ROWS = 12_000
# Words of fewer rated documents get no weight: they could only be learnt by heart.
MIN_RATED = 20
# A text is kept if it reaches the top grade with at least this probability.
MIN_TOP_PROBABILITY = 0.5

# Lower-cased words of the text, and what stands between words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MARKS = bytes(32 if c >= 128 or chr(c).isalnum() else c for c in range(256))
_CAPITALS = bytes(range(65, 91))


def word_buckets(text: bytes | None) -> np.ndarray:
    """Hash buckets of the distinct words and runs of punctuation in the whole text.

    The share of distinct words and the share of capital letters, in tenths, count as a
    word each. A text without words has no buckets.
    """
    words = text.translate(_WORDS).split() if text else []
    if not words:
        return np.array([], dtype="int64")
    found = {*words, *text.translate(_MARKS).split()}
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    found |= {b" distinct %d" % (10 * len(set(words)) // len(words)), b" capitals %d" % (10 * capitals // len(text))}
    return np.unique(np.array([xxhash.xxh32_intdigest(w) for w in found], dtype="int64") % BUCKETS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class CumulativeLink:
    """Word weights and ascending thresholds, one for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum())

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and each k (columns)."""
        return sigmoid(scores[:, None] - self.thresholds)


def fit(texts: list[np.ndarray], grades: np.ndarray, rounds: int = 150, rate: float = 0.02,
        penalty: float = 1e-3, min_rated: int = MIN_RATED) -> CumulativeLink:
    """Maximum-likelihood cumulative-link model of ``grades`` on hashed words, by Adam.

    Thresholds are a first value and positive steps, so they stay ordered. Grades that
    never occur leave their thresholds together.
    """
    top = int(grades.max()) if len(grades) else 1
    counts = np.array([len(t) for t in texts], dtype="int64")
    rows = np.repeat(np.arange(len(texts), dtype="int32"), counts)
    words = np.concatenate(texts) if len(texts) else np.array([], dtype="int32")
    known = np.bincount(words, minlength=BUCKETS)[words] >= min_rated
    rows, words = rows[known], words[known]
    # Used buckets, then the first threshold and the logarithms of the steps to the next ones.
    used, at = np.unique(words, return_inverse=True)
    at = at.astype("int32")
    above = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log(1 / above - 1)
    params = np.concatenate((np.zeros(len(used)), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        weights, steps = params[:len(used)], np.exp(params[len(used) + 1:])
        thresholds = params[len(used)] + np.concatenate(([0.0], np.cumsum(steps)))
        score = np.bincount(rows, weights[at], minlength=len(texts))
        tails = np.column_stack((np.ones(len(texts)), sigmoid(score[:, None] - thresholds), np.zeros(len(texts))))
        i = np.arange(len(texts))
        upper, lower = tails[i, grades], tails[i, grades + 1]  # P(grade) is their difference
        inside = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        d_score = (d_lower - d_upper) / max(1, len(texts))  # of the mean negative log-likelihood
        d_cuts = np.bincount(grades, d_upper, minlength=top + 1)[1:] - np.bincount(grades, d_lower, minlength=top + 1)[:-1]
        d_cuts = d_cuts / max(1, len(texts))
        later = np.cumsum(d_cuts[::-1])[::-1]
        slope = np.concatenate((np.bincount(at, d_score[rows], minlength=len(used)) + penalty * weights,
                                later[:1], later[1:] * steps))
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(BUCKETS)
    out[used] = params[:len(used)]
    steps = np.exp(params[len(used) + 1:])
    return CumulativeLink(out.astype("float32"), params[len(used)] + np.concatenate(([0.0], np.cumsum(steps))))


def bucketed(text: Column) -> Column:
    """:func:`word_buckets` of a binary column, as the bytes of 32-bit numbers."""
    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([word_buckets(t).astype("int32").tobytes() for t in texts], dtype=object)

    return buckets(text)


def fitted(docs: DataFrame, ratings: DataFrame, fit_rows: int = FIT_ROWS) -> CumulativeLink:
    """The model from ``ratings`` (doc_id, grade) of the documents, at most ``fit_rows`` of them.

    The sample is the same for the same ratings: those whose id hashes lowest. A document
    rated more than once counts with its lowest grade.
    """
    sample = ratings.where("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "grade", bucketed(F.col("text").cast("binary")).alias("buckets")).toPandas()
    rows = rows.sort_values(["doc_id", "buckets"])
    return fit([np.frombuffer(b, dtype="int32") for b in rows["buckets"]], rows["grade"].to_numpy("int64"))


def graded(docs: DataFrame, model: CumulativeLink, min_top: float = MIN_TOP_PROBABILITY) -> DataFrame:
    """One row per document: doc_id, ``score``, ``tails``, ``expected_grade``, ``top_probability`` and ``kept``.

    ``tails`` holds P(grade > k) for k = 0, 1, ...; the expected grade is their sum and
    the last is the probability of the top grade. Null and empty texts score 0 like a text
    of unknown words, and are not kept, as there is nothing to keep. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(word_buckets(t)) for t in texts], dtype="float64")

    def tail(cut: float) -> Column:
        return 1 / (1 + F.exp(F.lit(float(cut)) - F.col("score")))

    scored = docs.select("doc_id", F.length(F.trim(F.coalesce("text", F.lit("")))).alias("n"),
                         score(F.col("text").cast("binary")).alias("score"))
    tails = scored.withColumn("tails", F.array(*[tail(cut) for cut in model.thresholds]))
    return tails.select(
        "doc_id", "score", "tails", F.aggregate("tails", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"),
        F.element_at("tails", -1).alias("top_probability"),
        ((F.element_at("tails", -1) >= min_top) & (F.col("n") > 0)).alias("kept"))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades from yes-no labels: 0 for toxic texts, 1 for clean text of low quality, 2 for clean good text."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        F.col("quality") == 1, 2).alias("grade"))


def graded_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and probability of the top grade of every document."""
    docs = read(spark, root, "documents")
    return graded(docs, fitted(docs, grades_of(read(spark, root, "labels"))))
