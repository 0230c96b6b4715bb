"""Quality rules whose cutoffs carry a guarantee on false rejection.

Each rule rejects documents in which one measure (symbols per word, share of
capital letters, share of repeated words) exceeds a cutoff. Labelled documents
serve as holdout: a cutoff is admitted for a stratum only if the exact binomial
tail shows, at a confidence corrected for every (stratum, rule, cutoff) tried, that
it rejects at most the allowed share of that stratum's good documents. Of the
admitted cutoffs the rule takes the one that separates the labelled documents
best, and the mildest among equals; none if every one loses more than it gains.
A stratum with too few labels to admit any cutoff keeps all its documents.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import carrying, read, unpacked
from brewstat.session import materialize

WORD_BREAK = r"[ \t-\r]+"

# Measure of each rule and the cutoffs it may take, from mild to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / n_words", (0.8, 0.5, 0.3, 0.2, 0.1)),
    "capitals": ("n_capitals / word_chars", (0.8, 0.6, 0.4, 0.3, 0.2)),
    "repetition": ("n_repeat_words / n_words", (0.45, 0.4, 0.3, 0.25, 0.2)),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measured(rows: DataFrame, text: str) -> DataFrame:
    """Add the counts that the rules use to ``rows``; a null text counts as empty.

    Repeated words are those inside a three-word window that occurs twice or more
    in the text. Windows are sorted by hash inside the row, so equal ones are
    neighbours and the cost is n log n for any text length.
    """
    rows = rows.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", WORD_BREAK), ""))
    rows = rows.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    rows = rows.withColumn("_windows", F.expr("""
        sort_array(transform(if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS hash, i AS start)))"""))
    rows = rows.withColumn("_starts", F.expr("""
        sort_array(transform(filter(_windows, (w, i) ->
            coalesce(get(_windows, i - 1).hash = w.hash, false) OR coalesce(get(_windows, i + 1).hash = w.hash, false)),
            w -> w.start))"""))
    return rows.select(
        *[c for c in rows.columns if c not in ("_text", "_words", "_lines", "_windows", "_starts")],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(_starts, (s, i) -> least(3, coalesce(get(_starts, i + 1) - s, 3))),
                  0L, (total, n) -> total + n)""").alias("n_repeat_words"),
    ).withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by 7 so that it is exact to about 12 digits for every n."""
    z = n + 8.0
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    shift = n + 1.0
    for k in range(2, 8):
        shift = shift * (n + float(k))
    return series - F.log(shift)


def binomial_tail(n: str, k: str, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), from columns ``n`` and ``k``; 1 where k is at or above the mean.

    The terms fall off from k downwards, like a bell curve of width sqrt(n p), so
    the sum stops where they no longer change a double.
    """
    n_, k_ = F.col(n).cast("double"), F.col(k).cast("double")
    first = log_factorial(n_) - log_factorial(k_) - log_factorial(n_ - k_) + k_ * F.log(F.lit(p)) + (
        n_ - k_) * F.log(F.lit(1 - p))
    total = F.aggregate(
        F.sequence(F.lit(0), F.least(k_, F.ceil(60 + 12 * F.sqrt(n_ * p))).cast("int")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k_ - i) / (n_ - k_ + i + 1) * ((1 - p) / p)).alias("term"),
            (s["sum"] + s["term"] * (k_ - i) / (n_ - k_ + i + 1) * ((1 - p) / p)).alias("sum")),
        lambda s: s["sum"])
    return F.when(k_ >= n_ * p, F.lit(1.0)).otherwise(F.exp(first) * total)


def stratum(lang: str, strata: Sequence[str]) -> Column:
    """The language if it is one of the declared strata, else ``other``."""
    return F.when(F.col(lang).isin(list(strata)), F.col(lang)).otherwise(F.lit("other"))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, strata: Sequence[str], max_false_rejection: float = 0.05,
                      error: float = 0.05, false_cost: float = 5.0) -> DataFrame:
    """The cutoff of each rule per stratum: one row (stratum, one column per rule, null for none).

    ``measures`` holds doc_id, stratum and the counts; ``labels`` doc_id and quality
    (1 good, 0 bad; a document labelled both ways counts as bad, other values are
    ignored). With probability 1 - ``error`` all cutoffs together reject at most
    ``max_false_rejection`` of the good documents of every stratum. ``false_cost`` is
    how many bad documents caught make up for one good document lost; a cutoff that
    does not catch more than that is not taken.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    held = measures.where("NOT base_failed").join(known, "doc_id")
    cells = [(rule, cutoff) for rule, (_, cutoffs) in RULES.items() for cutoff in cutoffs]
    hits = [F.struct(
        F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
        F.sum(F.expr(f"int(quality = 1 AND {RULES[rule][0]} > {cutoff})")).alias("good"),
        F.sum(F.expr(f"int(quality = 0 AND {RULES[rule][0]} > {cutoff})")).alias("bad")) for rule, cutoff in cells]
    tested = held.groupBy("stratum").agg(F.sum("quality").alias("n_good"), F.array(*hits).alias("cells")).select(
        "stratum", "n_good", F.inline("cells"))
    tests = len(cells) * (len(strata) + 1)
    admitted = tested.where(binomial_tail("n_good", "good", max_false_rejection / len(RULES)) <= error / tests)
    gain = F.struct((F.col("bad") - false_cost * F.col("good")).alias("gain"), F.col("cutoff"))
    return admitted.groupBy("stratum").agg(*[
        F.max(F.when((F.col("rule") == rule) & (gain["gain"] > 0), gain))["cutoff"].alias(f"max_{rule}")
        for rule in RULES])


def with_verdict(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: no base rule and no cutoff of the row's stratum is broken.

    ``cutoffs`` has at most one row per declared stratum, so it is broadcast.
    """
    broken = F.lit(False)
    for rule, (measure, _) in RULES.items():
        broken = broken | F.coalesce(F.expr(measure) > F.col(f"max_{rule}"), F.lit(False))
    return rows.join(F.broadcast(cutoffs), "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~broken)


STRATA = ("en", "de", "fr", "es")


def judged_documents(docs: DataFrame, labels: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """One row per document: doc_id, the counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rule. Repeated rows are
    judged alike. An empty table gives an empty result; without labels only the base
    rule decides.
    """
    rows = docs.select("doc_id", "text", stratum("lang", strata).alias("stratum"))
    measures = materialize(measured(rows, "text").drop("text"), "measures")
    return with_verdict(measures, certified_cutoffs(measures, labels, strata)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "stratum")


def keep_good(docs: DataFrame, labels: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """The whole rows of the documents that :func:`judged_documents` keeps.

    Rows are written once with their counts, so texts are measured once only.
    """
    rows = carrying(docs, doc_id="doc_id", text="text", lang="lang").withColumn("stratum", stratum("lang", strata))
    rows = materialize(measured(rows.drop("lang"), "text").drop("text"), "measured")
    return unpacked(with_verdict(rows, certified_cutoffs(rows.drop("_row"), labels, strata)).where("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs certified on the labelled ones."""
    return judged_documents(read(spark, root, "documents"), read(spark, root, "labels"))
