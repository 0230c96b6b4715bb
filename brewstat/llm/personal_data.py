"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed patterns and checks.
Credentials (tokens, keys, passwords) have no fixed form. Candidates are values assigned to the
name of a secret, as in ``password = "..."``, and every other long word of letters and digits. Five
labelers vote on each: a pattern of key-like characters, a gazetteer of credential names before it,
an assignment to the name of a secret, the context of any assignment, and quotes around it. No
votes are checked by hand: expectation-maximisation estimates from the votes alone how
reliable each labeler is. The resulting probabilities train the final classifier of spans, a
logistic regression on votes and shape, which decides on every candidate.

Everything is DataFrame and SQL functions. Each text is read once; candidates stay
with their document, and only counts per vote pattern and per feature are gathered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import read
from brewstat.session import materialize

# A match starts where the last one ended or where its first run of characters starts. Possessive
# quantifiers and this start make every pattern linear in the length of the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be worth a search.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

WORD = r"(?:\G|(?<![A-Za-z0-9_]))(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+"
CREDENTIAL_NAMES = "access|api|apikey|auth|bearer|credential|key|passwd|password|private|pwd|secret|session|token"
# Names of secrets, and names that also stand before other things, where the value needs a digit.
SECRET_NAMES = "apikey|api[_ -]?key|bearer|credentials?|passphrase|passwd|password|pwd|secret|(access|private|secret)[_ -]?key|token"
OTHER_NAMES = "access|api|auth|key|private|session"
ASSIGNED = "(?i)(?<![a-z])({names})[\"'`]? ?(=|:|=>|:=) ?"
# A quoted value reaches to the closing quote. A bare one ends at white space and before the punctuation of a
# sentence; after a colon it needs a digit, as "password: none" is prose.
BARE = r"[^\s\"'`,;<>(){}\[\]]*(?<![.:!?])"
VALUE = "|".join(
    rf"(?<={ASSIGNED.format(names=names)}{quote}){digit}{value}"
    for names, needed in ((SECRET_NAMES, False), (OTHER_NAMES, True))
    for quote, value, digit in (
        ('"', r'[^"\n]++(?=")', r'(?=[^"\n]*[0-9])' if needed else ""),
        ("'", r"[^'\n]++(?=')", r"(?=[^'\n]*[0-9])" if needed else ""),
        ("", rf"(?=[^\s\"'`,;<>(){{}}\[\]=:]){BARE}", r"(?=[^\s\"'`,;]*[0-9])" if needed else r"(?:(?<== ?)|(?=[^\s\"'`,;]*[0-9]))")))
# The look at the characters just before comes first, as it rules out most places.
CREDENTIAL = rf"(?<=[=:>][ \"']{{0,2}})(?:{VALUE})|{WORD}"
IS_ASSIGNED = f"(?:{ASSIGNED.format(names=SECRET_NAMES + '|' + OTHER_NAMES)})[\"']?$"
LABELERS = {
    "pattern": r"found RLIKE '^([0-9a-f]{24,}|[0-9A-F]{24,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_]{20,})$'",
    "gazetteer": rf"before RLIKE '(?i)(^|[^a-z])({CREDENTIAL_NAMES})[^A-Za-z]{{0,6}}$'",
    "assignment": r"before RLIKE '[A-Za-z_] ?(=|:|=>) ?[\"\']?$'",
    "quotes": r"before RLIKE '[\"\'`]$' AND after RLIKE '^[\"\'`]'",
    "secret": "before RLIKE '" + IS_ASSIGNED.replace("'", "\\'") + "'",
}
# Each labeler's vote rates on true and on false credentials before any vote is seen. They count as
# PRIOR_VOTES candidates. Labelers share causes of error, so no rate is taken to be beyond the limits.
HIT_RATES, SLIP_RATES = (0.7, 0.7, 0.7, 0.7, 0.9), (0.2, 0.2, 0.2, 0.2, 0.1)
PRIOR_VOTES = 10
RATE_LIMITS = (0.05, 0.95)
ROUNDS = 40


def matches(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Replace column ``text`` by one column per pattern with all its matches.

    A match has start and end (code points, end exclusive), what was ``found`` and the
    text ``before`` and ``after`` it. Splitting the text by the pattern gives the gaps
    between matches; adding up lengths gives the places.
    """
    others = [c for c in rows.columns if c != "text"]
    parts = [column for kind, pattern in patterns.items() for column in (
        F.when(F.col("text").contains(NEEDED.get(kind, "")), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(
            f"{kind}_found"),
        F.when(F.col("text").contains(NEEDED.get(kind, "")), F.split("text", pattern)).alias(f"{kind}_gaps"))]
    return rows.select(*others, *parts).select(*others, *[F.expr(f"""
        aggregate(coalesce(sequence(1, nullif(size({kind}_found), 0)), array()),
            struct(0 AS at, cast(array() AS array<struct<start:int,end:int,found:string,before:string,after:string>>) AS spans),
            (s, i) -> struct(
                s.at + length({kind}_gaps[i - 1]) + length({kind}_found[i - 1]) AS at,
                array_append(s.spans, struct(
                    s.at + length({kind}_gaps[i - 1]) AS start,
                    s.at + length({kind}_gaps[i - 1]) + length({kind}_found[i - 1]) AS end,
                    {kind}_found[i - 1] AS found, right({kind}_gaps[i - 1], 40) AS before,
                    left({kind}_gaps[i], 4) AS after)) AS spans),
            s -> s.spans)""").alias(kind) for kind in patterns])


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    worth = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """The check that a match of a fixed pattern must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def valid_match(kind: str) -> Callable[[Column], Column]:
    return lambda match: is_valid(kind, match["found"])


def scanned(docs: DataFrame) -> DataFrame:
    """doc_id, the valid spans of each fixed kind, and the credential candidates with votes and features."""
    found = matches(docs.select("doc_id", "text"), PATTERNS | {"candidate": CREDENTIAL})
    fixed = [F.transform(F.filter(kind, valid_match(kind)), lambda m: F.struct(m["start"], m["end"])).alias(kind)
             for kind in PATTERNS]
    votes = ", ".join("int(" + rule.replace("found", "c.found").replace("before", "c.before").replace(
        "after", "c.after") + ")" for rule in LABELERS.values())
    shapes = """
        concat('length ', least(8, length(c.found) div 8)),
        concat('digits ', 10 * length(regexp_replace(c.found, '[^0-9]', '')) div length(c.found)),
        concat('capitals ', 10 * length(regexp_replace(c.found, '[^A-Z]', '')) div length(c.found))"""
    candidates = F.expr(f"transform(candidate, c -> struct(c.start, c.end, array({votes}) AS votes, array({shapes}) AS shape))")
    return found.select("doc_id", *fixed, candidates.alias("candidates"))


def reliabilities(candidates: DataFrame) -> DataFrame:
    """One row: the share of true credentials and each labeler's vote rates on true and on false ones.

    Expectation-maximisation over the counts of vote patterns, at most 2 to the number of
    labelers. Labelers are taken to err independently and to start better than chance.
    """
    patterns = candidates.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n")).agg(
        F.collect_list(F.struct("votes", "n")).alias("patterns"))
    every = ", ".join(str(i) for i in range(len(LABELERS)))
    hits, slips = (f"array({', '.join(f'{rate}D' for rate in rates)})" for rates in (HIT_RATES, SLIP_RATES))
    rate = "greatest({}D, least({}D, ({{}} + {} * {{}}[l]) / ({{}} + {})))".format(*RATE_LIMITS, PRIOR_VOTES, PRIOR_VOTES)
    total = "aggregate(transform(judged, p -> {}), 0D, (a, b) -> a + b)"
    true, false = total.format("p.n * p.r"), total.format("p.n * (1 - p.r)")
    true_votes, false_votes = total.format("p.n * p.r * p.votes[l]"), total.format("p.n * (1 - p.r) * p.votes[l]")
    return patterns.select(F.expr(f"""
        aggregate(sequence(1, {ROUNDS}),
            struct(0.5D AS share, {hits} AS hit, {slips} AS slip),
            (s, round) -> transform(
                array(transform(patterns, p -> struct(p.votes AS votes, p.n AS n, {posterior("s", "p.votes")} AS r))),
                judged -> struct(
                    ({true} + 1) / ({true} + {false} + 2) AS share,
                    transform(array({every}), l -> {rate.format(true_votes, hits, true)}) AS hit,
                    transform(array({every}), l -> {rate.format(false_votes, slips, false)}) AS slip))[0])""").alias("rates"))


def posterior(rates: str, votes: str) -> str:
    """SQL for the probability of a true credential, given ``rates`` and an array of votes."""
    return f"""1 / (1 + exp(-aggregate(
        transform({votes}, (v, l) -> if(v = 1, ln({rates}.hit[l] / {rates}.slip[l]),
                                               ln((1 - {rates}.hit[l]) / (1 - {rates}.slip[l])))),
        ln({rates}.share / (1 - {rates}.share)), (a, b) -> a + b)))"""


FEATURES = "concat(transform(votes, (v, l) -> concat('vote ', l, ' ', v)), shape)"


def classifier(candidates: DataFrame) -> tuple[dict[str, float], float]:
    """The weight of every feature and the bias of a logistic regression; a positive sum means a credential.

    It learns from the probabilities that the votes give: candidates that agree in all features
    count as one true and one false example, weighted by number and probability. Features take
    a fixed number of values, under a hundred, so examples and model are bounded.
    """
    groups = candidates.groupBy("votes", "shape").agg(F.count(F.lit(1)).alias("n"))
    judged = groups.join(F.broadcast(reliabilities(candidates))).withColumn("r", F.expr(posterior("rates", "votes")))
    examples = materialize(judged.select(F.expr(FEATURES).alias("found"), F.expr(
        "inline(array(struct(1D AS label, n * r AS weight), struct(0D AS label, n * (1 - r) AS weight)))")), "examples")
    if examples.isEmpty():
        return {}, 0.0
    words, model = Pipeline(stages=[
        CountVectorizer(inputCol="found", outputCol="features", binary=True),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100, standardization=False)]).fit(examples).stages
    return dict(zip(words.vocabulary, model.coefficients.toArray().tolist())), model.intercept


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``email``, ``ip``, ``card``, ``phone`` and ``credential``.

    Each is an array of (start, end) in code points, end exclusive, in text order; matches
    of one kind do not overlap, those of different kinds may. Null and empty texts have
    no spans; repeated rows are treated alike.
    """
    rows = materialize(scanned(docs.withColumn("text", F.coalesce("text", F.lit("")))), "spans")
    weights, bias = classifier(rows.select(F.inline("candidates")))
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.expr(
        "cast(map() AS map<string, double>)")
    score = f"""{bias}D + aggregate(transform({FEATURES.replace("votes", "c.votes").replace("shape", "c.shape")},
        f -> coalesce(weights[f], 0D)), 0D, (a, b) -> a + b)"""
    credentials = F.expr(f"transform(filter(candidates, c -> {score} > 0), c -> struct(c.start, c.end))")
    return rows.withColumn("weights", known).select("doc_id", *PATTERNS, credentials.alias("credential"))


def joined_spans(kinds: list[str]) -> Column:
    """The spans of the given kinds as ``kind:start:end``, comma-joined."""
    return F.array_join(F.concat(*[F.expr(f"transform({k}, m -> concat_ws(':', '{k}', m.start, m.end))") for k in kinds]), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    fixed = list(PATTERNS)
    return personal_spans(read(spark, root, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in fixed],
        F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans([*fixed, "credential"]).alias("spans"))
