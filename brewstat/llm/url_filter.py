"""Judging URLs by rules and, where no rule fits, by a classifier on their characters.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained on a small table of labelled URLs. Rules and classifier run as DataFrame
operations only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstat.llm.tables import read

# (verdict, host and path): holds for the host and its subdomains where the path starts like this.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Invented URLs, typical of what a crawl should leave out or take in.
BLOCKED = """
    www.casino-royal.test/en/510  m.best-casino.test/de/7  online-casino-win.test/en/3320.html  www.win-big.test/jackpot
    blog.poker-win.test/join  free-betting.test/en/61/  www.sports-bets.test/odds  m.bets-today.test/fr/18  lotto-win.test/free
    www.cheaper-pills.test/en/2109  pills-online.test/buy-cheap  m.cheap-meds.test/de/44.html  blog.diet-pills.test/es/802
    adult-videos.test/watch  www.adult-dating.test/en/95/  m.xxx-adult.test/live  adult-cams.test/fr/1300  free-spins.test/casino
    ads-server.test/en/700  www.track-ads.test/pixel  m.adserver-tracking.test/de/3104  blog.ads-click.test/track  www.clicktrack.test/ads
    www.spam-links.test/en/6  m.link-farm.test/seo  spam-seo.test/es/4401  www.spammy-farm.test/fr/90  blog.seo-farm.test/links
    free-crack.test/keygen  www.warez-free.test/en/52.html  m.quick-loans.test/cheap  payday-loans.test/de/19  cheap-watches.test/replica
"""
ALLOWED = """
    www.city-library.test/en/1201  blog.gardening.test/en/44/  news.harbour.test/de/2210.html  m.weather.test/fr/871
    www.university.test/en/9021  history.museum.test/es/310  cooking.kitchen.test/fr/1877/  www.railway.test/de/5521
    blog.astronomy.test/en/777  science.journal.test/en/6120.html  www.orchestra.test/de/93  travel.islands.test/es/4410
    health.clinic.test/en/2209/  m.theatre.test/fr/15  www.parliament.test/en/8300  docs.software.test/en/guide
    blog.photography.test/es/640  www.school.test/fr/7210  nature.park.test/de/3001/
    sports.club.test/en/results  books.reading.test/en/12  m.painting.test/de/777.html  www.bakery.test/fr/2020  maps.test/es/9
"""
GRAMS = (3, 4)
HASHED = 1 << 14


def parted(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null and for a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule, as (verdict, rule), that fits columns ``host`` and ``path``; else null."""
    def choose(later: Column, rule: tuple[str, str]) -> Column:
        name, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + path)
        return F.when(fits, F.struct(F.lit(rule[0]).alias("verdict"), F.lit(rule[1]).alias("rule"))).otherwise(later)

    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return reduce(choose, sorted(rules, key=lambda rule: len(rule[1])), none)


def with_characters(urls: DataFrame) -> DataFrame:
    """Add the characters of ``host`` and ``path``, digits as one sign and the ends of both marked."""
    return urls.withColumn("characters", F.split(F.regexp_replace(
        F.concat(F.lit("^"), F.col("host"), F.lit("$"), F.col("path")), "[0-9]+", "0"), ""))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: host, path and ``label``, 1 for URLs to block."""
    rows = [(url.partition("/")[0], "/" + url.partition("/")[2], label)
            for label, urls in ((1.0, BLOCKED), (0.0, ALLOWED)) for url in urls.split()]
    return spark.createDataFrame(rows, "host string, path string, label double")


def trained(urls: DataFrame) -> PipelineModel:
    """Fit the classifier on ``urls`` (host, path, label); it blocks from a probability of 0.7, so not without a sign."""
    stages = [step for n in GRAMS for step in (
        NGram(n=n, inputCol="characters", outputCol=f"grams{n}"),
        HashingTF(numFeatures=HASHED, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"))]
    stages += [VectorAssembler(inputCols=[f"hashed{n}" for n in GRAMS], outputCol="features"),
               LogisticRegression(regParam=0.002, maxIter=30, standardization=False, threshold=0.7)]
    return Pipeline(stages=stages).fit(with_characters(urls).coalesce(1))


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, ``rule`` (null if none fits) and ``verdict``.

    The longest rule that fits decides, else the classifier. A URL without a host has
    nothing to be blocked for and is allowed. Repeated rows are judged alike.
    """
    host, path = parted(F.col("url"))
    rows = with_characters(pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path")))
    scored = trained(labelled).transform(rows.withColumn("found", longest_rule(rules)))
    guess = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", guess).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged_urls(read(spark, root, "pages"), labelled_urls(spark))
