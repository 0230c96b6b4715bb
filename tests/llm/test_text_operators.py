"""The text operators against brute force, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brewstat.llm import (
    html_text, line_spread, mixing, ordinal_quality, personal_data, quality_rules, sharding, simhash, url_filter,
    winnowing,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("a", "b", "c")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def random_text(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(1)
    words = ["a", "Bc", "d#", "ééé", "$|", "x"]
    texts = [None, "", " \t\n ", "one", "one two", "a a a a", "l\nl\n\n \nl", "a\xa0b c"] + [
        random_text(rng, words, n).replace(" x", "\nx") for n in (3, 7, 20, 400)]

    def brute(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        covered = {j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.judged_documents(documents(spark, texts), labels).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept != r.base_failed


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 5, 60, 1000) for k in (0, 1, 3, 12) if k <= n]
    rows = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality_rules.binomial_tail("n", "k", 0.02).alias("p"))
    for n, k, p in rows.collect():
        exact = sum(math.comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1))
        assert math.isclose(p, exact, rel_tol=1e-8) if k < 0.02 * n else p == 1.0


def test_quality_cutoffs_reject_symbols_only_where_certified(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good + " ###" * (40 * (i % 4 == 0)), "en" if i < 3000 else "de", "a", 0) for i in range(3040)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_rules.keep_good(docs.withColumn("kept", F.lit(0)), labels).collect()}
    assert kept == {i for i in range(3040) if i % 4 or i >= 3000}  # 30 good German texts certify nothing


def test_no_cutoff_is_taken_that_loses_more_than_it_gains(spark):
    # 10,000 good documents, 100 of them repetitive, and 3 or 600 repetitive bad ones.
    for n_bad, taken in ((3, False), (600, True)):
        rows = spark.range(10000 + n_bad).selectExpr(
            "id AS doc_id", "'en' AS stratum", "100 AS n_words", "500 AS word_chars", "0 AS n_symbols", "0 AS n_capitals",
            "if(id < 100 OR id >= 10000, 48, 0) AS n_repeat_words", "false AS base_failed")
        cutoffs = quality_rules.certified_cutoffs(rows, rows.selectExpr("doc_id", "int(doc_id < 10000) AS quality"), ("en",))
        assert [r.max_repetition is not None for r in cutoffs.collect()] == [taken]


def test_shards_hold_equal_texts_and_equal_bytes(spark):
    rng = random.Random(2)
    texts = [None, None, "", "same", "same"] + ["x" * rng.randrange(1, 500) + str(i) for i in range(500)]
    rows = sharding.sharded_documents(documents(spark, texts), 4).collect()
    by_text, shards = {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert r["size"] == len(data) + 1 and r.text_crc32 == (None if texts[r.doc_id] is None else zlib.crc32(data))
        by_text.setdefault(texts[r.doc_id], set()).add(r.shard)
        shards.setdefault(r.shard, []).append(r)
    assert all(len(s) == 1 for s in by_text.values()) and sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) < 20
    assert sharding.sharded_documents(documents(spark, texts).limit(0)).count() == 0


def test_differencing_beats_the_largest_piece():
    sizes = [8, 7, 6, 5, 4]
    shard = sharding.balanced(sizes, 2)
    sums = [sum(s for s, at in zip(sizes, shard) if at == k) for k in (0, 1)]
    assert sorted(sums) == [14, 16] and sharding.balanced([], 3) == [] and len(set(sharding.balanced([5, 5, 5], 3))) == 3


def test_page_text_keeps_the_article_only():
    page = """<!DOCTYPE html><title>T</title><script>var t="</p>";</script><nav><a>Home</a></nav><div class="ad">Buy</div>
        <article><h1>Head &amp; line</h1><p>Long   <b>bold<br>text %s<p>ok<aside>Note</aside><section id="comments"><p>First!
        </section></article><form><p>Sign up</form><footer>&copy; me</footer>""" % ("word " * 40)
    assert html_text.main_text(page) == "Head & line\n\nLong bold text " + ("word " * 40).strip() + "\n\nok"
    for broken in (None, "", "<!--", "<![x", "<p", "</", "<div " * 5000, "<!--" * 5000, "<script>x"):
        assert html_text.main_text(broken) == ""
    assert html_text.main_text("plain &lt; text") == "plain < text"


def test_page_text_survives_wrappers_named_like_furniture():
    text = "<p>" + "word " * 40
    want = ("word " * 40).strip()
    side = '<div class="sidebar"><p>Other</div>'
    for name in ("content-sidebar-wrap", "no-sidebar", "has-comments"):
        assert html_text.main_text(f'<div class="{name}"><main>{text}</main>{side}</div>') == want
        assert html_text.main_text(f'<div class="{name}"><div>{text}</div>{side}</div>') == want
    comments = f'<ol class="comments"><li><article class="comment">{text * 3}</article></ol>'
    assert html_text.main_text(f"<article>{text}</article>{comments}") == want


def test_page_text_keeps_what_stands_beside_the_main_block():
    block = "".join(f"<p>{i} {'word ' * 40}" for i in range(20))
    text = html_text.main_text(f"<body><h1>Title</h1><p>Lead</p><div>{block}</div><section>{'end ' * 50}</section></body>")
    assert text.startswith("Title\n\nLead\n\n0 word") and text.endswith("end end") and text.count("\n\n") == 22
    assert html_text.main_text(f"<body><h1>Title</h1><p>Lead</p><div>{block}</div></body>").startswith("Title\n\nLead\n\n0 word")
    articles = html_text.main_text(f"<article><p>{'one ' * 60}</article><article><p>{'two ' * 40}</article>")
    assert articles.count("one") == 60 and articles.count("two") == 40


@pytest.mark.parametrize("weights", [{"a": 5, "b": 2, None: 1}, {f"s{i:02}": 1 for i in range(20)},
                                     {"a": 1000003, "b": 77777, "c": 77776, "d": 4001, None: 300007}])
def test_mix_stays_within_one_block_of_its_weights(spark, weights):
    shares = spark.createDataFrame(list(weights.items()), "lane string, share long")
    periods = 31  # a million rows in blocks of 64
    order = mixing.schedule(spark.range(periods).withColumnRenamed("id", "period"), shares).orderBy("slot").collect()
    assert [r.slot for r in order] == list(range(periods * mixing.PERIOD))
    had, total = dict.fromkeys(weights, 0), sum(weights.values())
    for r in order:
        assert r.block == had[r.lane]
        had[r.lane] += 1
        assert all(abs(had[lane] * total - (r.slot + 1) * w) < total for lane, w in weights.items())


def test_a_later_period_is_dealt_alike_without_the_earlier_ones(spark):
    shares = spark.createDataFrame([("a", 31), ("b", 17), ("c", 5)], "lane string, share long")
    periods = spark.range(6).withColumnRenamed("id", "period")
    late = [tuple(r) for r in mixing.schedule(periods.where("period = 5"), shares).orderBy("slot").collect()]
    assert late == [tuple(r) for r in mixing.schedule(periods, shares).orderBy("slot").collect()][5 * mixing.PERIOD:]


def test_every_document_has_its_place_in_the_mix(spark):
    docs = documents(spark, ["x"] * 3000, ("a", "a", "a", "b", None))
    rows = mixing.mixed_documents(docs).collect()
    assert len({r.position for r in rows}) == 3000 and all(r.release <= r.slot < r.deadline for r in rows)
    ordered = mixing.in_mixed_order(docs.withColumn("lane", F.lit(1)))
    assert ordered.columns == [*docs.columns, "lane"]
    assert [r.source for r in ordered.collect()] == [r.source for r in sorted(rows, key=lambda r: r.position)]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_keep_the_order_of_their_input(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(400)]).repartition(7).orderBy(F.crc32("text"))
    docs.write.option("maxRecordsPerFile", 30).parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    rows = sharding.assign_shards(stored).collect()
    ordered = [r.text for r in sorted(rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered, key=lambda t: zlib.crc32(t.encode())) and len(ordered) == 400
    assert len({r.position for r in sharding.assign_shards(docs).collect()}) == 400  # rows that no file holds


def test_mix_gives_each_of_many_small_sources_its_weight(spark):
    sizes = {f"small{i}": 4 for i in range(300)} | {f"medium{i}": 9 for i in range(40)} | {"large": 3600}
    docs = documents(spark, ["x"] * sum(sizes.values())).drop("source").join(
        spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))],
                              "doc_id long, source string"), "doc_id")
    rows = sorted(mixing.mixed_documents(docs).collect(), key=lambda r: r.position)
    assert len({r.position for r in rows}) == len(rows) == sum(sizes.values())
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert {r.source for r in rows if r.lane} == {"large"}
    start = [r.source for r in rows[:780]]  # the weights, the roots of the sizes, add up to 780
    for source, n in sizes.items():
        assert abs(start.count(source) - n**0.5) <= (64 if source == "large" else 1), source


def test_ordinal_model_learns_ordered_grades():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 3000)
    texts = [ordinal_quality.word_buckets(" ".join([f"w{i}" for i in rng.integers(0, 300, 30)] + [f"grade{g}"]).encode())
             for g in grades]
    model = ordinal_quality.fit(texts[:2000], grades[:2000])
    tails = model.tails(np.array([model.score(t) for t in texts[2000:]]))
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean(np.abs(tails.sum(axis=1) - grades[2000:]) < 0.5) > 0.95
    assert model.score(ordinal_quality.word_buckets(None)) == 0


def test_pages_wrapped_in_a_form_dialog_or_open_menu_keep_their_text():
    text = "\n\n".join("word " * 40 + str(i) for i in range(3))
    body = "".join(f"<p>{t}</p>" for t in text.split("\n\n"))
    login = '<form><label>Your name</label><input></form><dialog><p>Accept cookies?</p></dialog><nav><a href="/">Home</a></nav>'
    for start, end in (('<form id="f">', "</form>"), ("<dialog open>", "</dialog>"), ('<div role="dialog">', "</div>"),
                       ("<nav><a>Home</a>", ""), ("", "")):
        assert html_text.main_text(f"<body>{start}<article>{body}</article>{login}{end}</body>") == text
        assert html_text.main_text(f"<body>{start}<main>{body}{login}</main>{end}</body>") == text
    assert html_text.main_text(f"<form><div>{body}</div></form>{login}") == text


def test_lines_on_many_sites_go(spark):
    texts = [f"own {i}\n  shared \n\nfew" if i < 4 else f"own {i}\nshared" for i in range(12)] + [None, ""]
    rows = {r.doc_id: r for r in line_spread.without_boilerplate(
        documents(spark, texts, [f"s{i}" for i in range(14)]), min_sites=5).collect()}
    assert rows[0].text == texts[0] and rows[0].n_removed == 0  # one copy stays
    assert rows[1].text == "own 1\n\nfew" and (rows[1].n_lines, rows[1].n_removed) == (4, 1)
    assert rows[11].text == "own 11" and rows[12].text is None and rows[13].text == ""


def test_long_lines_on_a_few_sites_go(spark):
    passage = "\n".join(" ".join(f"p{i}x{j}" for j in range(15)) for i in range(4))
    for n in (3, 4, 6):
        texts = [f"own {i}\n{passage}\nshort" if i < n else f"own {i}" for i in range(20)]
        rows = line_spread.without_boilerplate(documents(spark, texts, [f"s{i}" for i in range(20)])).collect()
        assert {r.doc_id: r.text for r in rows} == {
            i: t.replace(passage + "\n", "") if n >= 4 and i else t for i, t in enumerate(texts)}


def test_no_distinct_text_is_lost_to_repeated_lines(spark):
    texts = ["a notice of some length that stands on every single site"] * 12 + ["a b", None]
    rows = line_spread.without_boilerplate(documents(spark, texts, [f"s{i}" for i in range(14)])).collect()
    assert sorted(r.text for r in rows if r.text) == ["a b", texts[0]]


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["aa", "Bb", "c1", "éß"]
    items = [(i, random_text(rng, words, n)) for i, n in enumerate((10, 12, 30, 9, 4))] + [(7, None), (8, " - ")]
    texts = [random_text(rng, words, n) for n in (3, 9, 10, 40, 300)] * 3 + [
        random_text(rng, ["zz", "yy"], 30) + ", " + items[2][1][:60].upper() + "!", None, ""]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def brute(text):
        doc, hit, found = pattern.findall((text or "").translate(fold)), set(), []
        for item, body in items:
            run = pattern.findall((body or "").translate(fold))
            size = min(10, len(run))
            windows = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if run else set()
            at = [i for i in range(len(doc) - size + 1) if tuple(doc[i:i + size]) in windows]
            hit |= {j for i in at for j in range(i, i + size)}
            found += [str(item)] * bool(at)
        return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()

    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    for r in winnowing.contamination(docs, table).collect():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == brute(texts[r.doc_id]) and r.contaminated == (r.n_hit > 0)
    assert {r.doc_id for r in winnowing.without_test_passages(docs, table).collect()} == {
        i for i, t in enumerate(texts) if brute(t)[1] == 0}


def test_personal_data_matches_plain_patterns(spark):
    # Invented contact data, card numbers and keys.
    texts = [None, "", "é a@b.co_d@e.fr, x@y 1.2.3.4.5.6.7.8 300.1.1.1 +1 (555) 010-9999. 4111 1111 1111 1111 4111111111111112",
             "a.b@c-d.example.com." * 3, "1 2 3 4-5", "+12", "@" * 50] + [
        f'text {i} api_key = "{hashlib.sha1(str(i).encode()).hexdigest()}" end' for i in range(30)]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = [int(d) for d in re.findall("[0-9]", found)]
        if kind == "card":
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or kind == "phone" and 8 <= len(digits) <= 15 or kind == "ip" and max(
            int(p) for p in found.split(".")) <= 255

    for r in personal_data.personal_spans(documents(spark, texts)).collect():
        for kind, pattern in plain.items():
            want = [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(kind, m[0])]
            assert [tuple(s) for s in r[kind]] == want, (r.doc_id, kind)
        assert len(r.credential) == (r.doc_id >= 7)


def test_values_assigned_to_credential_names_are_found(spark):
    # Invented passwords and keys.
    cases = [('password = "{}"', "Tr0ub4dor&3"), ("secret: '{}'", "correcthorsebatterystaple"), ("PWD={} ", "hunter"),
             ('"api_key": "{}"', "123e4567-e89b-12d3-a456-426614174000"), ("key = {}.", "123e4567-e89b-12d3-a456-426614174000"),
             ("The db_password: {}, then", "x-9"), ("Your password: none. The key: value {}", "")]
    texts = ["é " + text.format(value) for text, value in cases]
    for r in personal_data.personal_spans(documents(spark, texts)).collect():
        assert [texts[r.doc_id][a:b] for a, b in r.credential] == [v for v in [cases[r.doc_id][1]] if v]


def test_credentials_are_told_from_other_long_words(spark):
    # Invented tokens and passwords among digests and identifiers that are no secrets.
    rng = random.Random(8)
    digest = lambda: hashlib.sha1(str(rng.random()).encode()).hexdigest()
    secret = [lambda v: f'token = "{v}"', lambda v: f"export API_KEY={v}", lambda v: f"password: '{v}'", lambda v: f'"client_secret": "{v}"']
    plain = [lambda v: f"see commit {v} for this", lambda v: f"open table_{v[:12]} and", lambda v: f"build = {v}", lambda v: f"({v})"]
    texts, is_secret = [None], [False]
    for i in range(400):
        value = digest() if i % 3 else f"Pass{i}word!"
        is_secret.append(i % 2 == 0)
        texts.append("é " + rng.choice(secret if is_secret[-1] else plain)(value if is_secret[-1] else digest()) + " end")
    found = {r.doc_id: len(r.credential) for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    caught = sum(found[i] for i, s in enumerate(is_secret) if s) / sum(is_secret)
    wrong = sum(found[i] for i, s in enumerate(is_secret) if not s) / (len(texts) - sum(is_secret))
    assert caught >= 0.95 and wrong <= 0.05, (caught, wrong)
    assert personal_data.personal_spans(documents(spark, [])).count() == 0


def test_url_classifier_on_hosts_it_has_not_seen(spark):
    labelled = url_filter.labelled_urls(spark).withColumn("fold", F.abs(F.hash("host")) % 5).cache()
    right = total = 0
    for fold in range(5):
        held = labelled.where(F.col("fold") == fold)
        urls = held.select(F.monotonically_increasing_id().alias("page_id"), F.concat(F.lit("http://"), "host", "path").alias("url"), "label")
        want = {r.page_id: "block" if r.label else "allow" for r in urls.collect()}
        got = url_filter.judged_urls(urls, labelled.where(F.col("fold") != fold), rules=()).collect()
        right, total = right + sum(r.verdict == want[r.page_id] for r in got), total + len(got)
    assert total == labelled.count() and right >= 0.6 * total, (right, total)


def test_url_rules_and_classifier(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "https://example.net", "ftp://example.net/de/", "http://example.com/de/1",
            "http://x.org/fr/#a", "http://notexample.com/de", "http://online-casino.example.com/en/1", "http://www.garden.example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judged_urls(pages, url_filter.labelled_urls(spark)).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "", None, "allow"), ("example.net", "/de/", "net/", "block"),
        ("example.com", "/de/1", "example.com/de/", "block"), ("x.org", "/fr/", "org/fr/", "allow"),
        ("notexample.com", "/de", None, "allow"), ("online-casino.example.com", "/en/1", None, "block"),
        ("www.garden.example.com", "/en/1", None, "allow")]


def test_fingerprint_counts_bits_of_all_shingles():
    text = "The cat  sat\ton the mat É the cat sat on"
    words = text.translate(str.maketrans("TC", "tc")).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text.encode()) % (1 << 64) == want
    assert simhash.text_fingerprint(b"One") % (1 << 64) == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(b" \n") == 0


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(5)
    codes = {0, (1 << 64) - 1}
    for _ in range(60):  # chains of codes a few bits apart
        code = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 30))):
            codes.add(code)
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                code ^= 1 << bit
    codes = sorted(codes)
    root = {c: c for c in codes}

    def top(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= 4:
                root[top(a)] = top(b)
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "fingerprint long")
    links = simhash.near_links(table).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)
    groups = {r.node: r.component for r in simhash.connected_components(simhash.near_links(table)).collect()}
    signed = {c: c - (1 << 64) if c >> 63 else c for c in codes}
    got, want = {}, {}
    for c in codes:
        got.setdefault(groups.get(signed[c], signed[c]), set()).add(c)
        want.setdefault(top(c), set()).add(c)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_one_document_stays_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(5, long), (3, long), (9, long), (3, long), (7, "other words stand here now"), (None, "nobody owns this text"),
            (None, "nobody owns this text"), (8, None), (4, " ")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = simhash.one_per_group(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted(
        [("3", long), ("7", rows[4][1]), ("None", rows[5][1]), ("4", " ")])
    groups = simhash.near_duplicate_groups(docs)
    assert {(r.doc_id, r.component_id) for r in groups.collect()} == {
        (5, 3), (3, 3), (9, 3), (7, 7), (None, None), (8, 4), (4, 4)}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
