"""Column operators on small made-up texts: token counts, URLs, pages, text counts, toxicity."""

import math
import os
import random
import re
import time
import zlib

import pytest
from pyspark.sql import functions as F

from guildhall.llm import fertility, html_text, token_counts, toxicity, url_filters, url_rules
from guildhall.llm.queries import URL_RULES

ODD = [None, "", " \n\t ", "one", "a b a b a b a b", "é " * 3, "x" * 100_000, "\x00 \x1f\x85 日本語 😀"]
WORDS = ["the", "of", "thing", "sea", "seas", "on", "and", "run", "ünder", "a"]


def texts(n, seed=1, most=60):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, most))) for _ in range(n)]


def frame(spark, rows, schema="id long, text string, _ string"):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(rows)], schema)


def greedy(tokens, word):
    count = at = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in tokens), 0)
        if not size:
            return -1
        at, count = at + size, count + 1
    return count


def test_longest_match_equals_greedy_search():
    rng = random.Random(3)
    for _ in range(200):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(12)}
        matcher = token_counts.LongestMatch(tokens)
        for _ in range(30):
            word = bytes(rng.choices(b"abc", k=rng.randint(0, 12)))
            assert matcher.count(word) == greedy(tokens, word)


def test_token_counts_of_odd_rows(spark):
    matcher = token_counts.LongestMatch([b" ", b"a", b"b", b" a", b" on", b"e"])
    rows = frame(spark, ODD).select("id", token_counts.token_counts(F.col("text"), matcher).alias("t"))
    got = {r["id"]: tuple(r["t"]) for r in rows.collect()}
    assert got[0] == got[1] == got[2] == (0, 0, 0)
    assert got[3] == (1, 2, 0)
    assert got[6] == (1, 1, 1)  # no token has an x
    assert got[4] == (8, 4 + 8, 0)


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://m.example.com/EN/", "m.example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/x", "badexample.com", "/en/x", "com/", "allow"),
    ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    ("http://a.com#/en/", "a.com", "", None, "allow"),
    ("a.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
])
def test_url_rules(url, host, path, rule, verdict):
    index = url_rules.RuleIndex(URL_RULES, {})
    assert url_rules.split_url(url) == (host, path)
    found = index.match(host, path)
    assert (found and found.pattern) == rule
    assert (found.verdict if found else "allow") == verdict


def test_indexed_rules_equal_trying_all_of_them(spark):
    rng = random.Random(5)
    name = lambda: ".".join(rng.choices(["a", "b", "com", "net"], k=rng.randint(1, 3)))
    path = lambda: "/" + "/".join(rng.choices(["en", "x", "ads", "1.html"], k=rng.randint(0, 3)))
    rules = [url_rules.UrlRule(name() + rng.choice(["/", path(), "/*ads", "/x*/"]), "block") for _ in range(60)]
    urls = [f"http://{name()}{path()}" for _ in range(500)] + [None, "", "junk"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = pages.select("url", url_rules.judge_urls(pages, rules).alias("v")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        place = "".join(url_rules.split_url(row["url"]))
        fits = [r.pattern for r in rules if place and url_rules.rule_regex(r.pattern).match(place)]
        assert len(row["v"]["rule"] or "") == max(map(len, fits), default=0)


@pytest.mark.parametrize("line, fits, misses", [
    ("||ads.org^", ["http://ads.org", "https://x.ADS.org:80/a"], ["http://bads.org/", "http://a.net/ads.org/", "ads.org"]),
    ("|https://a.*/x|", ["https://a.b/c/x", "https://a.x/x/x"], ["https://a.b/x/", "http://https://a.b/x"]),
    ("/login^", ["http://a/login", "http://a/login?b"], ["http://a/login-help", "http://a/logins"]),
    ("?page=", ["http://a/?page=2"], ["http://a/page=2"]),
    ("a*b^*c", ["http://xa/b/c", "http://a/b?bc"], ["http://a/bc", "http://x/c/b/a"]),
    ("||a.b/c|", ["http://a.b/c"], ["http://a.b/c/"]),
])
def test_filter_syntax(line, fits, misses):
    index = url_filters.FilterIndex(url_filters.read_filters([line]), {})
    assert all(index.match(u) for u in fits) and not any(index.match(u) for u in misses)


def test_thousands_of_filters_equal_trying_all_of_them(spark):
    rng = random.Random(9)
    name = lambda: "".join(rng.choices("abc1", k=rng.randint(1, 3)))
    lines = ["! comment", "a.org##.ad", "/x$script", "*", "", "/c1^$document"]
    for _ in range(4000):
        lines.append(rng.choice(["", "", "@@"]) + rng.choice(["||", "|http://", "/", "", "."]) + rng.choice(
            ["{0}.{1}^", "{0}/{1}", "{0}*{1}", "{0}^*/{1}|", "{0}.{1}.{0}"]).format(name(), name() + name()))
    filters = url_filters.read_filters(lines)
    assert not {"! comment", "a.org##.ad", "/x$script", "*"} & {f.line for f in filters}
    urls = [f"http://{name()}.{name()}{name()}/{name()}/{name()}{name()}?{name()}" for _ in range(300)] + [None, "", "a b"]
    table = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("filter", F.lit("other"))
    rows = table.select("url", url_filters.deciding_filter(table, "url", filters).alias("f")).collect()
    patterns = [(f, url_filters.filter_regex(f.pattern)) for f in filters]
    for row in rows:
        fits = [f for f, p in patterns if row["url"] and p.match(row["url"].lower())]
        fits.sort(key=lambda f: (not f.exception, f.line))
        assert row["f"] == (fits[0].line if fits else None)
    assert len(rows) == len(urls) and len({r["f"] for r in rows}) > 50
    assert table.limit(0).select(url_filters.deciding_filter(table.limit(0), "url", filters)).count() == 0


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


LONG = "A long sentence of the article, with many plain words and no links at all in it."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain", "plain"),
    (page(f"<nav><a href=/>Home</a></nav><article><h1>Head</h1><p><b>{LONG}<br><p>x &amp; y&nbsp; z</article>"
          "<footer>&copy; me</footer>"), f"Head\n{LONG}\nx & y z"),
    (page(f"<div id=menu><a href=/>Home</a></div><div class='post-body'><h2>Head</h2><div>Short.</div><p>{LONG}</p>"
          f"<p>{LONG} <i>More</i>.</p></div><div class=comments><p>{LONG * 9}</p></div>"),
     f"Head\nShort.\n{LONG}\n{LONG} More."),
    (page(f"<main><p>{LONG}</p><aside>Ad</aside><form>Mail <input></form><ul><li>1<li>2</ul>"
          "<script>var t='</p>';</script></main><section class=cookie-notice>We use cookies</section>"),
     f"{LONG}\n1\n2"),
])
def test_main_text(html, text):
    assert html_text.extract(html) == text


@pytest.mark.parametrize("html, text", [
    (f"<h1 class='article-title'>Head</h1><p>{LONG}</p><p>{LONG}</p>", f"Head\n{LONG}\n{LONG}"),
    (f"<div><h1 class='article-title'>Head</h1></div><div><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>",
     f"Head\n{LONG}\n{LONG}\nEnd."),
    (f"<article><p>Read more.</p></article><div><p>{LONG} {LONG}</p></div>", f"{LONG} {LONG}"),
])
def test_marks_do_not_replace_the_densest_text(html, text):
    assert html_text.extract(page(html)) == text


@pytest.mark.parametrize("wrapper", [
    "div class='has-sidebar'", "main class='with-header'", "article class='post comments-open'", "form id=page"])
def test_wrappers_of_the_article_are_kept_whatever_their_name(wrapper):
    article = f"<h2>Head</h2><p>{LONG}</p><p>{LONG}</p><div class=share>Share this</div>"
    html = (f"<{wrapper}>{article}</{wrapper.split()[0]}><div class=sidebar><p>{LONG}</p></div>"
            f"<div class=comments><p>{LONG * 5}</p></div>")
    assert html_text.extract(page(html)) == f"Head\n{LONG}\n{LONG}"


@pytest.mark.parametrize("body, text", [
    (f"<div class='widget'><p>{LONG}</p></div>", LONG),
    (f"<div class='banner'><p>{LONG}</p></div><div>&copy; 2026 The owner</div>", LONG),
    (f"<div class='cookie-banner'><p>{LONG * 9}</p></div><div class=box><p>{LONG}</p></div>", LONG),
    (f"<article><p class=\"a\"\">{LONG}</p><p>More.</p></article>", f"{LONG}\nMore."),
    (f"<article><p title=don't>{LONG}</p><p>Two.</p><p>It's three.</p></article>", f"{LONG}\nTwo.\nIt's three."),
    (f"<article><p title='a > b'>{LONG} <button>Buy</button> <x-y>and</x-y> on</p></article>", f"{LONG} and on"),
    (f"<article><table><tr><td>1<td>2<tr><td>3</table><p>{LONG}</article>", f"1\n2\n3\n{LONG}"),
    ("<article></article><nav>Home</nav>", ""),
])
def test_short_articles_and_careless_markup(body, text):
    assert html_text.extract(page(body)) == text


@pytest.mark.parametrize("html", [
    "<div>" * 40_000 + "</p></b></span>" * 40_000 + "end", "<b>" + "<div>" * 40_000 + "</b>" * 40_000 + "end",
    "<i>" * 40_000 + "<hr>end" * 40_000, "<ul>" + "<div>" * 40_000 + "<li>end</li>" * 40_000, "<a b='" * 100_000])
def test_hostile_pages_take_linear_time(html):
    began = time.process_time()
    html_text.extract(html)
    assert time.process_time() - began < 20  # searching all open elements for each tag takes minutes


def test_the_densest_element_has_the_greatest_sum_over_its_children():
    rng = random.Random(2)

    def some(depth):
        name = rng.choice(["div", "section", "p", "a"]) if depth else "p"
        inner = "".join(some(depth - 1) for _ in range(rng.randint(1, 3))) if name in ("div", "section") else LONG[
            :rng.randint(1, 80)]
        return f"<{name}>{inner}</{name}>"

    def measure(node):
        """Characters, tags, characters in links and links below an element, counted anew for each."""
        sums = [0, 0, 0, 0]
        for child in node.children:
            if isinstance(child, str):
                sums[0] += len(child.replace(" ", ""))
            else:
                below = measure(child)
                sums = [a + b + c for a, b, c in zip(sums, below, (0, 1, 0, child.name == "a"))]
        if node.name == "a":
            sums[2] = sums[0]
        return sums

    def density(node, page_share):
        chars, tags, link_chars, links = measure(node)
        if not chars:
            return 0
        ratio = chars / max(link_chars, 1) * max(tags, 1) / max(links, 1)
        base = math.log(chars / max(chars - link_chars, 1) * link_chars + page_share * chars + math.e)
        return max(0, chars / max(tags, 1) * math.log(max(ratio, 1)) / math.log(max(base, 1) + 1))

    for _ in range(100):
        root = html_text.parse("".join(some(3) for _ in range(3)))
        html_text._measure(root)
        chars, _, link_chars, _ = measure(root)
        every = [n for n in html_text._below(root)]
        for node in every:
            total = sum(density(c, link_chars / chars) if not isinstance(c, str) else len(c.strip())
                        for c in node.children)
            assert node.total == pytest.approx(total)
        best = html_text._densest(root)
        most = max(n.total for n in every if n.name in ("body", "div", "section"))
        assert best.total >= html_text.NEARLY_ALL ** 4 * most


def test_text_counts_equal_a_plain_count(spark):
    rows = ODD + texts(200) + ["a b\na b\n\na b", "l1 x\n l1 x\nl1 x", "#tag $ %% <p>|&*", "a b c d e a b c d e f"]

    def count(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(inside))

    got = frame(spark, rows).select("id", fertility.text_counts(F.col("text")).alias("c")).collect()
    assert {r["id"]: tuple(r["c"]) for r in got} == {i: count(t) for i, t in enumerate(rows)}


def test_fertility_rejects_junk_and_keeps_prose(spark, tmp_path):
    junk = [" ".join(f"{w}%%$" for w in t.split()) for t in texts(6, 9, 200)]
    rows = texts(300, 2, 200) + junk + ODD[:3]
    docs = frame(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = fertility.judge_fertility(docs, "text", "lang", path, str(tmp_path / "m"))
    got = {r["id"]: r["natural"] for r in judged.select("document.*", "natural").collect()}
    assert len(got) == len(rows)
    long = [i for i in range(300) if len(rows[i].split()) > 20]
    assert sum(got[i] for i in long) >= 0.99 * len(long)
    assert not any(got[i] for i in range(300, len(rows)))


def test_toxicity_on_held_out_texts(spark):
    insults = ["blockhead", "nitwit", "dunderhead"]  # made up for the test
    rng = random.Random(4)
    rows, labels = [], []
    for i, text in enumerate(texts(600, 7)):
        words = text.split()
        if i % 3 == 0:
            words[rng.randrange(len(words)):1] = rng.choices(insults, k=2)
        rows.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    docs = frame(spark, rows + ODD, "doc_id long, text string, score string")
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, toxic int")
    model = toxicity.train_on(docs, known.union(known))
    got = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(y) for i, y in labels if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_toxicity_does_not_depend_on_how_many_texts_are_drawn(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i, text in enumerate(texts(2000, 9)):
        toxic = i % 10 == 0
        marked = rng.random() < (0.6 if toxic else 0.1)
        rows.append(f"{text} {i}" + " blockhead nitwit" * marked)  # made up for the test
        labels.append((i, int(toxic)))
    docs = frame(spark, rows, "doc_id long, text string, x string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    for most in (2000, 200):
        model = toxicity.train_on(docs, known, most=most)
        mean = docs.select(F.avg(toxicity.toxicity(F.col("text"), model))).first()[0]
        assert abs(mean - 0.1) < 0.03


def test_toxic_words_do_not_depend_on_the_share_of_toxic_texts():
    ordinary = [f"{t} {i}" for i, t in enumerate(texts(1800, 3))]
    toxic = [f"{t} {i}" + " nitwit" * (i % 5 == 0) for i, t in enumerate(texts(200, 4))]  # made up for the test
    for drawn in (ordinary, ordinary[:200]):
        assert toxicity.telling_words(toxic, drawn) == {b"nitwit"}
        plain, marked = toxicity.train_dictionaries(toxic, drawn)
        assert b"nitwit" in marked and b"nitwit" not in plain


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = frame(spark, ODD, "doc_id long, text string, x string")
    model = toxicity.train_on(docs, none)
    assert all(r[0] == 0.5 for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect())


def test_empty_tables(spark):
    empty = frame(spark, [])
    matcher = token_counts.LongestMatch([b"a"])
    assert empty.select(token_counts.token_counts(F.col("text"), matcher), html_text.main_text(F.col("text")),
                        fertility.text_counts(F.col("text"))).count() == 0
    assert zlib.crc32(b"") == 0
