"""Web pages, addresses and vectors. All pages and addresses are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import neighbours, pages, urls


def test_url_verdicts(spark):
    cases = {
        "https://Shop.Example.com/en/x?q=/fr/": ("shop.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/1#top": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://planet/fr/": ("planet", "/fr/", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://occasino.org/": ("occasino.org", "/", None, "allow"),
        "http://free-pills.org": ("free-pills.org", "", None, "block"),
        "http://free.org/freedom": ("free.org", "/freedom", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id int, url string, host string")
    got = urls.judge_urls(rows).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_page_structure():
    html = """<html><head><title>T</title><style>p{}</style></head><body class="page ad-free"><nav><p>Menu</nav>
    <article><header><h1>A &amp; B</h1></header><p>one <b>t</b>wo<br>three<p>caf&eacute;&nbsp;x<div class="comments"><p>me too</div></article>
    <aside>more</aside><script>var a="</p>";</script><footer>(c)</footer>"""
    assert pages.page_lines(html) == (["A & B", "one two", "three", "café x"], True)
    assert pages.page_lines(None) == ([], False)


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(40):
        a, b = (["xyzw"[i] for i in rng.integers(0, 4, rng.integers(0, 12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        shared = pages.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best[-1, -1] and all(a[i] in rest for i in sorted(shared))


def test_template_lines_are_deleted(spark):
    rows = [(i, f"http://a.org/x/{i}", f"<div>Our site</div><p>story {i}</p><div>Imprint</div>") for i in range(4)]
    rows += [(9, None, None), (10, "http://b.org/", "<p>alone</p>")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)).collect()}
    assert got[9] == "" and got[10] == "alone" and len(got) == 6
    assert sum(got[i] == f"story {i}" for i in range(4)) >= 2  # a page may be alone at the edge of a range


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16)).astype("float32")
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, count=7, curves=2, window=10, block=64).toPandas()
    exact = vectors.astype(float)
    assert found.query_id.nunique() == 20
    for query, own in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(400), -scores))[:7]
        own = own.sort_values("rank")
        assert own.vec_id.tolist() == want.tolist() and own.score.tolist() == pytest.approx(scores[want].tolist())
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    def page(story, visits):
        return f"<p>Home</p><p>About us</p><p>{story * 20}</p><p>Visits: {visits}</p><p>Imprint</p>"

    rows = [(i, f"{'https' if i % 2 else 'http'}://a.example/news/1?from={i}", page("first story ", i // 3)) for i in range(6)]
    rows += [(6, "http://a.example/news/2", page("second story ", 9))]
    rows += [(i, f"http://b.example/x?from={i}", page("only story ", 1)) for i in (7, 8)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    ordered = table.selectExpr("page_id", "url", "split(url, '/')[2] host", "split(url, '[?]')[0] path", "html").orderBy("page_id").toPandas()
    ordered["lines"] = [pages.page_lines(x)[0] for x in ordered.html]
    got = {r.page_id: r.text for part in pages._without_template(iter([ordered[:4], ordered[4:]])) for r in part.itertuples()}
    assert all(got[i] == f"{('first story ' * 20).strip()} Visits: {i // 3}" for i in range(6))
    assert got[6] == f"{('second story ' * 20).strip()} Visits: 9"
    assert got[7] == got[8] == f"Home About us {('only story ' * 20).strip()} Visits: 1 Imprint"
    assert all(r.text for r in pages.main_text(table).collect())


def test_articles_that_stand_on_every_page_are_template(spark):
    offer = "<article><p>Our offer</p></article>"

    def page(story):
        return f"<p>Home</p>{offer}<article><p>{story}</p><p>As we said before</p></article><p>Imprint</p>"

    rows = [(i, f"http://a.example/x/{i}", page(f"story {i}")) for i in range(4)] + [(4, "http://b.example/", offer), (5, "http://b.example/1", None)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").orderBy("page_id").coalesce(1)
    read = table.selectExpr("page_id", "url", "split(url, '/')[2] host", "url path", "html").toPandas()
    found = [pages.read_page(html) for html in read.html]
    read["lines"], read["articles"] = [[x for x, _ in p] for p in found], [[a for _, a in p] for p in found]
    got = {r.page_id: r.text for part in pages._without_template(iter([read[:3], read[3:]])) for r in part.itertuples()}
    assert got == {i: f"story {i} As we said before" for i in range(4)} | {4: "Our offer", 5: ""}
    assert {r.page_id for r in pages.main_text(table).collect()} == set(range(6))
