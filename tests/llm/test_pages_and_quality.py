"""Page rules, page text and document quality on small made-up rows."""

import random
import time

import pytest
from pyspark.sql import functions as F

from tableprep.llm import main_text, quality, url_rules

PAGES = "page_id bigint, url string, html string"
RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://A.example.ORG/es/1", ""), (2, "https://example.org/en/", ""), (3, "http://x.com/de/1?q#f", None),
             (4, "http://y.net/a", link.format("http://x.com/de/1")), (5, "http://z.net/b", link.format("http://y.net/a/")),
             (6, "http://y.net/c", ""), (7, None, "x"), (8, "no scheme", ""), (9, "http://notexample.org.net/es/", ""),
             (10, "http://w.net/1", '<meta http-equiv="refresh" content="0; url=http://v.com/de/9">'),
             (11, "http://w.net/1#part", ""), (12, "http://u.net/", link.format("http://t.org/") + ""),
             (13, "http://x.com/de/2", link.format("http://t.org/")), (6, "http://y.net/c", "")]
    got = {r["page_id"]: r for r in url_rules.judge_pages(spark.createDataFrame(pages, PAGES), RULES).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"]) == ("a.example.org", "/es/1", "example.org/es/")
    assert (got[3]["host"], got[3]["path"], got[7]["host"], got[8]["path"]) == ("x.com", "/de/1", "", "")
    # 4 and 5 are aliases of a blocked page, 10 leads to one; an allowed alias wins over a blocked one for 12
    assert {k: r["verdict"] for k, r in got.items()} == {
        1: "block", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "allow",
        10: "block", 11: "block", 12: "allow", 13: "block"}
    assert url_rules.judge_pages(spark.createDataFrame(pages, PAGES), RULES).count() == len(pages)
    assert url_rules.judge_pages(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_relative_links_to_blocked_addresses(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://a.com/x/page.html?z=/q/", refresh.format("../de/new.html")), (2, "http://b.com", refresh.format("de/1")),
             (3, "http://c.com/a/b#c", link.format("./.././de/.")), (4, "http://d.net/a?p=1", refresh.format("?p=2")),
             (5, "http://d.net/a?p=2", link.format("//x.com/de/1")),
             (6, "http://e.net/a", '<base href="http://v.com/de/">' + refresh.format("new.html")),
             (7, "http://f.net/a", link.format("login?next=http://x.com/de/1")), (8, "http://g.com/de", link.format("mailto:x")),
             (9, "http://h.com/a", refresh.format("new.html")), (10, None, refresh.format("de/1"))]
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(spark.createDataFrame(pages, PAGES), RULES).collect()}
    assert got == {i: "block" if i < 7 else "allow" for i in range(1, 11)}


def test_main_text(spark):
    article = ("<nav>menu</nav><div class='cookie-notice'>we use cookies</div><article><h1>A  title</h1><p>Fish &amp; "
               "chips<br>here<p><b>bold</b>er <aside>see also</aside>words<script>var t='</p>'</script></article><footer>f")
    notice = "all rights of this made up site are kept by us"
    open_page = "<body><div>{}</div><div>" + notice + "</div></body>"
    pages = [(1, "http://a.net/1", article), (2, "http://a.net/2", None), (3, "http://a.net/3", ""),
             (4, "http://b.net/1", open_page.format("first story")), (5, "http://b.net/2", open_page.format("second one")),
             (6, "http://b.net/3", open_page.format("third")), (7, "http://c.net/1", open_page.format("elsewhere")),
             (8, None, "<p>broken <b page <!-- "), (9, "http://a.net/4", "<div class=ad>x<article>kept &lt;b&gt;</article>")]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert got[1] == "A title Fish & chips here bolder words"
    assert (got[2], got[3], got[4], got[5], got[6]) == ("", "", "first story", "second one", "third")
    assert got[7] == "elsewhere " + notice  # not repeated on its own host
    assert got[8].startswith("broken") and got[9] == "kept <b>"
    assert main_text.main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_notice_around_different_articles(spark):
    notice = "<div>all rights of this made up site are kept by us</div>"
    pages = [(i, f"http://a.net/{i}", f"<article>story {i}</article>{notice}") for i in range(3)]
    copies = [(i, f"http://b.net/{i}", f"<article>one story</article>{notice}") for i in range(3, 6)]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages + copies, PAGES)).collect()}
    assert [got[i] for i in range(3)] == ["story 0", "story 1", "story 2"]
    # copies of one page repeat nothing
    assert {got[i] for i in range(3, 6)} == {"one story all rights of this made up site are kept by us"}


def test_unmarked_menu_of_single_words_on_two_pages(spark):
    menu = "".join(f"<li>{word}</li>" for word in "home news sport money travel weather".split())
    page = "<ul>" + menu + "</ul><div>{}</div>"
    pages = [(1, "http://a.net/1", page.format("first story")), (2, "http://a.net/2", page.format("second one")),
             (3, "http://b.net/1", page.format("elsewhere")),
             # the menu goes on behind the article
             (4, "http://c.net/1", "<p>home news sport</p><article>c</article><p>money travel weather</p>"),
             (5, "http://c.net/2", "<p>home news sport</p><article>d</article><p>money travel weather</p>"),
             # nothing but a short notice
             (6, "http://d.net/1", "<article>e</article><p>all rights reserved</p>"),
             (7, "http://d.net/2", "<article>f</article><p>all rights reserved</p>"),
             (8, "http://d.net/3", "<article>g</article><p>all rights</p>")]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {1: "first story", 2: "second one", 3: "home news sport money travel weather elsewhere",
                   4: "c", 5: "d", 6: "e", 7: "f", 8: "g all rights"}


def test_quality_on_documents_without_labels(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(300)]

    def text(good):
        return " ".join(rnd.choices(words, k=60)) if good else " ".join([rnd.choice(words)] * 60 if rnd.random() < .5 else
                                                                       [w.upper() + "!!" for w in rnd.choices(words, k=60)])
    rows = [(i, text(i % 4 > 0), "en", f"s{i % 3}", "x") for i in range(600)] + [(None, None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None), (None, 1)],
                                   "doc_id bigint, quality int")
    scored = quality.train(docs, labels).score(docs).collect()
    assert len(scored) == len(rows)
    unseen = [r for r in scored if r["doc_id"] is not None and r["doc_id"] >= 300]
    assert sum((r["quality"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in unseen) >= 0.97 * len(unseen)
    untrained = quality.train(docs, labels.limit(0))
    assert untrained.score(docs).select(F.min("quality")).first()[0] == 1.0
    assert quality.train(docs.limit(0), labels).score(docs.limit(0)).count() == 0


def test_every_unlabelled_document_teaches(spark):
    # made up for the test: every fourth document shouts one word, the last twenty have a source of their own
    prose = "array_join(transform(sequence(1, 30), i -> translate(substr(md5(concat(id, '-', i)), 1, 2 + i % 6), " \
            "'0123456789', 'ghijklmnop')), ' ')"
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", f"if(id % 4 > 0, {prose}, repeat('WOW!! ', 30)) as text", "if(id % 3 = 0, 'de', 'en') as lang",
        "if(id < 39980, concat('s', id % 3), concat('own', id)) as source")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 4 > 0) as quality")
    weights = quality.train(docs, labels).meta_view.coefficients
    seen = quality.with_views(docs.where("doc_id >= 39980")).select("source", quality.META_VIEW).collect()
    unseen = [source for source, view in seen if any(weights[int(i)] == 0 for i in view.indices)]
    assert len(seen) == 20 and not unseen


@pytest.mark.parametrize("html, text", [
    ("<article class='post has-comments'><p>whole article</p></article>", "whole article"),
    ("<div class='no-header no-sidebar'><p>whole article</p></div>", "whole article"),
    ("<article><p>story</p><article class='comment'>reader</article></article>", "story")])
def test_names_that_say_what_a_page_lacks_drop_nothing(html, text):
    assert " ".join(t for kind, t in main_text.page_blocks(html) if kind != main_text.CHROME) == text


def test_stray_ends_take_no_time():
    began = time.process_time()
    assert main_text.page_blocks("<b>" * 100_000 + "x" + "</i>" * 100_000)
    assert time.process_time() - began < 20
