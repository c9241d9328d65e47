import html
import re
import time
from datetime import datetime

import pytest

from tests.conftest import data_dir
from tradeflow.llm import main_text, url_lists

# Pages made up for these tests.
ARTICLE = "<h1>Rivers &amp; lakes</h1><p>Water flows\n  downhill<br>always.<p>Ducks <b>swim</b> there.</p>"
PAGE = f"""<!DOCTYPE html><html><head><title>Rivers</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">All</a></li><li><a href="/b">Best offers</a></li></ul></nav>
<div class="cookie-notice">We use cookies to serve you better every day.</div>
%s<div id="comments"><p>First! What a nice article about ducks.</p></div><footer>&copy; us</footer>"""
TEXT = "Rivers & lakes\nWater flows downhill always.\nDucks swim there."


def test_main_text():
    assert main_text.main_text(PAGE % f"<article>{ARTICLE}</article>") == TEXT
    assert main_text.main_text(PAGE % f"<div>{ARTICLE}</div>") == TEXT
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p><!-- x") == ""
    assert main_text.main_text("no tags, a < b &amp b") == "no tags, a < b & b"


def test_links_around_the_text_are_left_out():
    links = "".join(f"<div><a href='/{i}'>See also {i}</a></div>" for i in range(20))
    assert main_text.main_text(f"<body>{links}<div>{ARTICLE}</div>{links}") == TEXT


def test_boxes_inside_the_text_do_not_cut_it():
    items = "".join(f"<li><a href='#{i}'>Part {i}</a></li>" for i in range(20))
    learned = main_text.DEFAULT_WEIGHTS | {"word": 2.0, "tag": -0.2}
    for box in (f"<aside><ul>{items}</ul></aside>", f"<div id='toc' role='navigation'><ul>{items}</ul></div>", "<div class='ad'><img></div>" * 40):
        page = f"<article><p>Rivers start small.</p>{box}{ARTICLE}{box}<p>Ducks sleep now.</p></article>"
        for weights in (main_text.DEFAULT_WEIGHTS, learned):
            assert main_text.main_text(page, weights) == f"Rivers start small.\n{TEXT}\nDucks sleep now."


def article_of(page):
    """The text of a simple page's article, with a line for each heading and paragraph."""
    found = re.search("<article>(.*?)</article>", page or "", re.S)
    lines = re.split("</?(?:h1|h2|p|ul|ol|li|blockquote|div|table|tr|pre)[^>]*>", re.sub("<br/?>", " ", found[1]) if found else "")
    lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", line)).split()) for line in lines]
    return "\n".join(line for line in lines if line)


LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Lake {i}</a></li>" for i in range(40)) + "</ul>"


@pytest.mark.parametrize("wrapper", ["has-sidebar", "content-sidebar-wrap", "elementor-widget", "site-content no-ads", "sidebar", "form"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_of_the_text_do_not_lose_it(wrapper, tag):
    if (wrapper, tag) == ("sidebar", "div"):
        pytest.skip("nothing but its name tells what this element holds")
    body = f"<form><{tag}>{ARTICLE}</{tag}></form>" if wrapper == "form" else f"<div class='{wrapper}'><{tag}>{ARTICLE}</{tag}></div>"
    assert main_text.main_text(PAGE.replace("We use cookies to serve you better every day.", "Cookies!") % body) == TEXT


def test_lists_and_tables_in_a_marked_region_stay():
    lakes = "\n".join(f"Lake {i}" for i in range(40))
    assert main_text.main_text(PAGE % f"<article><p>Some lakes:</p>{LINKS}{ARTICLE}</article>") == f"Some lakes:\n{lakes}\n{TEXT}"
    table = "<table>" + "<tr><td>1</td><td>2</td></tr>" * 30 + "</table>"
    assert main_text.main_text(PAGE % f"<main><p>Depths</p>{table}{ARTICLE}</main>") == "Depths\n" + "1 2\n" * 30 + TEXT


def test_long_comments_are_no_main_text():
    comments = "<p>I think that ducks are nice birds.</p>" * 50
    for name in ("comments", "comment-list", "post-comments open"):
        assert main_text.main_text(f"<div>{ARTICLE}</div><div class='{name}'>{comments}</div>") == TEXT


@pytest.mark.parametrize("start, end", [("<div>", "</div>"), ("<b>", ""), ("<b>", "</i>"), ("<p><b>", ""), ("<li>", "")])
def test_deeply_nested_pages_take_linear_time(start, end):
    began = time.process_time()
    main_text.main_text(start * 50_000 + ARTICLE + end * 50_000 + "<p>x</p>" * 1_000)
    assert time.process_time() - began < 10


def test_stored_pages_give_their_article(spark, tables):
    for folder in (tables, data_dir("odd")):
        pages = spark.read.parquet(f"{folder}/pages.parquet")
        rows = main_text.page_texts(pages).collect()
        assert len(rows) == pages.count() and all(r.n_chars == len(r.text) for r in rows)
        assert {(r.page_id, r.text) for r in rows} == {(r.page_id, article_of(r.html)) for r in pages.collect()}
    weights = main_text.learn_weights(pages)
    assert weights["word"] > 0 > weights["link word"] and all(v < 0 for k, v in weights.items() if k != "word")
    assert main_text.learn_weights(pages.limit(0)) == main_text.DEFAULT_WEIGHTS
    assert main_text.page_texts(pages.limit(0)).count() == 0


def test_unmarked_pages_take_no_place_in_the_sample(spark):
    pages = [(PAGE % f"<article>{ARTICLE}</article>",)] * 5 + [("<p>Plain</p>",)] * 2_000
    pages = spark.createDataFrame(pages, "html string")
    assert main_text.learn_weights(pages, 5) == main_text.learn_weights(pages) != main_text.DEFAULT_WEIGHTS


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [("a.example", day(3), True), ("a.example", day(5), True), ("a.example", day(9), False), ("A.example", day(20), True)]
    entries += [("x.a.example", day(4), True), (None, day(1), True), ("zip", day(7), True), ("b.example", None, True), ("b.example", day(2), False)]
    entries = spark.createDataFrame(entries, "domain string, dated timestamp, listed boolean")
    cases = [
        ("http://a.example/p", 2, None),
        ("http://a.example/p", 3, "a.example"),
        ("https://WWW.a.example./", 8, "a.example"),
        ("http://x.a.example", 8, "x.a.example"),
        ("http://a.example/p", 9, None),
        ("http://a.example/p", 21, "a.example"),
        ("http://nota.example/p", 8, None),
        ("http://any.shop.zip/p", 8, "zip"),
        ("http://any.shop.zip/p", 6, None),
        ("http://b.example/", 8, None),
        ("http://a.example/p|q{1}^", 8, "a.example"),
        ("http://a.example/two words?q=a b", 8, "a.example"),
        ("http://my_shop.a.example/p", 8, "a.example"),
        ("http://me:pw@a.example:8080?x=//b.example", 8, "a.example"),
        ("http://b.example/|?to=http://me@a.example/", 8, None),
        ("//a.example", 8, "a.example"),
        ("http:///p", 8, None),
        ("not a url", 8, None),
        (None, 8, None),
        ("http://a.example/p", None, None),
    ]
    rows = [(i, url, d and day(d), "clash") for i, (url, d, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows + rows[:2], "page_id long, url string, fetched_at timestamp, domain string")
    found = url_lists.judged_captures(captures, entries).collect()
    assert len(found) == len(rows) + 2
    assert {r.page_id: r.listed_domain for r in found} == {i: want for i, (_, _, want) in enumerate(cases)}
    assert all(r.blocked == (r.listed_domain is not None) for r in found)
    assert url_lists.judged_captures(captures, entries.limit(0)).where("blocked").count() == 0
