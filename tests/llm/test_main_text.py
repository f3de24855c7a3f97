"""Main text of made-up pages whose parts are known."""

from __future__ import annotations

from plantpulse.llm.main_text import extract_text, page_texts

FURNITURE = ('<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We '
             'use cookies</div><!-- <p>hidden</p> --><div class="ad">Buy</div>')
TAIL = ('<div id="comments"><p>First!</p></div><aside>More</aside><form><p>Name</p><input></form>'
        '<footer>&copy; host</footer><script>var t="</p><p>x";</script></body></html>')


def _page(body, container="article"):
    return f"<!DOCTYPE html><html><head><title>T</title></head><body>{FURNITURE}<{container}>{body}</{container.split()[0]}>{TAIL}"


BODY = "<h1>A &amp;amp; B</h1><p><b>One \n two<br>three<br><p>a&lt;b 1 < 2 &eacute;</p>\n<ul><li>x<li>y</ul>tail"
TEXT = "A &amp; B\nOne two three\na<b 1 < 2 é\nx\ny\ntail"


def test_articles(spark):
    pages = [(1, "http://a.example/1", _page(BODY)), (2, "http://a.example/2", _page("<p>Other</p>")),
             (3, None, _page(BODY)), (4, "http://b.example/", None), (5, "x", ""), (6, "x", "plain text"),
             (7, "x", _page("<p>" + "long " * 50000 + "</p>"))]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in page_texts(table).collect()}
    want = {1: TEXT, 2: "Other", 3: TEXT, 4: "", 5: "", 6: "plain text", 7: ("long " * 50000).strip()}
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_template_finds_the_main_slot(spark):
    """Without an article element, the slot with most text on the host's pages is the main one."""
    body = '<div class="x1">{}</div><div class="x2">Posted here</div>'
    pages = [(i, f"http://c.example/{i}", _page(body.format(f"<p>Story {i} " + "word " * 30 + "</p>"), "div class='w'"))
             for i in range(5)]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id} " + ("word " * 30).strip() for r in got)


def test_template_decides_before_tags(spark):
    """Teasers in article elements lose to the two long slots of the template, and so does text that all pages repeat."""
    body = ('<article>Teaser {0}</article><div class="x1"><p>Story {0} {1}</p></div><div class="x3">{1} terms {1}</div>'
            '<section class="x2"><div class="y"><p>Part {0} {1}</p></div></section>')
    words = ("word " * 30).strip()
    pages = [(i, f"http://d.example/{i}", _page(body.format(i, words), "div class='w'")) for i in range(5)]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} {words}\nPart {i} {words}" for i in range(5)}


def _texts(spark, bodies, container="article"):
    pages = [(i, f"http://e.example/{i}", _page(body, container)) for i, body in enumerate(bodies)]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_repeated_text_of_articles_stays(spark):
    story = "word " * 40 + "end"
    for container in ("article", "div class='w'"):
        editions = [f"<section class='s'><p>{story}</p></section><div class='d'>Edition {i} of the day</div>" for i in range(2)]
        assert all(story in text for text in _texts(spark, editions, container))
        recipes = [f"<p>Dish {i} {story}</p><ul class='parts'><li>{'flour' if i < 2 else i}</ul>" for i in range(6)]
        assert _texts(spark, recipes, container) == [f"Dish {i} {story}\n{'flour' if i < 2 else i}" for i in range(6)]


def test_names_count_whole_and_on_containers_only(spark):
    body = ('<p class="social-history">One {0}</p><p>Two <span class="ad">word</span></p><div class="share-price">Three</div>'
            '<div class="ad">Buy</div><section id="comments"><p>First!</p></section>')
    for container in ("article", "div class='w'"):
        want = [f"One {i}\nTwo word\nThree" for i in range(3)]
        assert _texts(spark, [body.format(i) for i in range(3)], container) == want


def test_repeated_rows_repeat_their_text(spark):
    pages = [(1, "http://f.example/", _page(BODY))] * 3 + [(None, "http://f.example/2", _page("<p>Other</p>"))]
    got = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == [TEXT] * 3 + ["Other"]


def test_empty_table_and_broken_markup(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert extract_text("<article><p>a</div></b><p>b<!-- open <p>c") == "a\nb"
