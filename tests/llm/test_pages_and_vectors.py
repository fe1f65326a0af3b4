"""Page, URL and vector operators on small made-up rows, odd ones included."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm import html_text, neighbours, url_rules


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/a", "block"), ("example.org", "/a/b", "allow"), ("b.example.org", "/a/b/c", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "https://X.Example.org/a/c?q": ("x.example.org", "/a/c", "example.org/a", "block"),
        "https://example.org/a/b/c": ("example.org", "/a/b/c", "example.org/a/b", "allow"),
        "https://b.example.org/a/b/c": ("b.example.org", "/a/b/c", "b.example.org/a/b/c", "block"),
        "http://notexample.org/a": ("notexample.org", "/a", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "example.org/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(url, "extra") for url in [*cases, None]], "url string, rule string")
    got = url_rules.judge_urls(urls, rules).collect()
    assert len(got) == 8
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0


def test_page_text(spark):
    page = "<nav>Home</nav><div class='ad'>Buy</div><div>Daily News</div><p>{}&amp;\n more</p><form>Mail</form><p>All rights</p>"
    rows = [
        (1, "http://h/a/1", page.format("First")), (2, "http://h/a/2", page.format("Second")),
        (3, "http://i/x", "<div>Daily News</div><article><header><h1>T</h1></header><p>One<br>two <b>x</b>y<script>'</p>'</script></article><footer>f"),
        (6, "http://i/y", "<div>Daily News</div><div>Plain story</div><article>Teaser</article>"),
        (4, None, None), (5, "http://j/", "<p>cut &am"), (5, "http://j/", "<p>cut &am"),
    ]
    pages = spark.createDataFrame(rows, "id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    got = sorted((r["id"], r["text"]) for r in html_text.extract_text(pages).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == [(1, "First& more"), (2, "Second& more"), (3, "T\nOne two xy"), (4, ""), (5, "cut &am"), (5, "cut &am"), (6, "Plain story\nTeaser")]


def test_frames_around_the_story_stay():
    story = "<p>A long story that fills most of the page.</p><p>It goes on.</p>"
    lines = ["A long story that fills most of the page.", "It goes on."]
    for frame in ("<div class='content-sidebar-wrap'>{}</div>", "<div class='with-sidebar'>{}</div>", "<div class='sidebar'>{}</div>",
                  "<form><input><label>Find</label><button>Go</button>{}</form>", "<div class='notice'><article>{}</article></div>"):
        page = frame.format(story) + "<div class='site-footer'>Imprint</div><div class='wide sidebar'>More</div>"
        assert html_text.text_lines(page)[0] == lines
    inside = "<article><section id='related-work'>One</section><h2 id='search-results'>Two</h2><h2 id='comments'>Three</h2><p class='share'>x</p></article>"
    assert html_text.text_lines(inside + story)[0] == ["One", "Two", "Three", *lines]


def test_left_out_elements_end_without_closing_tag():
    page = (
        "<p class='notice'>Note<p>One<p>Two<ul><li class='ad'>Ad<li>Three<ul><li>Four</ul><li>Five</ul>"
        "<table><tr><td class='ad'>Ad<td>Six<tr class='ad'><td>Ad<tr><td>Seven</table><div><p class='ad'>Ad</div>Eight"
    )
    assert html_text.text_lines(page)[0] == ["One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight"]


def test_views_of_one_page_keep_its_story():
    story = "<div>Daily News</div><p>A story that all views of the page show.</p><p>It has a second line.</p><p>{} views</p>"
    other = "<div>Daily News</div><p>Something else happened on the same day in another town.</p>"
    markup = [("/a", story.format(n)) for n in (17, 18, 19)] + [("/b", other)]
    pages = [html_text.Page(n, None, "h", path, *html_text.text_lines(text)) for n, (path, text) in enumerate(markup)]
    texts = [text for _, _, text in html_text.page_texts(pages)]
    assert texts[:3] == [f"A story that all views of the page show.\nIt has a second line.\n{n} views" for n in (17, 18, 19)]
    assert texts[3] == "Something else happened on the same day in another town."


def test_nearest_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 8)).round(3)
    vectors[200:260] = vectors[0]  # one vector makes up a fifth of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 8), (920, [float("nan")] * 8), (930, [1.0]), (940, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = neighbours.nearest(table, table.where("id % 10 = 0"), k=3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 10):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(300), -score))[:3].tolist()
        found = [r["id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])]
        hits += len(set(want) & set(found))
        if query in (0, *range(200, 260, 10)):
            assert found == want
    assert len(got) == 90 and hits >= 81
    assert neighbours.nearest(table.limit(0), table.limit(0), k=3).count() == 0
