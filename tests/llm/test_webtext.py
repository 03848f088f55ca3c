"""Articles are kept whole, whatever stands in attributes around them."""

from __future__ import annotations

import pytest

from lookback.llm import webtext


@pytest.mark.parametrize(
    "html, want",
    [
        ('<p>See <a href="/posts/hidden-costs" title="Hidden gems">this</a> now</p>', "See this now"),
        ("<p>Not <b hidden>this</b> <i class=x HIDDEN>that</i></p>", "Not"),
        ('<div class="content with-sidebar"><p>Story</p></div><div class="sidebar">Links</div>', "Story"),
        ('<div class="sidebar-layout">Links<article>Story</article></div>', "Story"),
        ('<article>Story</article><div class="related"><article>Other</article></div>', "Story"),
        ('<div class="comments"><p>Nice</p></div><p>Story</p>', "Story"),
    ],
)
def test_article_text(html, want):
    assert webtext.Page(html).text() == want


def test_templates_of_a_part_of_a_large_host(spark):
    menu = "<div>Sections of this part</div>"
    rows = [(i, "http://a.example/x", f"{menu * (i < 60)}<p>Story {i}</p>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.text for r in webtext.extract(spark, pages).collect()} == {f"Story {i}" for i in range(400)}


def test_article_text_that_recurs_stays(spark):
    # Made-up pages of one host: an emphasised word, a common heading and a story
    # that was published many times, beside a box that is on every page.
    box = "<div><p>Follow our daily letter</div>"
    story = "<div><p>The same story as ever, told once more</div>"
    rows = [(i, f"{box}<h2>Summary</h2><p>Story {i} is <em>not</em> true") for i in range(60)]
    rows += [(60 + i, f"{box}{story}") for i in range(60)]
    pages = spark.createDataFrame([(i, "http://a.example/x", h) for i, h in rows], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in webtext.extract(spark, pages).collect()}
    assert got[3] == "Summary\nStory 3 is not true"
    assert got[60] == "The same story as ever, told once more"
