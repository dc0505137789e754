import random

import pytest

from factloom.llm import html

# Made-up pages for the test.
PAGE = """<!DOCTYPE html><html><head><title>Menu words that are many and more of them</title><style>p{{}}</style>
<script>var t="</p><article>";</script></head><body><nav><ul><li><a href="/a">one two three</a></li><li><a href='/>'>four</a></li></ul></nav>
<!-- <p>not this</p> --><div class="ad">Buy this now and be happy for ever and ever</div><article>{}</article>
<div class="comments"><p class="comment">I liked this text very much, thank you.</p></div><footer>&copy; me &middot; all of the rights</footer></body></html>"""
BODIES = {
    "<h1>Title</h1><p>First <b>bold</b>er\n\t words &amp; more&nbsp;text.</p><p>Second&lt;1&gt; line<br>goes on</p>": "Title\nFirst bolder words & more text.\nSecond<1> line goes on",
    "<p>Short.</p>": "Short.",
    "<h1>A &am</h1><p><b>open<br><p></p><p>café 日本 &#x1F642;": "A &am\nopen\ncafé 日本 🙂",
    "<p>" + "long words here " * 20000 + "</p>": ("long words here " * 20000).strip(),
}


def test_only_the_article_is_kept(spark):
    rows = [(k, f"http://x/{k}", PAGE.format(body)) for k, body in enumerate(BODIES)]
    rows += [(90, None, None), (91, "u", ""), (92, "u", "<p></p>"), (93, "u", "<"), (0, "http://x/0", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'old' as text")
    found = html.extract_text(pages).collect()
    wanted = dict(enumerate(BODIES.values())) | {90: "", 91: "", 92: "", 93: "<"}
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found if r.page_id != 93} == {k: v for k, v in wanted.items() if k != 93}
    assert all(r.n_chars == len(r.text) for r in found)


def test_scores_learned_from_other_pages(spark):
    labelled = spark.createDataFrame([(PAGE.format(b),) for b in BODIES], "html string")
    plain = PAGE.format("<p>The text of this page.</p>").replace("article>", "section>")
    pages = spark.createDataFrame([(1, "u", plain)], "page_id long, url string, html string")
    assert html.extract_text(pages, labelled).first().text == "The text of this page."


def test_the_stretch_has_the_highest_sum():
    random.seed(1)
    for _ in range(300):
        scores = [random.randint(-4, 4) for _ in range(random.randint(0, 12))]
        begin, end = html.best_stretch(scores)
        sums = {(i, j): sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1)}
        assert sums[begin, end] == max(sums.values())


LONG = "words of somebody else " * 1500
OTHER_PARTS = {
    "comments after the article": f"<article><p>Own text here.</p></article><div class='comments'><p>{LONG}</p><p>Me too.</p></div>",
    "comments in the article": f"<article><p>Own text here.</p><section id=comments><p>{LONG}</p></section></article>",
    "footer with a paragraph": f"<article><p>Own text here.</p></article><footer><p>{LONG}</p></footer>",
    "plain footer": f"<article><p>Own text here.</p></article><footer>{LONG}</footer>",
    "advert inside": f"<article><p>Own text</p><aside class='advert'><p>{LONG}</p></aside><p>here.</p></article>",
    "form inside": f"<article><p>Own text</p><form><p>{LONG}</p><input name=x></form><p>here.</p></article>",
    "stray quote": '<article><p class="lead"">Own text here.</p></article><p title=">">other</p>',
    "nameless blocks": f"<div class='x1'>{LONG}</div><article class='has-sidebar'><p>Own text here.</p></article><div class='x2'><p>{LONG}</p></div>",
    "menu never closed": "<div class=menu>one two<article><p>Own text here.</p></article>",
    "advert never closed": f"<article><p>Own text here.</p><div class=ad>{LONG}</article>",
}


@pytest.mark.parametrize("name", OTHER_PARTS)
def test_other_parts_are_left_out(name):
    scores = html.learn_scores([PAGE.format(b) for b in BODIES])
    found = html.main_text(f"<html><head><title>Title</title></head><body>{OTHER_PARTS[name]}</body></html>", scores)
    assert found.replace("\n", " ") == "Own text here."


def test_lists_tables_and_quotes_in_the_article_stay():
    scores = html.learn_scores([PAGE.format(b) for b in BODIES])
    items = [f"item {k}" for k in range(40)]
    body = f"<header><h1>Head</h1></header><ul>{''.join(f'<li>{x}' for x in items)}</ul><table><tr><td>a<td>b</table><blockquote>c</blockquote><p>d</p>"
    assert html.main_text(PAGE.format(body), scores).split("\n") == ["Head", *items, "a", "b", "c", "d"]


def test_broken_pages_take_little_time():
    for part in ["<b>", "<div>", "<b></i>", "<div class=ad>", '<a href="', "<p", "</div>", "<li>x"]:
        html.main_text(part * 100_000, {})


def test_no_pages(spark):
    assert html.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
