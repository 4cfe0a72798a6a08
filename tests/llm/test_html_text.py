import pytest
from pyspark.sql import functions as F

from tagwatch.llm.html_text import LABELLED, extractor, grow_tree, is_main, main_text

TREE = grow_tree(LABELLED)
LONG = "This paragraph says something at length, so that it is plainly a part of the article and not of anything else on the page."


def test_tree_fits_its_table():
    assert all(is_main(TREE, tuple(row[:-1])) == bool(row[-1]) for row in LABELLED)


# Pages made up for the test.
@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("<p>", ""), ("<script>var a = '</p>'; b();", ""),
    ("<title>No</title><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>Two\n  <b>words</b></p><p>Go.</p></article>"
     "<footer>&copy; All</footer>", "A & B\nTwo words\nGo."),
    ("<article><p>One<p>Two<br>three<ul><li>Four</ul><div class='ad'>Buy!</div><p>Five", "One\nTwo three\nFour\nFive"),
    ("<article><p>Text</p><section id=comments><article><p>First!</p></article></section></article>", "Text"),
    ("<main><form><p>Name<input></form><aside>See also</aside><p>Body&nbsp;text</main>", "Body text"),
    (f"<div><a>Home</a></div><div><a>News</a></div><div>{LONG}</div><div>{LONG}</div><div><a>Imprint</a></div>",
     f"{LONG}\n{LONG}"),
    ("<div><h1>Of frogs</h1>" + "<p>Each of these paragraphs is rather short but part of the text.</p>" * 8 + "<p>The end.</div>",
     "Of frogs\n" + "Each of these paragraphs is rather short but part of the text.\n" * 8 + "The end."),
    ("<article><h2 id=share-of-votes>Votes</h2><section id='related-work'><p>Others</section><div class='ad-slot top'>Buy!</div></article>",
     "Votes\nOthers"),
    ("<article><p class=notice>We moved.<p>One<ul><li class=ad>Buy!<li>Two<ul><li>Three</ul>more</ul><dl><dt>A<dd class=promo>B<dd>C</dl>"
     "<table><tr><td class=widget>x<td>y<tr><td>z</table></article>", "One\nTwo\nThree\nmore\nA\nC\ny\nz"),
])
def test_pages(html, text):
    assert main_text(html, TREE) == text


def test_unclosed_tags_take_linear_time():
    import time
    started = time.perf_counter()
    for tags in ("<p>x", "<div>x</b>", "<li>x", "<b><p>x"):
        assert len(main_text("<article>" + tags * 16_000, TREE)) == 31_999
    assert time.perf_counter() - started < 8


def test_column(spark):
    pages = spark.createDataFrame([(None,), ("<article>" + "<p>word</p>" * 20_000,)], "html string")
    got = [r[0] for r in pages.select(extractor()(F.col("html"))).collect()]
    assert got == ["", "\n".join(["word"] * 20_000)]
    assert pages.where("false").select(extractor()(F.col("html"))).count() == 0
