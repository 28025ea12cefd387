"""Text extraction from made-up web pages with known articles."""

import pytest

from hexagone.llm import page_text
from hexagone.llm.page_blocks import split_page

SCHEMA = "page_id long, url string, html string, text string"


def text_of(spark, pages):
    rows = [(i, url, html, "own") for i, (url, html) in enumerate(pages)]
    result = page_text.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    found = {r["page_id"]: r for r in result.collect()}
    assert len(found) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in found.values())
    return [found[i]["text"] for i in range(len(pages))]


ALONE = [
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One<b>two</b> <i>three</i>\n four<p>five<br>six</article><footer>F</footer>",
     "A & B Onetwo three four five six"),
    ("<script>var a='</p>';</script><style>p{}</style><p>Text</p><!-- <p>no</p> --><form>Name <input></form>", "Text"),
    ("<article><header><h1>Title</h1></header><p>Body</p><div class='share-buttons'>Share</div></article>"
     "<section id=comments><article class='comment'>Nice!</article></section><aside>More</aside>", "Title Body"),
    ("<header><h1>Site</h1></header><main><h1>T</h1><p>x &lt; y &eacute;&#33; a < b</main>", "T x < y é! a < b"),
    ("<form id='page'><div class='menu'>M</div><article>Whole page in a form</article></form>", "Whole page in a form"),
    ("<nav><a>Never closed<article><p>Still read</article>", "Still read"),
    ("<body class='with-sidebar'><div id='sidebar'>S</div><div class='post'>P<ul><li>1<li>2</ul></div>", "P 1 2"),
    ("<div class='cookie-notice'>Cookies?</div><p hidden>h</p><p style='display: none'>n</p><p>shown</p><p>cut <b off", "shown cut"),
    ("<nav>only</nav>", ""), ("", ""), (None, ""), ("plain words", "plain words"), ("<article>" + "<p>long" * 3000, "long " * 2999 + "long"),
]


def test_markup_alone(spark):
    """Pages without a common site: what their own markup says decides."""
    assert text_of(spark, [(None, html) for html, _ in ALONE]) == [text for _, text in ALONE]


def site_page(i, article=False):
    inner = f"<p>Story {i} begins</p><div class='x7'>Read our app</div><p>and ends {i * i}</p>"
    body = f"<article>{inner}</article>" if article else f"<div class='x2'>{inner}</div>"
    return f"<body><div class='x1'>Welcome to the site</div>{body}<div class='x3'>Made by us</div></body>"


@pytest.mark.parametrize("article", [False, True])
def test_site_template_is_cut_where_nothing_names_it(spark, article):
    pages = [(f"https://User@Site.example:80/{i}", site_page(i, article)) for i in range(30)]
    assert text_of(spark, pages) == [f"Story {i} begins and ends {i * i}" for i in range(30)]


def test_one_page_has_no_template(spark):
    assert text_of(spark, [("http://one.example/", site_page(1))]) == [
        "Welcome to the site Story 1 begins Read our app and ends 1 Made by us"]


def test_articles_copied_across_a_site_stay(spark):
    copy = "<nav>Menu</nav><article><h1>Same</h1><p>Same text</p><p>Other {}</p></article>"
    pages = [("http://copies.example/", copy.format(i % 2)) for i in range(40)]
    assert text_of(spark, pages) == [f"Same Same text Other {i % 2}" for i in range(40)]


def test_no_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_branches_are_equal_where_only_numbers_differ():
    a, b, c = (split_page(f"<div id='post-{x}'><p>text</p></div>")[0][0] for x in ("10", "270", "x"))
    assert a.branches == b.branches != c.branches
