"""Main texts of pages. All pages are made up for the tests."""

import itertools

import numpy as np

from riskfold.llm import main_text
from riskfold.llm.html_lines import page_lines

PAGES = "page_id long, url string, html string, place string, range int"


def texts(spark, rows, ranges=None):
    pages = spark.createDataFrame([(*r, "p", 1) for r in rows], PAGES)
    return {r["page_id"]: r["text"] for r in main_text.main_texts(pages, ranges).collect()}


def plain_page(own, site="Shop"):
    """A page that marks nothing: only its neighbour tells what belongs to the site."""
    return f"<body><div>{site} home</div><div>All goods</div>{own}<div>Call {site}</div><div>&copy; {site}</div></body>"


def test_lines_shared_with_the_nearest_page_go(spark):
    rows = [(1, "http://a.org/x/1", plain_page("<p>First  text,\nlong &amp; <b>bold</b>.<p>More.")),
            (2, "http://a.org/x/2", plain_page("<p>Second text, which is another.")),
            (3, "http://a.org/y", plain_page("<p>Third text, on something else.")),
            (4, "http://b.org/", plain_page("<p>Alone on its host."))]
    got = texts(spark, rows)
    assert got[1] == "First text, long & bold.\nMore."
    assert got[2] == "Second text, which is another."
    assert got[3] == "Third text, on something else."
    assert "Alone on its host." in got[4]


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, f"http://a.org/x?copy={i}", "<body><p>The same long story on every page.") for i in range(3)]
    assert set(texts(spark, rows).values()) == {"The same long story on every page."}


def test_articles_lose_all_but_their_text(spark):
    html = """<html><head><title>T</title></head><body class="with-sidebar"><header>Site</header><nav><ul><li>Home</ul></nav>
      <div class="cookie-notice">We use cookies</div><main><article><header><h1>Title</h1></header>
      <script>if (a < b) write("<p>no</p>")</script><p>One <i>two</i><br>three &lt;p&gt;<p>A passage that others quote.
      <aside>Read also</aside><form><p>Sign up</p></form><span class="ad">Buy</span><!-- <p>hidden -->
      <p>1 < 2 &nbsp; end</p><section id="comments"><p>First!</p></section></article></main><footer>Imprint</footer>"""
    own = "Title\nOne two three <p>\nA passage that others quote.\n1 < 2 end"
    other = "<article><p>A passage that others quote.</p><p>Another text.</article>"
    got = texts(spark, [(1, "http://a.org/1", html), (2, "http://a.org/2", other)])
    assert got == {1: own, 2: "A passage that others quote.\nAnother text."}


def test_alignment_is_a_longest_common_subsequence():
    def longest(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = ([("other", str(x)) for x in rng.permutation(12)[:rng.integers(0, 12)]] for _ in range(2))
        shared = [a[i] for i in sorted(main_text.shared_lines(a, b))]
        assert len(shared) == longest(a, b) == longest(shared, b)


def test_ranges_do_not_change_the_result(spark):
    rows = [(i, f"http://{'hot' if i % 3 else 'h' + str(i % 5)}.org/{i * 7 % 40}", plain_page(f"<p>Text number {i} of many.", f"s{i % 2}"))
            for i in range(60)]
    assert texts(spark, rows, 1) == texts(spark, rows, 7) == texts(spark, rows, 60)


def test_odd_pages_have_a_row_each(spark):
    rows = [(1, None, None), (2, "http://a.org", ""), (3, "no address", "<p>Text"), (None, None, "no markup"), (4, "http://a.org", "<<<>>> <b <i>"),
            (5, "x://A.org/p", "<p>" + "word " * 100_000), (5, "x://A.org/p", "<p>" + "word " * 100_000), (6, "", "<article>")]
    pages = spark.createDataFrame([(*r, "p", 1) for r in rows], PAGES)
    got = sorted(map(tuple, main_text.main_texts(pages).collect()), key=str)
    assert len(got) == len(rows) and all(r[3] == len(r[2]) for r in got)
    assert [r[3] for r in got if r[0] == 5] == [499_999] * 2
    assert main_text.main_texts(pages.limit(0)).count() == 0
    assert page_lines("<p>a<div>b</div>c") == [("other", "a"), ("other", "b"), ("other", "c")]
