"""Page texts: what markup decides, what neighbouring pages decide, and the alignment against a table of all lengths.

The pages are made up for the tests.
"""

import random

from shelfwise.llm import extraction
from shelfwise.llm.htmltext import aligned, page_lines


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as row")
    return {r["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()}


def lines(page):
    return [text for _, text in page_lines(page)]


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- ad > 1 --><div class="ad">Buy</div>
<div id="cookie-notice">We use cookies</div><article class="post"><header><h1>Caf&eacute; &amp; &#x42;ar</h1><p>by somebody</p></header>
<p><b>First&nbsp; line<br>goes
on</b> <a title="a > b">here</a>.<p class=x>Second &lt;b&gt; &am <ul><li>one<li>two <i>x</i>y</ul><table><tr><td>a<td>b</table>
<form><input><label>Mail</label></form><aside>More</aside><section class="comments"><article><p>Nice!</p></article></section>Last</article>
<div class="sidebar">Side</div><footer>&copy; 2025</footer></body></html>"""


def test_marked_article_without_everything_around_it(spark):
    wanted = "Café & Bar\n\nFirst line goes on here.\n\nSecond <b> &am\n\none\n\ntwo xy\n\na b\n\nLast"
    rows = [(1, "http://a.org/1", ARTICLE), (2, "http://a.org/2", ARTICLE), (2, "http://a.org/2", ARTICLE), (3, None, ARTICLE), (4, "x", None), (5, "", ""), (6, None, "<p")]
    assert texts(spark, rows) == {1: wanted, 2: wanted, 3: wanted, 4: "", 5: "", 6: ""}


def test_unmarked_pages_lose_what_their_neighbours_share(spark):
    def page(*body):
        return "".join(f"<div>{x}</div>" for x in ("Home News", *body, "All rights reserved"))

    rows = [(k, f"https://A.org/news/{k}?from={k % 3}", page(f"Story {k}", "A line of its own " * k, "Home News")) for k in range(10, 30)]
    rows += [(100, "https://b.org/1", page("Alone"))]
    rows += [(200 + k, "https://c.org/same?x=%d" % k, page("Copy")) for k in range(5)]
    result = texts(spark, rows)
    assert all(result[k] == f"Story {k}\n\n{'A line of its own ' * k}".strip() for k in range(10, 30))
    assert result[100] == "Home News\n\nAlone\n\nAll rights reserved"
    assert all(result[200 + k] == "Home News\n\nCopy\n\nAll rights reserved" for k in range(5))


def test_marked_articles_lose_what_the_site_adds_to_them(spark):
    def page(k, *more):
        own = "".join(f"<p>Sentence {k} {j}.</p>" for j in range(5))
        return f"<article><h1>Story {k}</h1><div>Read this aloud</div>{own}<p>Said by all.</p>{''.join(more)}<ul><li>Send by mail<li>Print</ul></article>"

    rows = [(k, f"https://a.org/{k}", page(k)) for k in range(10, 15)]
    # Articles that were copied, but for one line, keep lists of their own.
    rows += [(k, f"https://b.org/{k}", page(1, f"<p>Version {k}</p>")) for k in range(20, 23)]
    result = texts(spark, rows)

    def wanted(k, *more):
        return [f"Story {k}", *(f"Sentence {k} {j}." for j in range(5)), "Said by all.", *more]

    assert all(result[k].split("\n\n") == wanted(k) for k in range(11, 14))
    site = ["Read this aloud", "Send by mail", "Print"]
    for k, lines_of_page in [(10, wanted(10)), (14, wanted(14)), *((k, wanted(1, f"Version {k}")) for k in range(20, 23))]:
        assert result[k].split("\n\n") == [lines_of_page[0], site[0], *lines_of_page[1:], *site[1:]]


def test_neighbours_do_not_depend_on_ranges(spark):
    rows = [(k, f"h{k % 3}", f"/{k:04d}") for k in range(300)] + [(1000 + k, "h1", "/0001") for k in range(200)]
    pages = spark.createDataFrame(rows, "row long, host string, path string")
    paths = sorted({(h, p) for _, h, p in rows})
    wanted = {}
    for k, (host, path) in enumerate(paths):
        around = [paths[j] if 0 <= j < len(paths) and paths[j][0] == host else None for j in (k - 1, k + 1)]
        wanted[host, path] = tuple(x and int(x[1][1:]) for x in around)
    assert {(r[0], r[1]): (r[2], r[3]) for r in extraction.neighbouring_paths(pages).collect()} == wanted


def test_no_pages_give_no_rows(spark):
    assert extraction.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_broken_and_unusual_markup():
    assert lines("<main><p>a < b and c</p><script>x</main>") == ["a < b and c"]
    assert lines("<div><span>x</div>y</span>z") == ["x", "yz"]
    assert lines("<p>a<!-- b --><!---->c<!-- open") == ["ac"]
    assert lines("<P CLASS='Ad-Slot'>no</P><p hidden>no<p style='display: none'>no<p>yes") == ["yes"]
    assert lines("<form id=all><p>no</p><main><p>yes</p></main></form>") == ["yes"]
    assert lines("<p>" * 20000 + "<b>deep" * 300) == ["deep" * 300]
    assert lines("<a href='" + "x" * 100000) == []
    assert lines('<a b="' * 2000) == []


def test_alignment_is_longest():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places, rest = aligned(a, b), iter(b)
        assert len(places) == best[-1][-1] and all(a[k] in rest for k in places)
    shuffled = random.Random(3).sample(range(20000), 20000)
    assert len(aligned(shuffled, list(range(20000)))) > 200
