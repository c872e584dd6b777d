"""Main text of pages built for the tests, and the minimum cut against every labelling."""

from __future__ import annotations

import random
from itertools import product

import pytest

from aerolake.llm.maintext import main_blocks, main_text, train
from aerolake.llm.mincut import smooth_labels

LONG = "This sentence is long enough, and has the marks, that running text usually has. " * 3
AROUND = (
    "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t='</p>';</script></head><body class='has-sidebar'>"
    "<header><h1>Site name</h1></header><nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>%s"
    "<footer>&copy; 2024 Site</footer></body></html>"
)


def _cost(scores, edges, labels):
    return sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x) + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])


def test_minimum_cut_equals_the_best_of_all_labellings():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}
        best = min(_cost(scores, edges, x) for x in product([True, False], repeat=n))
        assert _cost(scores, edges, smooth_labels(scores, edges)) == pytest.approx(best)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<article><h1>Title</h1><p><b>First&amp;\n  part.<br><p>To.</p></article><div class='ad'>Buy this now, it is good.</div>", ["Title", "First& part.", "To."]),
        (f"<div class='c1'><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>", [LONG.strip(), "Short.", LONG.strip()]),
        (f"<main><p>{LONG}</p><form><label>Mail</label><input><button>Send</button></form></main>", [LONG.strip()]),
        (f"<article><p>{LONG}</p><section id='comments'><article class='comment'><p>{LONG}</p></article></section></article>", [LONG.strip()]),
        (f"<form id='aspnet'><main><ul><li>One</li><li>Two</li></ul><aside>{LONG}</aside></main></form>", ["One", "Two"]),
        (f"<div class='cookie-notice'><p>{LONG}</p></div><div id='content'><table><tr><td>1</td><td>2</td></tr></table></div>", ["1", "2"]),
        ("", []),
    ],
)
def test_boilerplate_is_left_out(body, expected):
    assert main_blocks(AROUND % body) == expected


@pytest.mark.parametrize(
    "body",
    [
        "<div class='page has-sidebar'><article><h1>Title</h1><p>%s</p></article></div>",
        "<article class='post comments-open'><h1>Title</h1><p>%s</p></article>",
        "<div class='widget'><main><h1>Title</h1><p>%s</p></main></div>",
        "<div class='sidebar'><article><h1>Title</h1><p>%s</p></article></div>",
        "<article><h1>Title</h1><section class='discussion'><p>%s</p></section></article>",
        "<article><h1>Title</h1><div class='warning'><p>%s</p></div></article>",
        "<article><h1>Title</h1><section class='related-work'><p>%s</p></section></article>",
    ],
)
def test_telling_words_do_not_hide_an_article(body):
    assert main_blocks(AROUND % (body % LONG)) == ["Title", LONG.strip()]


def test_long_running_text_outweighs_a_marked_wrapper():
    assert main_blocks(AROUND % ("<div class='widget'>" + f"<p>{LONG * 12}</p>" * 5 + "</div>")) == [(LONG * 12).strip()] * 5


def test_teasers_stay_out():
    teasers = "<div class='related-posts'><article><h3><a href='/a'>Another title</a></h3></article></div>"
    assert main_blocks(AROUND % f"<article><p>{LONG}</p></article>{teasers}") == [LONG.strip()]


@pytest.mark.parametrize(
    "body",
    [
        "<article><p>%s</p><div class='reader-comments'><p>%s</p></div></article>",
        "<article><p>%s</p><div class='ad-slot'>%s</div></article>",
        "<article><p>%s</p><div class='notice'>%s</div></article>",
        "<article><p>%s</p></article><div class='comments-area'><p>%s</p></div>",
        "<article><p>%s</p></article><aside><p>%s</p></aside>",
    ],
)
def test_text_beside_the_article_stays_out_however_long(body):
    assert main_blocks(AROUND % (body % (LONG, LONG * 4))) == [LONG.strip()]


def test_very_deep_pages():
    """Made-up pages that leave many elements open: work must not grow with the square of the depth."""
    assert main_blocks(f"<article><p>{LONG}</p>" + "<div>x" * 100_000)[0] == LONG.strip()
    assert main_blocks("<div class='widget'>" * 50_000 + "<span></p></b>" * 50_000 + f"<main>{LONG}</main>") == [LONG.strip()]


def test_broken_and_missing_pages():
    for html in (None, "", "<", "<p", "</p></div>", "<script>", "&#xFFFFFF;", "<a><a><li></a>" * 50):
        assert isinstance(main_blocks(html), list)


def test_every_page_gets_a_row(spark):
    page = AROUND % f"<article><p>{LONG}</p></article>"
    pages = spark.createDataFrame([(1, "u", page), (None, None, None), (2, "v", "")], "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    got = sorted((r.page_id or 0, r.url, r.text) for r in main_text(pages, train(pages)).collect())
    assert got == [(0, None, ""), (1, "u", LONG.strip()), (2, "v", "")]
    assert main_text(pages.limit(0), train(pages.limit(0))).count() == 0
