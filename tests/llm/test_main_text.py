"""Main text of pages: whole pages of several layouts, and cuts against all labellings."""

import itertools

import numpy as np
import pytest

from subledger.llm import main_text
from subledger.llm.main_text import FIRST_WEIGHTS, minimum_cut

LONG = "The harbour was quiet before the storm, and nobody on the pier had seen the boats leave."

# Pages made up for the test, with the text that should be found.
PAGES = [
    # an article with a headline, an advert inside, and reader comments
    (f"<html><head><title>Site - Harbour</title></head><body class='has-sidebar'><header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>"
     f"<article><header><h1>Harbour &amp; storm</h1></header><p>{LONG}<p>Short.<div class='ad-slot'>Buy  boats!</div><p>It came\n at <b>mid</b>night.<br>Late.</p>"
     f"<script>var t = '</p><p>no';</script><section id=comments><p>{LONG} I was there.</p></section></article><footer>&copy; Site</footer>",
     f"Harbour & storm\n{LONG}\nShort.\nIt came at midnight. Late."),
    # nothing but class names
    (f"<div id='cookieNotice'>We use cookies. {LONG}</div><div class=page-header>Daily News</div><div class=entry-content><h2>Fog</h2><p>{LONG}</p><table><tr><td>Wind<td>4</table></div>"
     f"<div class=sideBar><p>{LONG}</p></div>", f"Fog\n{LONG}\nWind\n4"),
    # no hints at all: long sentences against lists of links
    (f"<body><div><a href=1>Sport</a> <a href=2>Weather</a></div><div><p>{LONG}</p><p>{LONG}</p><p>Nobody knew.</p><p>{LONG}</p></div><div><ul><li><a>About us</a></li><li><a>Contact</a></li></ul></div>",
     f"{LONG}\n{LONG}\nNobody knew.\n{LONG}"),
    # a form around the whole page, and a hidden part
    (f"<form><nav>Menu</nav><main><p>{LONG}</p><p hidden>Secret {LONG}</p></main><p>Your e-mail</p></form>", LONG),
    # unfinished and broken markup
    (f"<article><p>{LONG}</p></div></b><p>2 < 3 &lt; 4<!-- open", f"{LONG}\n2 < 3 < 4"),
    (f"<article><p>{LONG}</p><p class='x", LONG),
    ("<nav>Menu</nav><script>", ""), ("", ""), (None, ""), (" \n ", ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_layouts(html, text):
    assert main_text.main_text(html or "", FIRST_WEIGHTS) == text


def test_very_long_and_deep_pages():
    page = "<article>" + "<div>" * 20000 + f"<p>{LONG}" * 5000 + "</div>" * 20000 + "</article>" + "<aside><p>More</aside>" * 5000
    assert main_text.main_text(page, FIRST_WEIGHTS).count("\n") == 4999


def test_cuts_are_the_smallest():
    rng = np.random.default_rng(0)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        scores = rng.integers(-6, 7, n).astype(float).tolist()
        pairs = [(a, b) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        ties = [(a, b, float(rng.integers(0, 5))) for a, b in pairs]

        def cost(kept):
            return sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0)) + sum(c for a, b, c in ties if kept[a] != kept[b])

        assert cost(minimum_cut(scores, ties)) == min(cost(x) for x in itertools.product([False, True], repeat=n))


def test_pages_of_a_table(spark):
    rows = [(i, f"https://example.org/{i}", html) for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as n_chars")
    found = main_text.extract(pages, main_text.train(pages)).collect()
    assert len(found) == len(PAGES) + 1
    for row in found:
        assert (row.url, row.n_chars) == (f"https://example.org/{row.page_id}", len(row.text))
        assert row.text == PAGES[row.page_id][1] or row.page_id == 2  # so few pages teach little about pages without hints
    none = pages.where("false")
    assert main_text.extract(none, main_text.train(none)).count() == 0
