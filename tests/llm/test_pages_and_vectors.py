"""Page text and near-duplicate vectors. Pages and vectors are made up for the tests."""

import time

import numpy as np

from depotlens.llm import vector_dedup
from depotlens.llm.page_text import Page, extract_text


def test_page_text(stored_rows):
    article = "<article><header><h1>A&amp;B</h1></header><p>One <b>t</b>wo<br>three<p>four &lt;5&gt;</article>"
    pages = [
        (1, "https://a.example/1", "<html><script>var a='</p>'</script><nav>menu</nav><!-- x -->" + article
         + "<div class='comments'>first!</div><footer>&copy;</footer></html>"),
        (2, None, None), (3, "not a url", ""), (4, "http://b.example", "<body><div class='side-bar sidebar'>no</div><div>yes</div> <form>f</form>"),
        (5, "http://b.example", "plain text, 1 < 2"), (5, "http://b.example", "plain text, 1 < 2"),
    ]
    # a line on every page of a site, in a container without a telling name, belongs to the site
    pages += [(100 + i, f"http://c.example/{i}", f"<main><div class=x>Read us daily</div><p>Story {i}</p></main>") for i in range(20)]
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_text(stored_rows(pages, "page_id long, url string, html string")).collect())
    want = {1: "A&B One two three four <5>", 2: "", 3: "", 4: "yes", 5: "plain text, 1 < 2"} | {100 + i: f"Story {i}" for i in range(20)}
    assert got == sorted((p, want[p], len(want[p])) for p, *_ in pages)


def test_names_around_the_article_do_not_discard_it():
    for page in (
        "<body class='single has-sidebar'><p>Text</p></body>", "<body class='sidebar'><p>Text</p>",
        "<div class='content no-sidebar'><p>Text</p></div>", "<article class='post comments-open'><p>Text</p></article>",
        "<div class='widget'><article>Text</article></div>", "<main><div class=widget><article>Text</article></div></main>",
        "<head><title>T</title><meta charset=utf-8><body><p>Text</p></body>", "<head><title>T</title><p>Text</p>", "<head><title>T</title>Text",
        "<article>Text</article><div class=comments><article>A longer answer</article></div>",
        "<div class='site-footer'>no</div><div class='comment-list'>no</div><div id='ad-300x250'>no</div><p>Text</p>",
    ):
        assert Page(page).text() == "Text", page


def test_formulas_and_fallbacks_are_text():
    assert Page("<article>Energy <math><mi>E</mi><mo>=</mo><mi>mc</mi><mn>2</mn></math> holds<noscript> here</noscript></article>").text() == "Energy E=mc2 holds here"


def test_unclosed_markup_takes_no_longer_than_other_text():
    began = time.process_time()
    for page in ("1 <b and " * 120_000, "<p>x</p>" + "1 <b and " * 120_000, "<b '" * 250_000, "<b \"> " * 150_000 + ">", "<!-- " * 200_000):
        Page(page).text()
    assert time.process_time() - began < 30
    assert Page("<p>1</p> a <b c").text() == "1 a <b c" and Page("<p>1</p> a <!-- <b> c").text() == "1 a"


def test_frame_nodes_stay_where_they_say_something_of_their_own(stored_rows):
    body = "<article><h1>Story {}</h1><div class=body>{}</div></article>"
    pages = [(i, f"http://d.example/{i}", body.format(i, f"Report {i}" if i % 10 == 0 else "For subscribers only")) for i in range(300)]
    got = {r.page_id: r.text for r in extract_text(stored_rows(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} Report {i}" if i % 10 == 0 else f"Story {i}" for i in range(300)}


def test_frame_of_small_sites(stored_rows):
    pages = [(10 * n + i, f"http://s{n}.example/{i}", f"<div class=x>Read us daily</div><p>Story {i}</p>") for n in (2, 3, 9) for i in range(n)]
    got = {r.page_id: r.text for r in extract_text(stored_rows(pages, "page_id long, url string, html string")).collect()}
    assert got == {p: f"Story {p % 10}" if p >= 30 else f"Read us daily Story {p % 10}" for p, *_ in pages}


def test_vector_links(stored_rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 32))
    x[100:160] = x[0] + rng.normal(size=(60, 32)) * 0.12
    x[200:220] = x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, [1.0, 2.0], 0), (904, [None] * 32, 0), (905, [], 0)]
    table = stored_rows(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.95 * close.sum()
    assert {got[i].component_id for i in (1, *range(200, 220))} == {1} and got[1].n_links == 20
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))
    assert vector_dedup.link_vectors(table.where("false")).count() == 0


def test_vectors_of_every_length_are_compared(stored_rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(7)
    groups = {4: 30, 16: 90, 24: 120}  # vectors by length; those of 16 and 24 components need codes
    rows, links, first = [], {}, 0
    for width, n in groups.items():
        x = rng.normal(size=(n, width))
        x[1:9] = x[0] + rng.normal(size=(8, width)) * 0.02
        unit = x / np.linalg.norm(x, axis=1)[:, None]
        rows += [(first + i, v.tolist(), 0) for i, v in enumerate(x)]
        links |= {first + i: int(c) - 1 for i, c in enumerate((unit @ unit.T >= 0.95).sum(axis=1))}
        first += n
    got = vector_dedup.link_vectors(stored_rows(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == links
