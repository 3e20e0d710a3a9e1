"""URL rules, main text and embeddings, on small tables made up here."""

from __future__ import annotations

import time

import numpy as np
import pytest

from salesmart.llm import embedding_dedup, main_text, url_rules

RULES = [("net/", True), ("example.net/en/", False), ("a.example.net/en/x", True), ("org/fr/", False)]


def test_url_rules(spark):
    urls = {
        "http://EXAMPLE.net/en/1?q": "example.net/en/", "x://a.example.net/en/xy": "a.example.net/en/x", "http://b.net/": "net/", "http://b.net": None, "http://planet/": None,
        "http://w.org/fr/?a://b.net/": "org/fr/", "no scheme.net/": None, "": None, None: None, "http://é.net/é": "net/",
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in url_rules.judged_urls(pages, RULES).collect()}
    blocks = dict(RULES)
    for i, rule in enumerate(urls.values()):
        assert (got[i].rule, got[i].verdict) == (rule, "block" if blocks.get(rule) else "allow")
    assert url_rules.judged_urls(pages.limit(0), RULES).count() == 0 and {r.verdict for r in url_rules.judged_urls(pages, []).collect()} == {"allow"}


LONG = "The cat sat on the mat and it was with the dog that was in the house for a very long time."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<nav><a>Home</a></nav><article><header><h1>Title</h1></header><p>{LONG}<p>Short.<aside>Ad</aside></article><footer>x</footer>", f"Title\n{LONG}\nShort."),
        (f"<body><div class='cookie-notice'>{LONG}</div><div id=content><h2>A &amp; B</h2><p>{LONG}</p><ul><li><a>More</a></li></ul></div></body>", f"A & B\n{LONG}"),
        (f"<main class='with-sidebar'><p>{LONG}</p></main><section class=comments><article><p>{LONG}!</p></article></section>", LONG),
        ("<p>a\n <b>b</b><br>c</p><script>var x='<p>no</p>'</script><style>p{}</style><!-- no -->", "a b c"),
        ("plain &lt;text&gt;", "<text>"), ("", ""), ("<p></p>", ""), ("<div><p>unclosed <b>bold", "unclosed bold"),
    ],
)
def test_main_text(html, text):
    assert main_text.extract(html) == ("plain " + text if html.startswith("plain") else text)


@pytest.mark.parametrize(
    "tag",
    [
        "article class='post category-cookies'", "article class='post comments-open'", "article class='post social'", "main id=promo", "div id=page class='site has-banner'",
        "div id=page class='site banner'", "div class='content has-sidebar'", "div class='content sidebar-left'", "div class='content comments'",
    ],
)
def test_words_do_not_discard_the_text_of_a_page(tag):
    name = tag.split()[0]
    discussion = f"<ol class=comments><li class=comment><p>{LONG}</p><li class=comment><p>{LONG}</p></ol>"
    page = f"<div class=cookies><p>Cookies.</p></div><{tag}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><div class=ad>{LONG}</div></{name}>{discussion}"
    assert main_text.extract(page) == f"Title\n{LONG}\n{LONG}"
    assert main_text.extract(f"<{tag}><h1>Title</h1><p>{LONG}</p>{discussion}</{name}>") == f"Title\n{LONG}"


def test_long_notices_and_discussions_stay_out():
    assert main_text.extract(f"<div class=cookies><p>{LONG}</p></div><h1>Lamp</h1><p>Price 5</p>") == "Lamp\nPrice 5"
    comments = f"<div class=comments>{f'<div class=comment><p>{LONG}</p></div>' * 5}</div>"
    assert main_text.extract(f"<div><p>{LONG}</p></div>{comments}") == LONG
    assert main_text.extract(f"<div class=widget>{comments}</div><div><p>{LONG}</p></div>") == LONG
    assert main_text.extract(comments) == "\n".join([LONG] * 5)


@pytest.mark.parametrize("text", ["这是一个关于城市历史的长段落，介绍了它的建筑、人民和文化传统。" * 3, "La città antica conserva numerosi monumenti, chiese, palazzi storici visitabili tutto l'anno.", "A short note."])
def test_pages_in_any_language_keep_their_text(text):
    menu = "<ul><li><a href=/a>Home page</a></li><li><a href=/b>About us</a></li></ul>"
    assert main_text.extract(f"<body>{menu}<div><p>{text}</p></div></body>") == text


def test_links_cells_and_formulas_of_an_article_stay():
    formula, table = "<math><mi>m</mi><mo>=</mo><mn>3</mn></math>", "<table><tr><td><a href=b>Berlin</a></td><td>3.5</td></tr></table>"
    page = f"<article><p>{LONG} {formula}</p><ul><li><a href=x>Linked item</a></li></ul>{table}</article>"
    assert main_text.extract(page) == f"{LONG} m=3\nLinked item\nBerlin\n3.5"
    assert main_text.extract(f"<article><p><a><b><i><u><s><q><em><tt><big><small>x</a> {LONG}</p></article>") == f"x {LONG}"


def test_deeply_nested_pages_take_time_in_proportion():
    started = time.process_time()
    assert main_text.extract("<div>" * 8000 + "<p>some text" * 8000).count("\n") == 7999
    assert time.process_time() - started < 5


def test_hosts_of_any_length(spark):
    rules = url_rules.RuleArray(np.frombuffer(url_rules.RuleArray.pack(RULES), np.uint8))
    assert rules.match(["a." * 200_000 + "example.net", "x" * 400_000, "b" * 30 + ".net"], ["/en/1", "/", "/"]) == [("example.net/en/", False), None, ("net/", True)]


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "<p>x</p>", 2)], "page_id long, url string, html string, text int")
    assert sorted(tuple(r) for r in main_text.main_texts(pages).collect()) == [(1, None, ""), (2, "u", "x")]
    assert main_text.main_texts(pages.limit(0)).count() == 0


def test_vectors_against_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 64))
    vectors = [(c + random.normal(size=64) * random.choice([0.02, 0.15, 0.3])).tolist() for c in centres for _ in range(20)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900 + i, vectors[0], 0) for i in range(5)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0] * 3, vectors[0]]
    rows += [(1000 + i, v, 0 if i < 6 else None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1007))
    known = [r for r in rows if r[0] < 1000]
    unit = np.array([v for _, v, _ in known])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    same = np.array([label for *_, label in known])
    near = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    expected = near.sum(1) - 1
    links = np.array([got[i].n_links for i, *_ in known])
    assert (links <= expected).all() and links.sum() >= 0.95 * expected.sum()


def test_vectors_of_several_lengths(spark):
    random = np.random.default_rng(4)
    rows = []
    for length, pairs in ((64, 150), (96, 80), (32, 10)):
        for v in random.normal(size=(pairs, length)):
            rows += [(len(rows) + i, (v + i * 0.01 * random.normal(size=length)).tolist(), 0) for i in range(2)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all((got[i].n_links, got[i].component_id) == (1, i - i % 2) for i in range(len(rows)))


@pytest.mark.parametrize("vectors", [1000, 10_000_000, 100_000_000])
def test_table_plans_find_pairs_at_the_threshold(vectors):
    random = np.random.default_rng(6)
    width, tables = embedding_dedup.table_plan(vectors, 0.93)
    assert vectors / 2**width <= embedding_dedup.BLOCK and tables <= 30
    a, other = random.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    other -= (other * a).sum(1)[:, None] * a
    other /= np.linalg.norm(other, axis=1)[:, None]
    cosine = random.uniform(0.93, 0.95, 4000)[:, None]
    b = cosine * a + np.sqrt(1 - cosine**2) * other
    rotations = [embedding_dedup.learn_rotation(a, seed=seed) for seed in range(-(-width * tables // embedding_dedup.BITS))]
    entries = [embedding_dedup.table_entries(v, rotations, width, tables) for v in (a, b)]
    assert (entries[0] == entries[1]).any(1).mean() > 0.95


def test_vectors_in_longer_tables(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "table_plan", lambda *_: (13, 17))
    test_vectors_against_all_pairs(spark)


def test_no_vectors(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
