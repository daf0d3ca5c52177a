"""Language identification, toxicity and page text on small made-up tables."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from recsmith.llm import language_id, toxicity
from recsmith.llm.pages import extract_main_text, read_page, style_trees

# Letters of two made-up languages.
LETTERS = {"aa": "abeiklmnostu", "bb": "acdeghlnorstw"}


def _text(random, lang: str, n: int) -> str:
    """Words of the language, the first ones far more often than the last."""
    own = np.random.default_rng(len(LETTERS[lang]))
    words = ["".join(own.choice(list(LETTERS[lang]), own.integers(2, 8))) for _ in range(300)]
    return " ".join(words[int(300 * x)] for x in random.random(n) ** 3)


def test_language_by_compression(spark):
    random = np.random.default_rng(1)
    rows = [(i, _text(random, lang, 60), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 ½ ² ① ?!", "bb"), (903, _text(random, "bb", 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in language_id.predict_languages(docs).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:200]]) > 0.95
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.predict_languages(unlabelled).collect()} == {"und"}


def _segments(scores: np.ndarray, start: int = 0) -> list[tuple[int, int, float]]:
    """All maximal segments: the best one, then those on its left and right."""
    sums = [(round(scores[i:j].sum(), 9), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best, _, i, j = max(sums, default=(0, 0, 0, 0))
    if best <= 0:
        return []
    return [*_segments(scores[:i], start), (start + i, start + j, best), *_segments(scores[j:], start + j)]


def test_maximal_segments():
    assert [s[:2] for s in toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))] == [(0, 1), (2, 3), (4, 11)]
    random = np.random.default_rng(2)
    for _ in range(200):
        scores = random.normal(-0.3, 1, 30)
        assert [(i, j, round(s, 9)) for i, j, s in toxicity.maximal_segments(scores)] == _segments(scores)
    assert toxicity.maximal_segments(np.array([])) == []


def test_segments_of_very_long_texts_take_linear_time():
    def seconds(n: int) -> float:
        # Falling sums make every segment start below all earlier ones.
        scores = np.tile([1.0, -1.5], n)
        start = time.perf_counter()
        assert len(toxicity.maximal_segments(scores)) == n
        return time.perf_counter() - start

    assert seconds(400_000) < 20 * max(seconds(40_000), 0.05)


def test_toxicity_on_held_out_documents(spark):
    random = np.random.default_rng(4)
    docs, labels = [], []
    for i in range(800):
        words = [f"w{k}" for k in random.integers(0, 200, 120)]
        if i % 5 == 0:
            for place in random.integers(0, 100, 6):
                words.insert(place, f"slur{random.integers(0, 4)}")
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs += [(900, None), (901, ""), (902, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("segments", F.lit(0))
    known = spark.createDataFrame([*labels, (900, 1), (901, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.predict_toxicity(table, known).collect()}
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows.values())
    held_out = [i for i, _ in labels if rows[i].held_out]
    assert np.mean([rows[i].predicted == labels[i][1] for i in held_out]) > 0.97
    assert [rows[i].predicted for i in (900, 901, 902)] == [0, 0, 0]
    nothing = toxicity.predict_toxicity(table, known.limit(0)).agg(F.sum("predicted"), F.count("*")).first()
    assert tuple(nothing) == (0, len(docs))


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title &amp; more</h1></header><p><b>One<br>two&nbsp; three<p>Four <i>five</i>.
<aside>Side</aside><form><input>Sign up</form><div class="comments"><p>First!</p></div><table><tr><td>a<td>b</table></article>
<footer>&copy; x</footer>"""


def test_declared_article(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "http://a.example/3", ""), (4, "x", "plain <b>text"), (1, "http://a.example/1", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()]
    text = "Title & more\nOne two three\nFour five.\na\nb"
    assert found == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0), (4, "plain text", 10)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_site_style_tree_cuts_what_every_page_repeats(spark):
    page = '<body><div class="top">Welcome to the site</div><div class="body"><p>Story number {}</p></div><div class="end">Call us</div>'
    rows = [(i, f"http://b.example/{i}", page.format(i)) for i in range(20)] + [(99, "http://other.example/", page.format(99))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story number {i}" for i in range(20))
    assert found[99] == "Welcome to the site\nStory number 99\nCall us"


def test_deep_and_broken_markup():
    assert [b.text for b in read_page("<div>" * 3000 + "x" + "</p></b></div>" * 10 + "<p").blocks] == ["x", "<p"]


def test_copies_of_a_page_do_not_make_its_text_furniture(spark):
    page = "<body><div><p>Story number {}</p></div>"
    rows = [(i, f"http://c.example/{i}", page.format(max(0, i - 7))) for i in range(10)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story number {max(0, i - 7)}" for i in range(10)}


def test_names_on_wrappers_do_not_drop_the_main_text():
    story = "<p>" + "A long story. " * 20
    for wrapper in ('div class="site no-sidebar"', 'article class="post has-comments"', 'div class="sidebar-layout"'):
        page = f'<{wrapper}>{story}</p><div class="related"><p>More</p></div></{wrapper.split()[0]}>'
        assert [b.text for b in read_page(page).blocks] == [("A long story. " * 20).strip()]
    short = '<article class="post has-comments"><p>Short</p></article><p>' + "Another text. " * 9
    assert [b.text for b in read_page(short).blocks][0] == "Short"


def test_articles_are_judged_like_the_rest_of_a_page(spark):
    teasers = '<body><main><p>{}</p></main><article class="teaser">See {}</article>'
    inner = '<body><article><div class="call">Call us today</div><p>{}</p></article>'
    rows = [(i, f"http://d{i % 2}.example/{i}", (inner if i % 2 else teasers).format(f"Long story number {i}", i)) for i in range(20)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Long story number {i}" + ("" if i % 2 else f"\nSee {i}") for i in range(20)}


def test_presentation_tells_menus_from_stories(spark):
    """Links that vary somewhat but are always laid out alike are furniture; no tag or name declares them."""
    links = ["About|Contact|Help", "About|Contact|Jobs", "Shop|Contact|Help", "About|Terms|Help"]
    rows = []
    for i in range(20):
        menu = "".join(f"<li>{name}</li>" for name in links[i % 4].split("|"))
        story = "".join(f"<p>Part {k} of story {i}</p>" for k in range(1, 2 + i % 4))
        rows.append((i, f"http://e.example/{i}", f"<body><div><ul>{menu}</ul></div><section>{story}</section>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {i: "\n".join(f"Part {k} of story {i}" for k in range(1, 2 + i % 4)) for i in range(20)}
    whole = {r.page_id: r.text for r in extract_main_text(pages, least_importance=0.0).collect()}
    assert all("Contact" in text or "Terms" in text for text in whole.values())


def test_importance_of_branches(spark):
    pages = [f"<div class=a><p>Same</p></div><div class=b><p>Text {i}</p></div><div class=c>{'<p>x</p>' * (i + 1)}</div>" for i in range(8)]
    table = spark.createDataFrame([("h", p) for p in pages + pages[:1] * 9], "host string, html string")
    found = sorted(round(r.importance, 6) for r in style_trees(table).collect())
    # Branch a and its text never vary; b varies in content only, its text always; c and its parts vary in both.
    assert found == [0.0, 0.0, 0.5, 1.0, 1.0, 1.0]
