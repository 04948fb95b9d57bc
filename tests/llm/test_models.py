"""Top-k search, page text, language and toxicity. Pages and insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tunefold.llm import html_text, language, preference, topk, toxicity


def test_top_k_matches_a_full_product(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-3, 4, 5) / 7 for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(7, vectors[7].tolist())]
    odd = [(500, None), (550, [1.0, None, 0.0, 0.0, 0.0]), (600, [float("nan")] * 5), (None, [1.0] * 5), (650, [float("inf")] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.exact_top_k(table, F.col("id") % 50 == 0, k=5).collect()
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert topk.exact_top_k(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_page_text_leaves_out_fixed_and_side_parts(spark):
    page = (
        "<html><head><title>T{i}</title><script>a('</p>')</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies {i}</div><article><p>Subscribe today</p><h1>Title&nbsp;{i} &amp; more</h1>"
        "<p>First  <b>bold{i}</b>\n text<br>next<p>Second {i}</article><aside>Ad {i}</aside>"
        "<div id=comments><p>Nice {i}!</p></div><footer>(c)</footer>"
    )
    rows = [(i, f"http://Host/{i}", page.replace("{i}", str(i))) for i in range(12)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://h2/", "plain < text"), (53, "http://h3/", "<div><p>a<p>b</div>")]
    found = {r.page_id: r.text for r in html_text.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} & more\nFirst bold{i} text next\nSecond {i}" for i in range(12))
    assert [found[i] for i in (50, 51, 52, 53)] == ["", "", "plain < text", "a\nb"]


def test_page_text_survives_wrappers_named_like_side_parts(spark):
    article = "<article><h1>Title</h1><p>Some longer text</p><div class='share'>Send</div></article>"
    comment = "<div id='comments'><article class='comment'><p>A comment that is longer than the whole text</p></article></div>"
    pages = [
        f"<html class='no-sidebar'><body class='has-sidebar'>{article}{comment}</body></html>",
        f"<body><div class='comments-open'><p>Top</p>{article}{comment}</div></body>",
        f"<body><form><main><div class='side menu-open'>{article}</div></main></form><aside><article>Other</article></aside></body>",
        "<body class='has-sidebar'><div><h1>Title</h1><p>Some longer text</p></div><div class='sidebar'>Ad</div></body>",
        "<body><h1>Title</h1><p>Some longer text</p><aside><article>Other</article></aside></body>",
    ]
    rows = [(i, f"http://h{i}/", page) for i, page in enumerate(pages)]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Title\nSome longer text" for i in range(len(pages))}


def test_page_text_reads_names_inside_articles_as_a_whole(spark):
    pages = {
        "<article><header class='entry-header'><h1>Headline</h1></header><p>Text</p></article>": "Headline\nText",
        "<article><p>Text</p><section class='related-work'><p>Others</p></section></article>": "Text\nOthers",
        "<article><p>Text</p><div class='related-posts'>More</div><div class='share-bar 2'>Send</div></article>": "Text",
        "<article><p class=\"a\"\">Kept</p><p title='1 > 0'>Whole</p><p class=it's>Odd</p></article>": "Kept\nWhole\nOdd",
        "<div class='site-header'>Top</div><p>Text</p><div class='blog-comments'>Me</div>": "Text",
    }
    rows = [(i, None, page) for i, page in enumerate(pages)]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(pages.values()))


def test_page_text_without_telling_names_comes_from_the_slots(spark):
    frame = "<div><div>Start</div><div>News</div></div><div><p>{}</p><p>{}</p></div><div><div>Imprint</div><div>Contact</div></div>"
    rows = [(i, "http://plain/", frame.format(f"Story {i}", f"It went on {i}")) for i in range(9)]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}\nIt went on {i}" for i in range(9)}


def test_classes_that_interleave_are_left_out():
    outer, inner, crossing, unordered = [0, 1, 8, 9], [3, 4, 5], [4, 12], [7, 6]
    assert html_text.nested_classes([unordered, crossing, inner, outer, []]) == [outer, inner]
    assert html_text.nested_classes([[0, 1], [2, 3]]) == [[0, 1], [2, 3]]


def test_page_text_keeps_articles_that_recur(spark):
    story = "<h1>Title</h1><p>A first paragraph of the story</p><p>And a second one</p>"
    dated = [(i, f"http://a/{i}", f"<article>{story}<p>Day {i}</p></article><aside>Ad {i}</aside>") for i in range(8)]
    unmarked = [(20 + i, f"http://b/{i}", f"<div>{story}</div><a href='/{i}'>More</a><aside>Ad {i}</aside>") for i in range(8)]
    notice = "<nav>Home</nav><article><p>Subscribe today</p>"
    mixed = [(40 + i, f"http://c/{i}", f"{notice}{story}</article><aside>Ad {i}</aside>") for i in range(30)]
    mixed += [(80 + i, f"http://c/x{i}", f"{notice}<p>Quite another story {i}</p></article>") for i in range(5)]
    table = spark.createDataFrame(dated + unmarked + mixed, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_articles(table).collect()}
    text = "Title\nA first paragraph of the story\nAnd a second one"
    assert all(found[i] == f"{text}\nDay {i}" for i in range(8))
    assert all(found[20 + i] == f"{text}\nMore" for i in range(8))
    assert all(found[40 + i] == text for i in range(30))
    assert all(found[80 + i] == f"Quite another story {i}" for i in range(5))


def test_language_of_held_out_and_odd_texts(make_docs, spark):
    rng = random.Random(9)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["zug", "weg", "und", "fahrt"]}

    def text(lang, n):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    names, table = language.fit_languages(make_docs(rows), lang="source")
    new = [(1, text("aa", 40) + " " + text("bb", 8)), (2, text("bb", 3)), (3, None), (4, "12 !"), (5, "")]
    found = {r.doc_id: r for r in language.predict_languages(make_docs(new), names, table).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert 0.7 < found[1].score < 0.95
    nothing = language.fit_languages(make_docs([]), lang="source")
    assert language.predict_languages(make_docs(new), *nothing).where("lang_pred = 'und'").count() == 5


def test_disguised_insults_are_restored_and_scored(make_docs, spark):
    rng = random.Random(10)

    def plain():
        return " ".join(rng.choice("tree house river stone little walk under bridge".split()) for _ in range(20))

    rows = [(i, plain() + (" you idiot" if i % 4 == 0 else " you friend")) for i in range(400)]
    docs = make_docs(rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    letters = toxicity.fit_letters(docs)
    model = toxicity.fit_toxicity(docs, labels, F.lit(True), letters)
    forms = ["idiot", "1d10t", "i d i o t", "idiooot", "i.d.i.o.t", "IDIOT!!"]
    new = [(i, f"{plain()} {x} {plain()}") for i, x in enumerate(forms)] + [(50, plain()), (51, None), (52, "")]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(make_docs(new), letters, *model).collect()}
    assert all(found[i] >= 0.5 for i in range(len(forms))), found
    assert all(0 <= found[i] < 0.5 for i in (50, 51, 52)), found


def test_labelled_texts_are_read_by_tasks_only(make_docs, spark, monkeypatch):
    docs = make_docs([(i, "you idiot" if i % 4 == 0 else "my friend") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    letters, fetched = toxicity.fit_letters(docs), []
    for name in ("collect", "toPandas"):
        fetch = getattr(type(docs), name)
        monkeypatch.setattr(type(docs), name, lambda self, fetch=fetch: fetched.append(self.columns) or fetch(self))
    weights, _ = toxicity.fit_toxicity(docs, labels, F.lit(True), letters)
    assert b"idiot" in weights and b"friend" not in weights
    assert fetched and not any("text" in columns for columns in fetched)


def test_spaced_insults_are_found_beside_other_words_and_with_lookalikes(make_docs, spark):
    rng = random.Random(13)

    def plain():
        return " ".join(rng.choice("tree house river stone little walk under bridge".split()) for _ in range(20))

    insults, others = ["you idiot", "what a moron", "so stupid"], ["you friend", "what a day", "so nice"]
    rows = [(i, f"{plain()} {(others if i % 4 else insults)[i % 3]}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    letters = toxicity.fit_letters(make_docs(rows))
    model = toxicity.fit_toxicity(make_docs(rows), labels, F.lit(True), letters)
    forms = ["what a m o r o n", "y o u i d i o t", "i.d.1.0.t", "$ t u p i d", "you b r i d g e", "1.2.3.4.5"]
    new = [(i, f"{plain()} {x} {plain()}") for i, x in enumerate(forms)]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(make_docs(new), letters, *model).collect()}
    assert [found[i] >= 0.5 for i in range(len(forms))] == [True] * 4 + [False] * 2, found


def test_insults_with_many_endings_are_found_by_their_shared_beginning():
    letters = np.zeros((toxicity.LETTERS,) * 3, np.float32)
    find = toxicity.text_features(letters, {b"trott*", b"trott*+", b"haus"})
    assert find("Trottelei und Haus") == {b"trott*", b"haus"}
    assert find("Trottelei, trottelig") == {b"trott*", b"trott*+"}
    assert find("trottelig trottelig") == {b"trott*"} and find("") == set()


def test_quality_of_held_out_and_odd_texts(make_docs, spark):
    rng = random.Random(15)

    def text(good):
        words = [rng.choice("tree house river stone little walk under bridge".split()) for _ in range(40)]
        return " ".join(words) if good else rng.choice([" ".join(words[:3] * 13), "$$ ".join(words), " ".join(words).upper()])

    rows = [(i, text(i % 5 > 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(900)] + [(9999, 1)], "doc_id long, quality int")
    model = preference.fit_quality(make_docs(rows), labels, F.col("doc_id") < 600)
    new = [*rows[600:], (2000, None), (2001, ""), (2002, "x" * 2_000_000), (2003, rows[601][1]), (2003, rows[601][1])]
    found = preference.score_quality(make_docs(new), model).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 5 > 0) for r in found if r.doc_id < 1000]
    assert len(right) == 300 and sum(right) >= 294
    odd = [r.score for r in found if r.doc_id >= 2000]
    assert len(odd) == 5 and all(0 <= x <= 1 for x in odd)


def test_quality_is_learned_from_every_labelled_text(make_docs, spark):
    from tunefold.llm.storage import saved

    # Bad texts of the rare second form are few; a model of some of the labels would not know all of them.
    rows = [(i, "stone walk" if i % 8 else "bridge " * 9 if i % 64 else "### ###") for i in range(8000)]
    docs = saved(make_docs(rows), "labelled")
    known = docs.select("doc_id", F.when(F.col("doc_id") % 8 == 0, 0).otherwise(1).alias("good"))
    blocks = preference._blocks(docs, known, {0: 1000, 1: 7000})
    seen = preference._total(blocks, lambda x, good, first: np.array([first.sum(), (first & good).sum(), len(x[~good])]))
    assert blocks.count() == 7 and list(seen) == [8000, 7000, 1000]
    rare = preference._blocks(docs, known.where("good = 1 or doc_id < 80"), {0: 10, 1: 7000})
    assert list(preference._total(rare, lambda x, good, first: np.array([first.sum(), (~good).sum()]))) == [7010, 70]
    model = preference.fit_quality(docs, known.withColumnRenamed("good", "quality"), F.lit(True))
    found = preference.score_quality(docs, model).where((F.col("score") >= 0.5) != (F.col("doc_id") % 8 > 0))
    assert found.count() == 0


def test_quality_joins_features_and_not_texts(make_docs, spark, monkeypatch):
    stored, saved = [], preference.saved
    monkeypatch.setattr(preference, "saved", lambda df, purpose: stored.append(df) or saved(df, purpose))
    docs = make_docs([(i, f"{'good' if i % 2 else 'bad'} words {i}") for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    preference.fit_quality(docs, labels, F.lit(True))
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("MapInPandas")


def test_quality_without_pairs(make_docs, spark):
    docs = make_docs([(1, "a tree"), (2, None)])
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for rows, score in ((labels, 1.0), (labels.withColumn("quality", F.lit(0)), 0.0), (labels.limit(0), 0.5)):
        model = preference.fit_quality(docs, rows, F.lit(True))
        assert [r.score for r in preference.score_quality(docs, model).collect()] == [score] * 2
    assert preference.score_quality(make_docs([]), model).count() == 0


def test_every_preferred_text_scores_higher_when_one_feature_decides():
    rng = np.random.default_rng(16)
    good = rng.random(400) < 0.7
    features = np.c_[rng.normal(size=(400, 3)), good + rng.uniform(0, 0.5, 400)].astype(np.float32)
    model = preference.fit_preferences(features, good, 0.7)
    scores = (features - model.mean) / model.spread @ model.weights
    assert scores[good].min() > model.threshold > scores[~good].max()
