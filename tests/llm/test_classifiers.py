"""Language, quality, main text and licences: held-out accuracy, labelled cases and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from allplay.llm import html_text, licenses
from allplay.llm.language import document_languages, identify_languages, in_known_languages, labelled_sample
from allplay.llm.quality import document_quality, labelled_features, score_quality
from tests.llm.corpus import documents, no_documents


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.rejected for r in rows]) < 0.02


def test_languages_of_odd_rows(spark):
    docs = documents(spark)
    found = identify_languages(docs, F.lit(True)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found} == {"en", "und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert in_known_languages(docs, F.lit(True)).columns == docs.columns
    assert identify_languages(no_documents(spark), F.lit(True)).count() == 0


def test_copies_do_not_crowd_out_other_training_texts(spark):
    rows = [("en", "copied")] * 3000 + [("en", f"text {i}") for i in range(200)] + [("fr", f"texte {i}") for i in range(30)]
    sample = labelled_sample(spark.createDataFrame(rows, "lang string, text string"), 100)
    found = [name for name, _ in sample]
    assert len(set(sample)) == len(sample) and found.count("fr") == 30 and 60 <= found.count("en") <= 140


def test_texts_are_measured_before_labels_are_joined(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    found = labelled_features(docs, labels)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")  # below the join: no text is shuffled
    assert found.count() == labels.join(docs, "doc_id").where("quality in (0, 1)").count()


def test_quality_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    assert all(r.predicted == int(r.score >= 0.3) for r in rows)


def test_quality_of_odd_rows(spark):
    docs = documents(spark)
    none = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 0)], "doc_id long, quality int")
    assert score_quality(docs, none, F.lit(True)).where("score between 0 and 1").count() == docs.count()
    assert score_quality(no_documents(spark), none, F.lit(True)).count() == 0


def test_main_text_of_unseen_page_layouts():
    model, rng = html_text.trained_field(), np.random.default_rng(77)
    pages = [html_text.labelled_page(rng) for _ in range(100)]
    right = [a == b for p in pages for a, (_, b) in zip(model.decode([html_text.block_features(x) for x, _ in p]), p)]
    assert np.mean(right) > 0.98


def test_main_text_of_broken_and_empty_pages(spark):
    page = ("<html><head><title>no</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Caf&eacute; &amp; bar</h1>"
            "<p>One <b>two\n  three<br>four<p>Five<script>if (a<b) {'</p>'}</script></article><div class=comments><p>Nice!</div><footer>&copy; me")
    rows = [(1, "u", page, 7), (2, None, None, 7), (3, "u", "", 7), (4, "u", "<!-- open", 7), (None, "u", page, 7)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text long")).collect()
    text = "Café & bar\nOne two three four\nFive"
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0), (None, text, len(text))]


@pytest.mark.parametrize("before, shown", [
    ("<svg-icon></svg-icon>", ""), ("<video-js>", ""), ("<select-menu/>", ""), ("<header><svg><path d='M0'></header>", ""), ("<svg><title>Menu</svg>", ""),
    ("<svg><g><text>12</text>", ""), ("<svg><foreignObject><p>label</p></foreignObject><svg></svg><text>12</text></svg>", ""), ("<video src=x>", ""),
    ("<object><p>old</p></object>", ""), ("<noscript><iframe></noscript>", ""), ("<noscript>", ""), ("<select><option>one</select>", ""),
    ("<p>One <svg><text>12</text></svg>two</p>", "One two")])
def test_text_after_elements_that_hide_their_content(before, shown):
    article = "<article><p>First</p><svg><path/></svg><video></video><p>Last</p></article>"
    blocks = html_text.leaf_blocks(f"<html><body>{before}{article}")
    assert [b.text for b in blocks] == [*[shown] * bool(shown), "First", "Last"]
    assert all("header" not in [e[0] for e in b.path] for b in blocks)


def test_scripts_without_an_end_hide_the_rest():
    assert [b.text for b in html_text.leaf_blocks("<p>One</p><script>if (a<b) {'<p>two</p>'}")] == ["One"]


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", {"mit"}, 1.0), ("MIT OR GPL-2.0-only", {"mit", "gpl"}, 1.0), ("MIT AND GPL-2.0-only", {"mit", "gpl"}, 0.4),
    ("(MIT OR GPL-3.0) AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.3), ("MIT OR GPL-3.0 AND AGPL-3.0", {"mit", "gpl", "agpl"}, 1.0),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.4), ("Odd-1.0", {"odd-1.0"}, 0.5)])
def test_licence_expressions(expression, labels, freedom):
    assert licenses.evaluate(expression) == (labels, freedom)


@pytest.mark.parametrize("expression", ["", "AND", "MIT AND", "(MIT", "MIT)", "OR MIT"])
def test_malformed_licence_expressions(expression):
    assert licenses.evaluate(expression) is None


@pytest.mark.parametrize("line, labels", [
    ("(SPDX-License-Identifier: MIT)", "mit"), ("SPDX-License-Identifier: MIT (see LICENSE)", "mit"), ("SPDX-License-Identifier: (MIT OR GPL-2.0-only))", "gpl,mit"),
    ("SPDX-License-Identifier: MIT AND (BSD-3-Clause OR ISC) (both)", "bsd,isc,mit"), ("SPDX-License-Identifier: (MIT", "")])
def test_tags_beside_parentheses(line, labels):
    assert licenses.scan_text(line.encode(), licenses._automaton())[5] == labels


def test_licence_places(spark):
    rows = [(1, "The MIT-License, mit license"), (2, "mit licensed permit license"), (3, None), (4, "a GNU General\nPublic License // SPDX-License-Identifier: MIT OR Apache-2.0")]
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (5, 2, 1, 3, "mit", "mit")
    assert found[2] == (4, 0, None, None, "", "") and found[3] == (0, 0, None, None, "", "")
    assert found[4][1:] == (1, 2, 2, "gpl", "apache,gpl,mit")


def test_one_good_document_among_many_is_learnt_from(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 3, "Some plain words, as people write them.").otherwise("x9 x9 #### x9").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") == 3).cast("int").alias("quality"))
    best = score_quality(docs, labels, F.lit(True)).groupBy((F.col("doc_id") == 3).alias("good")).agg(F.min("score"), F.max("score")).collect()
    found = {r[0]: r[1:] for r in best}
    assert found[True][0] > found[False][1]
