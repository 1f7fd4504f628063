"""Language identification: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from starmart.llm import language_id


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = language_id.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_clashing_names(spark):
    rows = [(i, "the cat sat on the mat with another cat", "en", 1) for i in range(6)]
    rows += [(i, "der Hund und die Katze schlafen gern zusammen", "de", 1) for i in range(6, 12)]
    rows += [(12, None, "en", 1), (13, "", None, 1), (14, "123 %%", "de", 1), (None, "the mat", None, 1),
             (15, "the cat and the mat " * 20_000, None, 1), (16, "日本語の文章です", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language_id.fit_on(docs)
    out = {r.doc_id: r.p for r in docs.select("doc_id", language_id.predicted_language(model, F.col("text")).alias("p")).collect()}
    assert [out[i].language for i in (0, 6, 12, 13, 14, None, 15)] == ["en", "de", "und", "und", "und", "en", "en"]
    assert out[16].rejected and not out[0].rejected and out[12].score == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit_on(docs)
    assert model.predict(["some text"]) == [("und", 0.0, True)]


def test_wrong_labels_do_not_let_an_unknown_language_in(spark):
    """One language is left out of the training texts, but for a few deliberately wrong labels."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").filter("lang is not null and text is not null")
    texts = {}
    for r in docs.orderBy(F.xxhash64("doc_id")).collect():
        texts.setdefault(r.lang, []).append(r.text)
    japanese = [f"日本語の文章です。今日は天気がいいので散歩に行きます{c}" for c in "あいうえお"]
    for at in (0, 20):  # among the texts that the centroids start from, and further on
        samples = {lang: own[:at] + japanese[:1] + own[at:100] for lang, own in texts.items()}
        model = language_id.fit(samples)
        assert all(rejected for _, _, rejected in model.predict(japanese))
        known = [p for own in texts.values() for p in model.predict(own[:100])]
        assert sum(rejected for _, _, rejected in known) <= 0.01 * len(known)
