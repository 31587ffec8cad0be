"""Held-out accuracy of the classifiers on labelled documents."""

from __future__ import annotations

import pytest

from proxylog.llm.labels import labelled_texts
from proxylog.llm.quality import drop_low_quality, score_quality
from proxylog.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from proxylog.sources.tables import read_table


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return tuple(read_table(spark, f"{data_dir}/sf0.1", name).persist() for name in ("documents", "labels"))


@pytest.mark.parametrize(
    ("score", "label", "positives", "negatives"), [(score_toxicity, "toxic", 0.94, 0.95), (score_quality, "quality", 0.97, 0.9)]
)
def test_held_out_documents_are_told_apart(labelled, score, label, positives, negatives):
    docs, labels = labelled
    rows = score(docs, labels).filter("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    right = lambda value: [r.predicted == value for r in rows if r[label] == value]
    assert sum(right(1)) >= positives * len(right(1))
    assert sum(right(0)) >= negatives * len(right(0))
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_are_scored_and_columns_kept(labelled, odd):
    docs, labels = labelled
    both = docs.unionByName(odd.select(*docs.columns[:4], odd["size"].alias("n_chars")))
    for score, drop in ((score_toxicity, drop_toxic), (score_quality, drop_low_quality)):
        scored = score(both, labels)
        assert scored.count() == both.count() and scored.filter("score is null").count() == 0
        assert drop(both, labels).columns == docs.columns


def test_altered_insults_are_found_in_sentences_of_their_own(labelled, spark):
    docs, labels = labelled
    # Mild insults in altered spellings, made up for the test.
    spellings = [
        "idiot", "IDIOT", "i-d-i-o-t", "id1ot", "idiots", "idxiot", "idoit", "i d i o t", "stupzid", "s.t.u.p.i.d", "l o s e r", "clowwn",
        "sutpid", "mooron", "m-o-r-o-n", "path3tic", "worthlness", "trqash", "disgutsing", "d i s g u s t i n g",
    ]
    calm = docs.join(labels.filter("toxic = 0"), "doc_id").filter("lang = 'en'").orderBy("doc_id").limit(len(spellings)).collect()
    rows = [(word, f"{'. '.join(r.text.split('.')[:2])}. You {word}.") for word, r in zip(spellings, calm)]
    model = ToxicityModel.fit(labelled_texts(docs, labels, "toxic"))
    scores = spark.createDataFrame(rows, "word string, text string").select("word", model.score("text").alias("score")).collect()
    found = [r.word for r in scores if r.score >= 0.3]
    assert len(found) >= 0.9 * len(spellings), set(spellings) - set(found)


def test_no_documents_give_an_empty_result(frame, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score, drop in ((score_toxicity, drop_toxic), (score_quality, drop_low_quality)):
        scored = score(frame([]), labels)
        assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and scored.count() == 0
        assert drop(frame([]), labels).count() == 0


def test_missing_labels_raise(frame, spark):
    # Invented sentences.
    docs = frame([(i, "a calm sentence") for i in range(20)])
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="both labels"):
        score_toxicity(docs, labels)


def test_insults_with_inserted_characters_stay_close(spark):
    # Invented sentences with mild insults, for the test only.
    calm = ["the garden is green today", "we walked along the river", "bread and butter for lunch", "a letter from my sister"]
    rows = [(s, 0) for s in calm * 30] + [(f"{s} you idiot", 1) for s in calm * 15] + [(f"what a clown {s}", 1) for s in calm * 15]
    model = ToxicityModel.fit(spark.createDataFrame(rows, "text string, label int"))
    texts = spark.createDataFrame([("you i-d.i*o t idxiot",), ("my garden",), ("",), (None,)], "text string")
    inserted, clean, empty, missing = (r[0] for r in texts.coalesce(1).select(model.score("text")).collect())
    assert inserted > clean and empty == missing < 0.3
