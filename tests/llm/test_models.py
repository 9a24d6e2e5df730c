"""Held-out accuracy of the trained classifiers, and what they do with odd rows."""

import random

import numpy as np
import pytest

from riskfold.llm import language_id, quality_model, toxicity
from tests.llm.rows import WORDS, empty_docs, odd_docs, prose

LABELS = "doc_id long, toxic int, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in three languages; every fourth text has a made-up insult, every third is junk."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(360):
        lang = list(WORDS)[i % 3]
        words = prose(lang, i).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), "snarf" + rng.choice(["el", "ing", "o", "ish", "ado"]))
        if i % 5 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), lang))
        labels.append((i, int(i % 4 == 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, LABELS)


def test_language_of_unseen_texts(spark, corpus):
    docs, _ = corpus
    model = language_id.fit_language_model(docs.where("doc_id % 3 <> doc_id % 7"))
    texts = [prose(lang, 1000 + i, 12) for i in range(30) for lang in WORDS]
    found = model.predict(texts + [None, "", "12 !?", "\U0001F600"])
    assert (found["lang_pred"][:90] == list(WORDS) * 30).mean() > 0.95
    assert found["lang_pred"][90:].tolist() == ["und"] * 4 and found["score"].between(0, 1).all()


def test_presence_does_not_depend_on_blocks(monkeypatch):
    text = prose("de", 5, 400)
    whole = language_id.present_grams(text)
    monkeypatch.setattr(language_id, "BLOCK", 50)
    assert (language_id.present_grams(text) == whole).all()


def test_toxicity_of_unseen_texts(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity_model(docs, labels.where("doc_id < 280"), language_id.fit_language_model(docs))
    rows = docs.join(labels, "doc_id").where("doc_id >= 280").collect()
    right = (model.predict([r["text"] for r in rows]) >= 0.5) == np.array([r["toxic"] for r in rows])
    assert right.mean() > 0.95
    late = " ".join(prose("en", 8).split() * 2000)
    calm, rude = model.predict([late, late + " snarfish"])
    assert rude > calm


def test_toxicity_is_learned_from_every_labelled_text(spark):
    """Each made-up text has a word of its own; a quarter of the texts only sets thresholds."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('w', id) AS text", "int(id % 2) AS toxic")
    model = toxicity.fit_toxicity_model(docs, docs, None)
    known = [model.embeddings[0, toxicity.word_hashes(f"w{i}")[0] & np.uint64(0xFFFFFFFF)].any() for i in range(12_000)]
    assert sum(known) > 8_500


def test_texts_without_a_label_are_not_shuffled(spark):
    """The filter drops most of them before the texts are dealt out by id."""
    docs = spark.range(20_000).selectExpr("id", "concat('w', id) AS text")
    labels = spark.range(0, 20_000, 100).selectExpr("id", "int(id % 2) AS toxic")
    joined = toxicity._labelled(docs, labels, 3)
    assert joined.count() == 200 and joined.rdd.getNumPartitions() <= 3
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):]
    assert "may_have_label" in shuffled


def test_quality_of_unseen_texts(corpus):
    docs, labels = corpus
    model = quality_model.fit_quality_model(docs, labels.where("doc_id < 240"))
    rows = docs.join(labels, "doc_id").where("doc_id >= 240").collect()
    right = (model.predict([r["text"] for r in rows]) >= 0.5) == np.array([r["quality"] for r in rows])
    assert right.mean() > 0.95


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = quality_model.fit_tables(x, y)
    test = rng.uniform(-1, 1, (1000, 3))
    assert (0, 1) in model.pairs
    assert ((model.log_odds(model.bins(test)) > 0) == (test[:, 0] * test[:, 1] > 0)).mean() > 0.9


def test_odd_rows_and_nothing_to_learn_from(spark, corpus):
    docs, labels = corpus
    language = language_id.fit_language_model(docs)
    odd = odd_docs(spark)
    for column in (toxicity.fit_toxicity_model(docs, labels, language).column, quality_model.fit_quality_model(docs, labels).column):
        scores = [r[0] for r in odd.select(column(odd["text"])).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    found = language_id.identify(odd, language)
    assert set(odd.columns) < set(found.columns) and found.where("language.lang_pred = 'und'").count() == 4
    none, empty = labels.limit(0), empty_docs(spark)
    assert language_id.fit_language_model(empty) is None
    assert language_id.identify(odd, None).where("language.lang_pred = 'und'").count() == 10
    assert quality_model.fit_quality_model(empty, none).predict(["a", None]).tolist() == [0.5, 0.5]
    assert max(toxicity.fit_toxicity_model(empty, none, None).predict(["a", None])) < 0.5
    assert toxicity.fit_toxicity_model(docs, labels.where("toxic = 1"), None).predict(["a"])[0] > 0.5
