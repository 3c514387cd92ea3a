"""Toxicity and language models on texts made up for the test."""

import os
import random

import pytest

from orderlens.llm import language, toxicity
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randint(2, 7)))
    rows = []
    for i in range(700):
        lang = ("xx", "yy")[i % 2]
        words = [word("abdegilmno" if lang == "xx" else "prstuvwyzö") for _ in range(draw.choice([5, 40, 300]))]
        toxic = i % 5 == 0
        for _ in range(draw.randint(1, 3) if toxic else 0):
            words[draw.randrange(len(words))] = "grumf" + word("aei")  # an invented insult
        rows.append((i, " ".join(words), lang, int(toxic)))
    return rows


def test_toxicity_finds_held_out_insults(texts):
    model = toxicity.train_toxicity([r[1] for r in texts[:500]], [r[3] for r in texts[:500]])
    scores = toxicity.score_texts(model, [r[1] for r in texts[500:]])
    right = sum((s >= 0.5) == bool(r[3]) for s, r in zip(scores, texts[500:], strict=True))
    assert right >= 196
    late = " ".join(["mild"] * 30_000 + ["grumfa"])
    odd = toxicity.score_texts(model, [None, "", " .,!", late, texts[0][1], texts[0][1]])
    assert odd[:3].tolist() == [0, 0, 0] and odd[3] > 0.5 and odd[4] == odd[5]


def test_language_of_held_out_texts(texts):
    model = language.train_language([r[1] for r in texts[:500]], [r[2] for r in texts[:500]])
    found, sure = language.identify(model, [r[1] for r in texts[500:]] + [None, "", "12 !?"])
    assert [f for f in found[:200]] == [r[2] for r in texts[500:]]
    assert found[200:] == ["und"] * 3 and sure[200:].tolist() == [0, 0, 0]
    assert ((sure >= 0) & (sure <= 1)).all()


def test_columns_over_a_table_with_other_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, g, "score") for i, t, g, _ in texts] + [(9999, None, None, None)], "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, _, x in texts] + [(0, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    model, speaker = toxicity.fit_toxicity(docs, labels), language.fit_language(docs)
    rows = docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s"), language.language_of(speaker, F.col("text")).alias("l")).collect()
    assert len(rows) == 701 and sum((r["s"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in rows[:700]) >= 690
    assert rows[700]["s"] == 0 and rows[700]["l"]["lang"] == "und"


def test_rare_languages_are_learned_too(spark):
    # Each invented language writes with one letter of its own.
    rows = [(i, chr(0x4E00 + 67 * (i % 230)) * 40, f"l{i % 230:03}") for i in range(690)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted({r[2] for r in rows})
    found, _ = language.identify(model, [r[1] for r in rows[:230]])
    assert sum(f == r[2] for f, r in zip(found, rows[:230], strict=True)) >= 207


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, none) is None and language.fit_language(docs) is None
    assert docs.select(toxicity.toxicity_score(None, F.col("text")), language.language_of(None, F.col("text"))["lang"]).first()[:] == (0.0, "und")


def test_training_texts_stay_off_the_driver(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")

    def refuse(*_):
        raise AssertionError("training texts were collected")

    monkeypatch.setattr(type(docs), "toPandas", refuse)
    monkeypatch.setattr(toxicity, "train_toxicity", lambda texts, toxic: (os.getpid(), len(texts), sum(toxic)))
    monkeypatch.setattr(language, "train_language", lambda texts, languages: (os.getpid(), len(texts), sorted(set(languages))))
    place, *seen = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert place != os.getpid() and seen == [700, 140]
    place, *seen = language.fit_language(docs)
    assert place != os.getpid() and seen == [700, ["xx", "yy"]]
