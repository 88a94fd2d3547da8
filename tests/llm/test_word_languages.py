"""Languages of words and texts.  All rows are made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtally.llm import word_languages as wl
from termtally.llm.frames import settle

SYLLABLES = {"aa": ["ba", "bo", "ban", "bol"], "bb": ["ki", "ke", "kin", "kel"], "cc": ["zu", "zum", "zur", "pa"]}


def invented(language: str, words: int, dice: random.Random) -> list[str]:
    return ["".join(dice.choices(SYLLABLES[language], k=dice.randint(2, 5))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    dice, rows = random.Random(4), []
    for i in range(300):
        language = "abc"[i % 3] * 2
        rows.append((i, " ".join(invented(language, dice.randint(1, 200), dice)), language))
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 ... ²", None), (903, "BANBOL kinKEL", None), (903, "BANBOL kinKEL", None)]
    return settle(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("language", F.lit(1)))


def test_held_out_texts(docs):
    held_out = F.col("doc_id") % 4 == 2
    found = {r["doc_id"]: r for r in wl.label_texts(docs, wl.learn(docs, ~held_out), keep=("doc_id", "lang")).collect()}
    assert len(found) == 304
    assert all(found[i]["lang_pred"] == found[i]["lang"] and found[i]["score"] > 0.9 for i in range(2, 300, 4))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (900, 901, 902))


def test_switches_within_a_text(spark, docs):
    dice = random.Random(9)
    text = ", ".join(invented("aa", 40, dice) + invented("cc", 30, dice) + invented("bb", 100, dice))
    row = wl.label_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), wl.learn(docs, F.lit(True))).first()
    assert [tuple(s) for s in row["switches"]] == [("aa", 40), ("cc", 30), ("bb", 100)]
    assert row["lang_pred"] == "bb"


def test_blocks_equal_one_pass_and_all_paths():
    dice = np.random.default_rng(0)
    run = [("a", ["w"] * wl.RUN_WORDS), ("b", ["v"] * wl.RUN_WORDS)]
    model = wl.Model(run * 3)
    model.change, model.weights = dice.normal(size=(2, 2)), dice.normal(size=model.weights.shape).astype(np.float32)
    texts = [[f"w{dice.integers(50)}" for _ in range(n)] for n in (1, 5, 64, 65, 300, 2)]
    found = np.split(wl.Labeller(model).label(texts), np.cumsum([len(t) for t in texts])[:-1])
    scores = [model.scores(*wl.features(t), model.known(t)) for t in texts]
    for got, one in zip(found, scores):
        assert np.allclose(got, wl.marginals(one[None], model.change)[0][0], atol=1e-4)
    paths = np.indices((2,) * 5).reshape(5, -1).T  # every way to label the five words
    weight = np.exp(scores[1][np.arange(5), paths].sum(1) + model.change[paths[:, :-1], paths[:, 1:]].sum(1))
    assert np.allclose(found[1][:, 1], (weight[:, None] * paths).sum(0) / weight.sum(), atol=1e-4)


def test_very_long_and_untaught_texts(spark, docs):
    model = wl.learn(docs, F.lit(True))
    long = spark.createDataFrame([(1, "banbol " * 400_000), (2, "ki" * 700_000)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in wl.label_texts(long, model).drop("switches").collect()} == {1: "aa", 2: "bb"}
    assert wl.learn(docs, F.lit(False)) is None
    assert {r["lang_pred"] for r in wl.label_texts(docs, None).collect()} == {"und"}
    assert wl.label_texts(docs.where("false"), model).count() == 0
