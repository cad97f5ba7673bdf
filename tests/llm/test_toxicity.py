"""Toxicity from labels of whole documents. All texts and insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm import toxicity

RUDE = ["blockhead", "blockheads", "dimwitted", "dimwits"]
MILD = "the a river stone walks green slowly under bridge with two old friends near town".split()


def corpus(size, seed):
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(size):
        sentences = [[rng.choice(MILD) for _ in range(rng.randint(3, 12))] for _ in range(rng.randint(2, 15))]
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            rng.choice(sentences).insert(1, rng.choice(RUDE))
        texts.append(". ".join(map(" ".join, sentences)) + ".")
    return texts, toxic


@pytest.fixture(scope="module")
def model():
    return toxicity.fit(*corpus(600, 1))


def test_held_out_documents_and_their_sentences(model):
    texts, toxic = corpus(400, 2)
    for text, label in zip(texts, toxic):
        score, blamed = model.score(text)
        assert (score >= toxicity.TOXIC) == label
        assert len(blamed) == label and all(any(w in text[a:b] for w in RUDE) for a, b, _ in blamed)


def test_score_is_the_noisy_or_of_the_sentences(model):
    parts = ["the old river", "two dimwits near town", "green stone"]
    alone = [model.score(p)[0] for p in parts]
    assert model.score(". ".join(parts))[0] == pytest.approx(1 - np.prod([1 - a for a in alone]))


def test_one_kind_of_label_or_none():
    assert toxicity.fit([], []).score("river stone")[0] < 0.01
    for label in (0, 1):
        assert toxicity.fit(["river"] * 9, [label] * 9).score("river stone")[0] < 0.01


def test_odd_rows_and_bounded_sample(spark, model):
    texts, toxic = corpus(300, 3)
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "12 ... 34"), (503, "river. " * 100_000), (None, "you dimwits"), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*enumerate(toxic), (500, 0), (501, None), (999, 1), (None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", toxicity.toxicity_of(docs["text"], model).alias("found")).collect()}
    assert all((found[i]["score"] >= toxicity.TOXIC) == label for i, label in enumerate(toxic))
    assert found[None]["offending"][0]["start"] == 0
    assert [found[i]["score"] for i in (500, 501, 502)] == [0, 0, 0] and found[503]["score"] < toxicity.TOXIC
    sample = toxicity.labelled_sample(docs, labels, 50).collect()
    assert 50 <= len(sample) <= 160
    assert sum(len(r["text"] or "") for r in toxicity.labelled_sample(docs, labels, 50, 3000).collect()) <= 3000
    assert toxicity.learned_model(docs, labels).score("you dimwits")[0] >= toxicity.TOXIC
    assert toxicity.learned_model(docs.limit(0), labels.limit(0)).score("river")[0] < 0.01
