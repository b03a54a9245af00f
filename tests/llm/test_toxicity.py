"""The chain of toxicity classifiers on documents made up for these tests."""

import random

import numpy as np
import pytest

from tillflow.llm import toxicity

BAD = ["rotter", "knave", "wretch"]


@pytest.fixture(scope="module")
def labelled(spark):
    """A quarter is toxic, with one to three bad words; words and languages vary."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = ["".join(rng.choices("abcdeéfg", k=rng.randint(2, 8))) for _ in range(40)]
        bad = rng.randint(1, 3) if i % 4 == 0 else 0
        for _ in range(bad):
            text.insert(rng.randrange(len(text)), rng.choice(BAD))
        rows.append((i, " ".join(text), int(bad > 0), bad, "own"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, bad int, P_TOXIC string").cache()


def test_later_kinds_follow_earlier_ones(labelled):
    known = toxicity.with_severity(labelled.where("doc_id % 3 > 0"))
    worst = known.where("toxic = 1").groupBy("severe").avg("bad").collect()
    assert dict(worst)[1] > dict(worst)[0] + 0.5
    chain = toxicity.fit_chain(known, ["toxic", "severe"])
    assert [len(w) for w in chain.weights] == [len(chain.words) + 1, len(chain.words) + 2]
    found = toxicity.score_toxicity(labelled.where("doc_id % 3 = 0"), chain).collect()
    assert all(r["toxic"] == (r["bad"] > 0) for r in found)
    severe = lambda n: np.mean([r["p_severe"] for r in found if r["bad"] == n])
    assert severe(3) > severe(2) > severe(0)
    assert all(0 <= r["p_toxic"] <= 1 for r in found)


def test_a_chain_multiplies_out_like_single_models():
    rng = np.random.default_rng(0)
    chain = toxicity.ToxicityChain(["a", "b"], np.arange(3), [rng.normal(size=4), rng.normal(size=5)])
    x = (rng.random((6, 3)) < 0.5).astype(float)
    first = [1 / (1 + np.exp(-(row @ chain.weights[0][:3] + chain.weights[0][3]))) for row in x]
    second = [1 / (1 + np.exp(-(np.append(row, p) @ chain.weights[1][:4] + chain.weights[1][4]))) for row, p in zip(x, first)]
    assert np.allclose(chain.probabilities(x), np.column_stack([first, second]))


def test_missing_labels_texts_and_repeats(spark, labelled):
    none = toxicity.fit_chain(toxicity.with_severity(labelled.limit(0)), ["toxic", "severe"])
    assert toxicity.score_toxicity(labelled, none).where("toxic").count() == 0
    chain = toxicity.fit_chain(toxicity.with_severity(labelled), ["toxic", "severe"])
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "knave " * 50_000), (4, "a rotter, b"), (4, "a rotter, b"), (None, "\n")], "doc_id long, text string"
    )
    found = [(r["doc_id"], r["toxic"]) for r in toxicity.score_toxicity(odd, chain).collect()]
    assert sorted(found, key=str) == [(1, False), (2, False), (3, True), (4, True), (4, True), (None, False)]
    assert toxicity.score_toxicity(odd.limit(0), chain).count() == 0


def test_toxic_words_tell_when_half_of_the_documents_are_toxic(labelled):
    half = toxicity.balanced(labelled, "toxic", 100)
    assert half.where("toxic = 1").count() == 100 == half.where("toxic = 0").count()
    chain = toxicity.fit_chain(toxicity.with_severity(half), ["toxic", "severe"])
    found = toxicity.score_toxicity(labelled, chain).collect()
    assert all(r["toxic"] == (r["bad"] > 0) for r in found)
