"""The quality classifier on texts made up for the tests, with held-out accuracy."""

import random

import numpy as np

from epistar.llm import text_quality

DOCS = "doc_id long, text string, trusted string, x string"


def made_up(n, seed=6):
    """Texts and whether they are good: plain sentences, shouting, and repeated words."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeiounrstl") for _ in range(r.randint(2, 9))) for _ in range(300)]
    for i in range(n):
        text = " ".join(r.choice(words) for _ in range(r.randint(20, 200)))
        kind = r.random()
        if kind < 0.15:
            text = text.upper().replace(" ", "!! ")
        elif kind < 0.3:
            text = " ".join([r.choice(words)] * 60)
        yield text, kind >= 0.3


def test_bad_text_is_found_without_bad_labels(spark):
    texts = list(made_up(900))
    odd = [None, "", " \n", "é" * 100_000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([t for t, _ in texts] + odd)], DOCS)
    trusted = spark.createDataFrame([(i,) for i, (_, good) in enumerate(texts) if good and i % 3 == 0] * 2, "doc_id long")
    rows = [(r.doc_id, r.score) for r in text_quality.score_quality(docs, trusted).collect()]
    score = dict(rows)
    assert len(rows) == len(score) == 904 and all(0 <= s <= 1 for s in score.values())
    held = [(score[i] >= text_quality.THRESHOLD, good) for i, (_, good) in enumerate(texts) if i % 3]
    assert np.mean([guess == good for guess, good in held]) > 0.97
    assert score[900] == score[901]  # null counts as empty


def test_prior_is_the_share_of_good_text():
    good, bad = np.array([1, 4, 15, 80]), np.array([70, 20, 9, 1])
    assert abs(text_quality.estimate_prior(7000 * good + 3000 * bad, 1000 * good) - 0.7) < 0.02


def test_without_trusted_documents_nothing_is_bad(spark):
    docs = spark.createDataFrame([(1, "one", None, None), (1, None, None, None), (None, "two", None, None)], DOCS)
    none = spark.createDataFrame([(1,), (None,)], "doc_id long")
    scores = [r.score for r in text_quality.score_quality(docs, none).collect()]
    assert len(scores) == 3 and min(scores) > 0.99
    assert text_quality.score_quality(docs.limit(0), none).count() == 0
