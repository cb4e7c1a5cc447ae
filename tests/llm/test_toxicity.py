import itertools
import os

import numpy as np

from deliverlake.llm import toxicity
from deliverlake.llm.frames import table


def test_marginals_equal_enumeration():
    rng, ties = np.random.default_rng(1), np.array([-1.2, 0.7])
    scores = rng.normal(size=7)
    total, toxic, moves = 0.0, np.zeros(7), np.zeros(2)
    for y in itertools.product((0, 1), repeat=7):
        enter = sum(b and not a for a, b in zip(y, y[1:]))
        stay = sum(a and b for a, b in zip(y, y[1:]))
        p = np.exp(scores @ y + ties @ (enter, stay))
        total, toxic, moves = total + p, toxic + p * np.array(y), moves + p * np.array([enter, stay])
    odds, expected = toxicity.marginals(np.concatenate([scores, scores]), np.array([7, 0, 7]), ties)
    assert np.allclose(1 / (1 + np.exp(-odds)), np.tile(toxic / total, 2)) and np.allclose(expected, 2 * moves / total)


def test_long_texts_are_one_chain():
    rng, ties = np.random.default_rng(2), np.array([-3.0, 2.5])
    sizes = np.array([200, 0, 64, 1, 65, 333, 128])
    scores = rng.normal(scale=2, size=sizes.sum())
    scores[-128:] = 80 * np.sign(scores[-128:])  # far beyond what is learned
    scores[:10] = np.clip(scores[:10], -50, 50)
    odds, expected = toxicity.marginals(scores, sizes, ties)
    wanted, moves = [], np.zeros(2)
    for own in np.split(np.clip(scores, -50, 50), np.cumsum(sizes)[:-1]):
        n = len(own)
        if not n:
            continue
        tie = np.array([[0, ties[0]], [0, ties[1]]])
        forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
        forward[0] = [0, own[0]]
        for t in range(1, n):
            forward[t] = np.logaddexp.reduce(forward[t - 1][:, None] + tie, axis=0) + [0, own[t]]
        for t in range(n - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(tie + [0, own[t + 1]] + backward[t + 1], axis=1)
        both = forward + backward
        wanted.append(both[:, 1] - both[:, 0])
        total = np.logaddexp.reduce(both[0])
        for t in range(1, n):
            joint = np.exp(forward[t - 1][:, None] + tie + [0, own[t]] + backward[t] - total)
            moves += joint[:, 1]
    assert np.allclose(odds, np.concatenate(wanted), rtol=1e-6, atol=1e-6) and np.allclose(expected, moves)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.document_toxicity(spark, root).where("held_out").join(table(spark, root, "labels"), "doc_id").select("score", "toxic").toPandas()
    bad, good = got[got.toxic == 1].score, got[got.toxic == 0].score
    assert len(bad) > 30 and (bad >= 0.5).mean() > 0.9 and (good < 0.5).mean() > 0.98


def test_offsets_and_odd_rows(spark):
    # Invented insults and sentences.
    texts = [f"you utter number {i} of many plain sentences go away" for i in range(40)] + [f"number {i} you utter Blorg go away" for i in range(40)]
    field = toxicity.ToxicField(texts, [i >= 40 for i in range(80)])
    docs = spark.createDataFrame([(1, "Well, BLORG! Fine.", "x"), (2, None, "y"), (3, "", "z"), (None, "plain " * 3000, "w")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, field).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(6, 11)] and got[1].score > 0.5
    istanbul = field.score(["in İstanbul a blorg went home"])[0]["spans"]
    assert [(s["start"], s["end"]) for s in istanbul] == [(14, 19)]
    assert got[2].score == got[3].score < 0.5 and got[None].score < 0.5
    assert toxicity.ToxicField([], []).score(["blorg", ""])[0]["score"] < 1e-9


def test_repeated_ids_are_sampled_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ToxicField", lambda texts, toxic: list(zip(texts, toxic)))
    docs = spark.range(400).selectExpr("id % 4 as doc_id", "concat('text ', id) as text")
    labels = spark.createDataFrame([(i % 4, i % 2) for i in range(12)], "doc_id long, toxic int")
    used = {r.doc_id for r in labels.where(~toxicity.held_out(labels["doc_id"])).collect()}
    sample = toxicity.fit_field(docs, labels)
    assert used and sorted(int(text.split()[1]) % 4 for text, _ in sample) == sorted(used)
    assert all(int(text.split()[1]) % 2 == toxic for text, toxic in sample)
