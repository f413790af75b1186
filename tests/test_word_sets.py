"""Any-word searches for many texts at once, against scoring every document for every text."""

import random

import pytest

from wikiroster.operators import word_sets as W
from wikiroster.session import stored


def build(spark, texts, held):
    words = spark.createDataFrame([(q, w, n) for q, ws in texts.items() for w, n in ws.items()], "qkey string, clause string, qtf long")
    hits = spark.createDataFrame([(w, d, s) for d, ws in held.items() for w, s in ws.items()], "clause string, doc_id long, score double")
    return W.word_sets(words, hits, stored), hits


@pytest.mark.parametrize("steps, many", [(8, 100), (3, 4)])
def test_best_documents_and_counts_equal_scoring_everything(spark, monkeypatch, steps, many):
    monkeypatch.setattr(W, "STEPS", steps)
    monkeypatch.setattr(W, "MANY", many)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(12)]
    # Word i is in about one of i + 2 documents, and scores repeat, so that ties are common.
    held = {d: {w: rng.randint(1, 6) / 4 for i, w in enumerate(vocabulary) if rng.random() < 1.5 / (i + 2)} for d in range(80)}
    texts = {f"t{i}": {w: rng.choice([1, 1, 2]) for w in rng.sample([*vocabulary, "unknown"], rng.randint(1, 6))} for i in range(40)}
    sets, hits = build(spark, texts, held)
    best, counts = {t: {} for t in texts}, {r["qkey"]: r["hits"] for r in W.count_documents(sets).collect()}
    for r in W.best_documents(sets, hits, 4, stored).collect():
        best[r["qkey"]][r["doc_id"]] = r["score"]
    for text, words in texts.items():
        scores = {d: sum(s * words[w] for w, s in ws.items() if w in words) for d, ws in held.items() if words.keys() & ws.keys()}
        assert best[text] == dict(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4])
        assert counts.get(text, 0) == len(scores)


def test_documents_of_two_common_words_are_found_once_for_all_texts_with_both(spark):
    held = {d: {"jazz": 1.0, "singer": 1.0 + d / 100, f"town{d % 30}": 3.0} for d in range(90)}
    texts = {f"jazz singer town{i}": {"jazz": 1, "singer": 1, f"town{i}": 1} for i in range(30)}
    sets, hits = build(spark, texts, held)
    # 90 documents have both common words, and each town adds its three.
    assert sets.shared.count() == 90 + 30 * 3
    assert W.best_documents(sets, hits, 5, stored).filter("qkey = 'jazz singer town7'").orderBy("score").toPandas()["doc_id"].tolist() == [88, 89, 7, 37, 67]
