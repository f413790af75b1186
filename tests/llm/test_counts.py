"""Word counts, contaminated words and nearest vectors against brute force on invented rows."""

import math
import random
import re
from collections import Counter

import pytest

from wikiroster.llm import decontamination, language_model, vector_search

WINDOW = 13


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_words_equal_brute_force(spark):
    """Few different words, so that windows overlap, repeat and almost match; some texts are null, empty or short."""
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice(["ab", "Ab", "c", "é9"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([3, 6, 13, 14, 20, 40])] + [(90, None), (91, "!?"), (92, "rare")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(40)] + [(100 + k, f"x {t} y {t}") for k, t in items if t] + [(200, None), (201, "")]
    want = {}
    for doc, body in docs:
        words, hit, found = plain_words(body), set(), set()
        for item, sought in items:
            own = plain_words(sought)
            size = min(WINDOW, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if size and tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        want[doc] = (len(words), len(hit), found)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = decontamination.find_items(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["id"]: (r["n_words"], len(r["hits"]), set(r["items"])) for r in rows} == want
    assert any(0 < hits < words for words, hits, _ in want.values())


def test_word_counts_equal_brute_force(spark):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choice(["a", "B", "b", "été", "long-word", "x1"]) for _ in range(rng.randint(0, 30)))
    learning, docs = [(text(),) for _ in range(50)], [(k, text() + " new") for k in range(20)] + [(50, None), (51, " \t\n")]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
    counts = Counter(token for (t,) in learning for token in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    rows = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(learning, "text string"))
    found = {r["doc_id"]: r for r in rows.collect()}
    for doc, body in docs:
        own = tokens(body)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (found[doc]["n_tokens"], found[doc]["n_known"]) == (len(own), sum(t in counts for t in own))
        assert found[doc]["base_score"] == pytest.approx(base, abs=1e-6)


def test_vectors_with_gaps_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [0.25, 0.0]), (20, [1.0, nan])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_search.nearest_embeddings(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 64 * 32), (0, 2, 6, 64 * 16)]
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert vector_search.nearest_embeddings(spark, str(tmp_path / "none")).count() == 0
