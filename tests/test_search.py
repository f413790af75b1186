"""BM25 goldens and brute-force cross-checks of every matcher on small records."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import search_records_df
from wikiroster.operators import index as I
from wikiroster.operators import search as S


@pytest.fixture(scope="module")
def idx(spark):
    return I.build_index(search_records_df(spark), "doc_id")


def scores(df, nd=4):
    return {r["doc_id"]: round(r["score"], nd) for r in df.collect()}


def test_field_counts(idx):
    fs = {r["field"]: (r["n_docs"], r["total_tokens"]) for r in idx.field_stats.collect()}
    assert fs == {"name": (4, 8), "occupation": (4, 6), "birthplace": (3, 3), "description": (3, 17)}


def test_term_goldens(idx):
    assert scores(S.across_fields(S.match_terms(idx, ["poet"]))) == {0: 0.8332, 1: 0.2773}
    assert scores(S.across_fields(S.match_terms(idx, ["oslo"]))) == {1: 0.6203, 2: 0.5473, 3: 0.2136}
    assert scores(S.across_fields(S.match_terms(idx, ["marsh"]))) == {1: 0.7218, 3: 0.3151}
    assert scores(S.across_fields(S.match_terms(idx, ["marsh"], fields=["name"]))) == {1: 0.3151, 3: 0.3151}
    assert scores(S.across_fields(S.match_terms(idx, ["jazz", "poet"]))) == {1: 0.9612, 0: 0.8332, 3: 0.2773}


def test_first_doc_fields_golden(spark, idx):
    recs = search_records_df(spark)
    fields = [r["field"] for r in I.first_doc_fields(I.to_fields(recs, "doc_id"), recs.select("doc_id")).collect()]
    hits = S.across_fields(S.match_terms(idx, ["oslo"], fields=fields))
    assert scores(hits) == {2: 0.5473, 1: 0.4067}


def test_phrase_near_boolean_goldens(idx):
    assert scores(S.across_fields(S.match_phrase(idx, ["jazz", "poet"]))) == {1: 0.5545}
    assert scores(S.across_fields(S.match_boolean(idx, must=["marsh", "singer"]))) == {}
    assert set(scores(S.across_fields(S.match_boolean(idx, must=["marsh", "singer"], per_field=False)))) == {3}
    assert scores(S.across_fields(S.match_phrase(idx, ["poet", "jazz"], slop=1))) == {}
    assert set(scores(S.across_fields(S.match_phrase(idx, ["poet", "jazz"], slop=2)))) == {1}


def test_multi_term_goldens(idx):
    assert scores(S.across_fields(S.match_wildcard(idx, "pain*"))) == {2: 1.0, 3: 1.0}
    assert set(scores(S.across_fields(S.match_fuzzy(idx, "marhs", max_edits=1)))) == {1, 3}
    assert scores(S.across_fields(S.match_regex(idx, "pa.*er"))) == {2: 1.0, 3: 1.0}
    assert scores(S.across_fields(S.match_range(idx, "oslo", "poet"))) == {0: 2.0, 1: 3.0, 2: 2.0, 3: 2.0}


# ----------------------------------------------------------------- brute force

# Made-up people records for the test, with odd spacing, case and punctuation.
ODD_RECORDS = [
    (10, "Jazz singer", "jazz singer jazz", "male"),
    (11, "Singer", "the JAZZ  singer, singer jazz", None),
    (12, "", "painter paint painting pa_int_er", "Male"),
    (13, None, "singer x jazz y singer", "female"),
    (14, "Poet", "Poet poet poet. poets!", ""),
    (15, "ünïcode Jazz", "jazz—singer drummer", "other"),
    (16, "   ", "drummer singer", "male"),
    (17, "Painter", "paintr paintre pointer", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    df = spark.createDataFrame(ODD_RECORDS, "doc_id bigint, occupation string, description string, gender string")
    index = I.build_index(df, "doc_id")
    toks = [(r["doc_id"], r["field"], r["pos"], r["term"]) for r in I.tokenize(I.to_fields(df, "doc_id")).collect()]
    return index, toks


def brute_stats(toks):
    by = defaultdict(list)
    for d, f, p, t in toks:
        by[(d, f)].append((p, t))
    docs = {k: [t for _, t in sorted(v)] for k, v in by.items()}
    n = defaultdict(int)
    total = defaultdict(int)
    df = defaultdict(int)
    for (d, f), ts in docs.items():
        n[f] += 1
        total[f] += len(ts)
        for t in set(ts):
            df[(f, t)] += 1
    return docs, n, total, df


def bm(idf, tf, dl, avgdl):
    return idf * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))


def idf_of(n, df):
    return math.log(1 + (n - df + 0.5) / (df + 0.5))


def test_terms_against_brute_force(odd):
    index, toks = odd
    docs, n, total, df = brute_stats(toks)
    expect = defaultdict(float)
    for (d, f), ts in docs.items():
        for q in ["jazz", "singer"]:
            tf = ts.count(q)
            if tf:
                expect[d] += bm(idf_of(n[f], df[(f, q)]), tf, len(ts), total[f] / n[f])
    got = scores(S.across_fields(S.match_terms(index, ["jazz", "singer"])), 9)
    assert got == {d: round(v, 9) for d, v in expect.items()}


def test_boolean_against_brute_force(odd):
    index, toks = odd
    docs, n, total, df = brute_stats(toks)
    expect = defaultdict(float)
    for (d, f), ts in docs.items():
        if "singer" in ts and "drummer" not in ts:
            for q in ["singer", "jazz"]:
                if q in ts:
                    expect[d] += bm(idf_of(n[f], df[(f, q)]), ts.count(q), len(ts), total[f] / n[f])
    got = scores(S.across_fields(S.match_boolean(index, must=["singer"], should=["jazz"], must_not=["drummer"])), 9)
    assert got == {d: round(v, 9) for d, v in expect.items()}


@pytest.mark.parametrize("slop", [0, 1, 2, 3])
def test_near_against_brute_force(odd, slop):
    index, toks = odd
    docs, n, total, df = brute_stats(toks)
    words = ["singer", "jazz"]
    expect = defaultdict(float)
    for (d, f), ts in docs.items():
        p0s = [i for i, t in enumerate(ts) if t == words[0]]
        p1s = [i for i, t in enumerate(ts) if t == words[1]]
        tf = 0.0
        for p0 in p0s:
            ds = [abs(p0 - (p1 - 1)) for p1 in p1s if p1 != p0]
            ds = [x for x in ds if x <= slop]
            if ds:
                tf += 1.0 / (1 + min(ds))
        if tf > 0:
            idf = sum(idf_of(n[f], df[(f, w)]) for w in words)
            expect[d] += bm(idf, tf, len(ts), total[f] / n[f])
    got = scores(S.across_fields(S.match_phrase(index, words, slop=slop)), 9)
    assert got == {d: round(v, 9) for d, v in expect.items()}


def osa_like(q, t):
    """Least swaps plus Levenshtein edits over variants of q with disjoint adjacent swaps."""

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    best = lev(q, t)
    for v, s in swap_variants(q):
        best = min(best, s + lev(v, t))
    return best


def test_fuzzy_against_brute_force(odd):
    index, toks = odd
    docs, n, total, df = brute_stats(toks)
    q = "paintr"
    by_field = defaultdict(dict)
    for (d, f), ts in docs.items():
        for t in set(ts):
            dist = osa_like(q, t)
            w = 1 - dist / min(len(q), len(t))
            if dist <= 2 and w > 0:
                by_field[f][t] = w
    expect = defaultdict(float)
    for f, cands in by_field.items():
        kept = dict(sorted(cands.items(), key=lambda kv: (-kv[1], kv[0]))[:50])
        maxdf = max(df[(f, t)] for t in kept)
        for (d, ff), ts in docs.items():
            if ff != f:
                continue
            for t, w in kept.items():
                if t in ts:
                    expect[d] += w * bm(idf_of(n[f], maxdf), ts.count(t), len(ts), total[f] / n[f])
    got = scores(S.across_fields(S.match_fuzzy(index, q, max_edits=2)), 9)
    assert got == {d: round(v, 9) for d, v in expect.items()}


def test_top_k_ties_and_fetch(spark, odd):
    index, _ = odd
    top = S.top_k(S.across_fields(S.match_terms(index, ["male"])), 2).collect()
    assert [r["rank"] for r in top] == [1, 2]
    assert top[0]["score"] >= top[1]["score"]
    shown = S.fetch_hits(S.top_k(S.across_fields(S.match_terms(index, ["poet"])), 10), index.docs, ("occupation", "gender")).collect()
    assert shown[0]["gender"] == "N/A"


def test_sum_tf_equals_dl(odd):
    index, _ = odd
    bad = index.postings.groupBy("field", "doc_id").agg(F.sum("tf").alias("s"), F.max("dl").alias("dl")).filter("s != dl")
    assert bad.count() == 0


def test_scan_search_equals_index_search(spark, odd):
    index, _ = odd
    df = spark.createDataFrame(ODD_RECORDS, "doc_id bigint, occupation string, description string, gender string")
    fields = I.to_fields(df, "doc_id")
    for q in (["jazz", "singer"], ["poet", "poet", "painter"], ["nothing"]):
        assert scores(S.across_fields(S.scan_match_terms(fields, q)), 9) == scores(S.across_fields(S.match_terms(index, q)), 9)


def test_first_doc_without_cells_gives_no_fields(spark):
    recs = spark.createDataFrame([(0, None, ""), (1, "Ada", "Poet")], "doc_id bigint, name string, occupation string")
    assert I.first_doc_fields(I.to_fields(recs, "doc_id"), recs.select("doc_id")).count() == 0


def swap_variants(word):
    """(variant, swaps) of the word with up to two disjoint pairs of neighbours swapped."""
    swap = lambda text, i: text[:i] + text[i + 1] + text[i] + text[i + 2 :]
    ones = [(swap(word, i), i) for i in range(len(word) - 1)]
    twos = [(swap(v, j), 2) for v, i in ones for j in range(i + 2, len(word) - 1)]
    return [(word, 0), *((v, 1) for v, _ in ones), *twos]


def test_postings_do_not_depend_on_how_many_tokens_are_cut_at_once(spark, monkeypatch):
    rows = [(1, "b a b"), (2, "c"), (3, "!"), (4, "A a é a b")]
    fields = I.to_fields(spark.createDataFrame(rows, "id long, text string").coalesce(1), "id")
    expected = [("text", "a", 1, 1, [1], 3), ("text", "a", 4, 3, [0, 1, 3], 5), ("text", "b", 1, 2, [0, 2], 3),
                ("text", "b", 4, 1, [4], 5), ("text", "c", 2, 1, [0], 1), ("text", "é", 4, 1, [2], 5)]
    for tokens in (1, 4, 1_000_000):
        monkeypatch.setattr(I, "TOKENS", tokens)
        assert sorted(tuple(r) for r in I.build_postings(fields).collect()) == expected
