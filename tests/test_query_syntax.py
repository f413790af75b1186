"""The full query syntax: parser cases and evaluation checked against the single-form operators."""

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_query
from tests.test_search import ODD_RECORDS
from wikiroster.operators import index as I
from wikiroster.operators import query_eval
from wikiroster.operators import search as S
from wikiroster.plans import requests as Q


def kinds(q):
    return [(n["occur"], n["kind"], n["field"], n["terms"] or n["pattern"]) for n in parse_query(q)["nodes"][1:]]


def test_parser_forms(spark):
    assert kinds("+drummer -roscorara") == [("must", "term", None, ["drummer"]), ("must_not", "term", None, ["roscorara"])]
    assert kinds("singer AND x") == [("must", "term", None, ["singer"]), ("must", "term", None, ["x"])]
    assert kinds("a OR b") == [("should", "term", None, ["a"]), ("should", "term", None, ["b"])]
    assert kinds("name:venharska") == [("should", "term", "name", ["venharska"])]
    assert kinds("bøgr*") == [("should", "wildcard", None, "bøgr*")]
    assert kinds("*x") == [("should", "wildcard", None, "*x")]
    assert kinds("/Mar.*/") == [("should", "regex", None, "mar.*")]
    n = parse_query('"sculptor jazz"~2')["nodes"][1]
    assert (n["kind"], n["terms"], n["slop"]) == ("phrase", ["sculptor", "jazz"], 2)
    n = parse_query("olomlmmar~1")["nodes"][1]
    assert (n["kind"], n["edits"]) == ("fuzzy", 1)
    n = parse_query("[ch TO ché}")["nodes"][1]
    assert (n["lo"], n["hi"], n["inc_lo"], n["inc_hi"]) == ("ch", "ché", True, False)
    assert parse_query("*:*")["nodes"][1]["kind"] == "all"
    assert parse_query("poet^2")["nodes"][1]["boost"] == 2.0


@pytest.mark.parametrize("q", ["", "   ", '"unclosed singer', "(a OR b", "AND x", "x AND", "/a(/", "a) b", "()", "name:", "a^", "[a b]", "a AND OR b"])
def test_parser_errors(spark, q):
    assert parse_query(q)["error"] is not None


@pytest.fixture(scope="module")
def odd_index(spark):
    df = spark.createDataFrame(ODD_RECORDS, "doc_id bigint, occupation string, description string, gender string")
    return I.build_index(df, "doc_id")


def run(spark, index, texts, tmp_path):
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id bigint, query_text string")
    _, scores = Q.score_requests(spark, index, reqs, str(tmp_path))
    out = {}
    for r in scores.collect():
        out.setdefault(r["query_text"], {})[r["doc_id"]] = round(r["score"], 9)
    return out


def as_dict(df):
    return {r["doc_id"]: round(r["score"], 9) for r in df.collect()}


def test_evaluator_matches_operators(spark, odd_index, tmp_path):
    idx = odd_index
    got = run(
        spark,
        idx,
        ["jazz singer", "+singer jazz -drummer", '"jazz singer"', '"singer jazz"~2', "pain*", "/pa.*er/",
         "[po TO pr]", "paintr~2", "poet^2 painter", "description:jazz", "*:*", "-jazz", "(jazz OR poet) AND male"],
        tmp_path,
    )
    assert got["jazz singer"] == as_dict(S.across_fields(S.match_terms(idx, ["jazz", "singer"])))
    assert got["+singer jazz -drummer"] == as_dict(
        S.across_fields(S.match_boolean(idx, must=["singer"], should=["jazz"], must_not=["drummer"]))
    )
    assert got['"jazz singer"'] == as_dict(S.across_fields(S.match_phrase(idx, ["jazz", "singer"])))
    assert got['"singer jazz"~2'] == as_dict(S.across_fields(S.match_phrase(idx, ["singer", "jazz"], slop=2)))
    assert got["pain*"] == as_dict(S.across_fields(S.match_wildcard(idx, "pain*")))
    assert got["/pa.*er/"] == as_dict(S.across_fields(S.match_regex(idx, "pa.*er")))
    assert got["[po TO pr]"] == as_dict(S.across_fields(S.match_range(idx, "po", "pr")))
    assert got["paintr~2"] == as_dict(S.across_fields(S.match_fuzzy(idx, "paintr", 2)))
    assert got["poet^2 painter"] == as_dict(S.across_fields(S.match_terms(idx, ["poet", "painter"], boosts={"poet": 2.0})))
    assert got["description:jazz"] == as_dict(S.across_fields(S.match_terms(idx, ["jazz"], fields=["description"])))
    assert set(got["*:*"]) == {r[0] for r in ODD_RECORDS} and set(got["*:*"].values()) == {1.0}
    assert "-jazz" not in got
    # per field: (jazz OR poet) AND male needs both in one field; only gender holds 'male'
    assert "(jazz OR poet) AND male" not in got


def test_plain_and_full_syntax_agree(spark, odd_index, tmp_path):
    texts = ["jazz singer", "Poet poet", "male", "nothing here"]
    reqs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "request_id bigint, query_text string, issued_at timestamp")
    plain = {(r["request_id"], r["rank"]): (r["doc_id"], round(r["score"], 9)) for r in Q.answer_plain(odd_index, reqs).collect()}
    full = {(r["request_id"], r["rank"]): (r["doc_id"], round(r["score"], 9)) for r in Q.answer_requests(spark, odd_index, reqs, str(tmp_path)).collect()}
    assert plain == full


def test_infix_and_literal_free_patterns(spark, odd_index, tmp_path):
    idx = odd_index
    got = run(spark, idx, ["*int*", "p*r", "?ale", "/.*er/", "/(pa|po).*/", "*"], tmp_path)
    assert got["*int*"] == as_dict(S.across_fields(S.match_wildcard(idx, "*int*")))
    assert got["p*r"] == as_dict(S.across_fields(S.match_wildcard(idx, "p*r")))
    assert got["?ale"] == as_dict(S.across_fields(S.match_wildcard(idx, "?ale")))
    assert got["/.*er/"] == as_dict(S.across_fields(S.match_regex(idx, ".*er")))
    assert got["/(pa|po).*/"] == as_dict(S.across_fields(S.match_regex(idx, "(pa|po).*")))
    assert got["*"] == as_dict(S.across_fields(S.match_wildcard(idx, "*")))


def test_parser_more_forms(spark):
    n = parse_query("(a b)^2 AND NOT c")["nodes"]
    assert (n[1]["kind"], n[1]["occur"], n[1]["boost"]) == ("bool", "must", 2.0)
    assert (n[4]["terms"], n[4]["occur"]) == (["c"], "must_not")
    assert kinds(r"name\:x") == [("should", "term", None, ["name:x"])]
    assert kinds("a && b || c") == [("must", "term", None, ["a"]), ("must", "term", None, ["b"]), ("should", "term", None, ["c"])]
    assert kinds('"a b"^3')[0][1] == "phrase" and parse_query('"a b"^3')["nodes"][1]["boost"] == 3.0
    assert parse_query("!!!")["error"] is not None
    assert kinds("(" * 5000 + "a" + ")" * 5000) == [("should", "term", None, ["a"])]
    assert kinds("a (b (c d))") == [("should", "term", None, [w]) for w in "abcd"]
    assert kinds(r"/A\.b\d$/") == [("should", "regex", None, r"a\.b\d\$")]
    assert parse_query(r"what\?*")["nodes"][1]["pieces"] == ["what?", ""]
    assert parse_query("---")["error"] is not None


def test_unusual_requests_are_answered_with_the_others(spark, tmp_path):
    long_word = "ab" * 100
    rows = [(1, "jazz singer o'neil"), (2, f"a.b {long_word}"), (3, "jazz one two three singer")]
    index = I.build_index(spark.createDataFrame(rows, "doc_id bigint, description string"), "doc_id")
    wide, nested = '"jazz singer"~2147483647', "(" * 2000 + "jazz" + ")" * 2000
    swapped = "ba" + long_word[2:-1] + "c~"
    log = [wide, "/o'neil/", r"/a\.b/", swapped, long_word + "abc~", nested, r"jazz\?*", "/a[[]/", "two"]
    found = {text: set(docs) for text, docs in run(spark, index, log, tmp_path).items()}
    assert found == {wide: {1, 3}, "/o'neil/": {1}, r"/a\.b/": {2}, swapped: {2}, nested: {1, 3}, "two": {3}}


def test_requests_are_read_once(spark, odd_index, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    reqs = spark.createDataFrame([(i, t, None) for i, t in enumerate(["poet", "male", "pa*"])], "request_id bigint, query_text string, issued_at timestamp")
    reqs = reqs.withColumn("query_text", F.udf(seen, "string").asNondeterministic()("query_text"))
    assert Q.answer_requests(spark, odd_index, reqs, str(tmp_path)).count() > 0
    assert read.value == 3


def test_parsing_is_spread_by_the_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(Q, "TEXTS", 2)
    texts = spark.createDataFrame([(f"poet {i}",) for i in range(6)], "query_text string").coalesce(1)
    parsed = Q.parse_texts(texts)
    assert parsed.rdd.getNumPartitions() == 4 and parsed.count() == 6


def test_a_wildcard_meets_only_terms_that_share_its_longer_end(spark, monkeypatch, tmp_path):
    names = ["painter", "pastern", "pointer", "pa", "winter"]
    index = I.build_index(spark.createDataFrame(list(enumerate(names)), "doc_id bigint, name string"), "doc_id")
    assert {t: set(d) for t, d in run(spark, index, ["pa?nter", "p*", "*inter", "pain*r"], tmp_path).items()} == {
        "pa?nter": {0}, "p*": {0, 1, 2, 3}, "*inter": {0, 2, 4}, "pain*r": {0}
    }
    blocked = query_eval._matched_terms_blocked
    monkeypatch.setattr(query_eval, "_matched_terms_blocked", lambda index, q, cond: blocked(index, q, F.lit(True)))
    # Without the final comparison, the terms that a pattern is compared with are left.
    assert set(run(spark, index, ["pa?nter"], tmp_path)["pa?nter"]) == {0, 2, 4}


@pytest.mark.parametrize("many", [2, 100])
def test_documents_shared_by_clauses_of_a_query(spark, monkeypatch, many):
    monkeypatch.setattr(query_eval, "MANY", many)
    asked = {"a": {1, 2}, "b": {1, 2, 3}, "c": {3}, "d": {2, 4, 5, 6}}
    held = {10: {1, 2, 3}, 11: {1}, 12: {2, 4, 5}, 13: {3, 6}, 14: {1, 2, 3, 4, 5, 6}}
    sets = spark.createDataFrame([(q, c) for q, cs in asked.items() for c in cs], "lead string, clause long")
    hits = spark.createDataFrame([(c, d) for d, cs in held.items() for c in cs], "clause long, doc_id long")
    found = sorted(tuple(r) for r in query_eval.shared_documents(sets, hits).collect())
    assert found == sorted((q, d, len(a & h)) for q, a in asked.items() for d, h in held.items() if len(a & h) > 1)


def test_hit_counts_of_plain_requests(spark, odd_index):
    texts = ["jazz singer", "Poet poet", "male jazz poet painter", "nothing here", "nothing male"]
    reqs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "request_id bigint, query_text string, issued_at timestamp")
    counted = {r["query_text"]: r["hits"] for r in Q.count_plain(odd_index, reqs).collect()}
    assert counted == {t: len(as_dict(S.across_fields(S.match_terms(odd_index, t.lower().split())))) for t in texts}


def test_a_common_word_is_not_repeated_for_every_request_that_holds_it(spark):
    people = [(i, f"poet town{i % 30}", " ".join(["note"] * (i % 7))) for i in range(90)]
    index = I.build_index(spark.createDataFrame(people, "doc_id bigint, description string, remark string"), "doc_id")
    texts = [f"poet town{i}" for i in range(30)]
    found = {t: {} for t in texts}
    for r in Q.score_texts(index, spark.createDataFrame([(t,) for t in texts], "query_text string"), 5).collect():
        found[r["query_text"]][r["doc_id"]] = round(r["score"], 9)
    # All 90 people match each text: 3 hold both its words, and the best 5 of the others are among the first 8 poets.
    assert all(5 <= len(docs) <= 3 + 8 for docs in found.values())
    top = S.top_k(S.across_fields(S.match_terms(index, ["poet", "town17"])), 5).orderBy("rank").collect()
    best = sorted(found["poet town17"].items(), key=lambda d: (-d[1], d[0]))[:5]
    assert best == [(r["doc_id"], round(r["score"], 9)) for r in top]
