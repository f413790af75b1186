"""Properties over generated small inputs (Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wikiroster.operators import index as I
from wikiroster.operators import reconcile as M
from wikiroster.operators import search as S

WORDS = ["jazz", "singer", "poet", "Jazz", "the", "painter"]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=7).map(" ".join)
records = st.lists(st.tuples(texts, texts), min_size=1, max_size=6)


def docs_of(df):
    return {r["doc_id"] for r in df.collect()}


@SETTINGS
@given(records)
def test_phrase_near_and_or_nest(spark, recs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(recs)], "doc_id bigint, a string, b string")
    idx = I.build_index(df, "doc_id")
    phrase = docs_of(S.across_fields(S.match_phrase(idx, ["jazz", "singer"])))
    near = docs_of(S.across_fields(S.match_phrase(idx, ["jazz", "singer"], slop=2)))
    both = docs_of(S.across_fields(S.match_boolean(idx, must=["jazz", "singer"])))
    either = docs_of(S.across_fields(S.match_terms(idx, ["jazz", "singer"])))
    assert phrase <= near <= both <= either


@SETTINGS
@given(records)
def test_scores_do_not_depend_on_partitioning(spark, recs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(recs)], "doc_id bigint, a string, b string")
    one = S.across_fields(S.match_terms(I.build_index(df.coalesce(1), "doc_id"), ["jazz", "poet"]))
    many = S.across_fields(S.match_terms(I.build_index(df.repartition(5), "doc_id"), ["jazz", "poet"]))
    a = {r["doc_id"]: round(r["score"], 9) for r in one.collect()}
    b = {r["doc_id"]: round(r["score"], 9) for r in many.collect()}
    assert a == b


values = st.sampled_from([None, "", " ", "\t", "x", "X", "y"])
rows = st.lists(st.tuples(st.sampled_from([None, "A", "B", "C"]), values, values), min_size=0, max_size=6)
facts = st.dictionaries(st.sampled_from(["A", "B", "D"]), st.tuples(st.sampled_from(["", "x", "y"]), st.sampled_from(["", "x", "z"])), max_size=3)


@SETTINGS
@given(rows, facts)
def test_merge_is_idempotent_and_keeps_values(spark, roster_rows, fact_map):
    roster = spark.createDataFrame(
        [(i, n, b, d) for i, (n, b, d) in enumerate(roster_rows)], "entry_id bigint, name string, born string, description string"
    )
    fdf = spark.createDataFrame(
        [(n, b, "", "", d) for n, (b, d) in fact_map.items()],
        "name string, born string, occupation string, birthplace string, description string",
    )
    once = M.reconcile(roster, fdf)
    twice = M.reconcile(once, fdf)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert len(a) == len(roster_rows)
    merged = {r["entry_id"]: r for r in once.collect()}
    for i, (_, born, desc) in enumerate(roster_rows):
        for old, new in ((born, merged[i]["born"]), (desc, merged[i]["description"])):
            if old is not None and old.strip(" ") != "":
                assert new is not None and new.strip(" ") != ""
