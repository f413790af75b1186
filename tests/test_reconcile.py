from pyspark.sql import functions as F

from tests.builders import FIXTURE_PAGES, FIXTURE_ROSTER, pages_df, roster_df
from wikiroster.operators import extract as X
from wikiroster.operators import reconcile as M
from wikiroster.operators import revisions as R
from wikiroster.plans.enrichment import merge_roster


def _facts(spark):
    return X.extract_facts(R.article_pages(pages_df(spark, FIXTURE_PAGES)))


def test_merge_golden(spark):
    roster = roster_df(spark, FIXTURE_ROSTER)
    arts = R.article_pages(pages_df(spark, FIXTURE_PAGES))
    merged = {r["name"]: r.asDict() for r in merge_roster(roster, arts).collect()}
    cols = ("born", "occupation", "birthplace", "description")
    got = {n: tuple(merged[n][c] for c in cols) for n in merged}
    assert got == {
        "Ada Quill": ("1901-03-04", "Poet", "Oslo, Norway", "Ada Quill was a Norwegian poet."),
        "Bo Marsh": ("1950-01-02", "Drummer", "Lima", "Own text."),
        "Cy Oslo": ("1920-01-01", "Painter", None, None),
        "Di Marsh": (None, None, "Oslo", None),
    }
    attached = M.attach_facts(roster, _facts(spark))
    conflicts = {r["name"]: r["c"] for r in attached.select("name", M.conflict_count(attached).alias("c")).collect()}
    assert conflicts == {"Ada Quill": 2, "Bo Marsh": 0, "Cy Oslo": 0, "Di Marsh": 0}


def test_report_golden(spark):
    roster = roster_df(spark, FIXTURE_ROSTER)
    rep = M.merge_report(roster, _facts(spark)).first().asDict()
    assert rep == {
        "roster_rows": 4,
        "distinct_names": 4,
        "matched_facts": 2,
        "match_rate": 50.0,
        "total_conflicts": 2,
        "output_rows": 4,
    }


def test_report_empty_roster(spark):
    roster = roster_df(spark, [])
    rep = M.merge_report(roster, _facts(spark)).first().asDict()
    assert rep["roster_rows"] == 0 and rep["match_rate"] is None and rep["total_conflicts"] is None


def test_namesakes_null_names_and_idempotence(spark):
    rows = FIXTURE_ROSTER + [
        (5, "Ada Quill", " ", None, None, None, "\t", None, ""),
        (6, None, None, None, None, None, None, None, None),
        (7, "ada quill", None, None, None, None, None, None, None),
    ]
    roster = roster_df(spark, rows)
    arts = R.article_pages(pages_df(spark, FIXTURE_PAGES))
    merged = merge_roster(roster, arts)
    by_id = {r["entry_id"]: r for r in merged.collect()}
    assert by_id[5]["born"] == "1901-03-04" and by_id[5]["occupation"] == "Poet"
    assert by_id[5]["description"] == "Ada Quill was a Norwegian poet."
    assert by_id[6]["born"] is None and by_id[7]["occupation"] is None
    again = {r["entry_id"]: r for r in merge_roster(merged, arts).collect()}
    assert again == by_id
    # a non-blank roster value never becomes blank
    orig = {r[0]: r for r in rows}
    for eid, r in by_id.items():
        for i, c in enumerate(["entry_id", "name", "born", "died", "gender", "nationality", "occupation", "birthplace", "description"]):
            v = orig[eid][i]
            if isinstance(v, str) and v.strip(" ") != "":
                assert r[c] is not None and r[c].strip(" ") != ""


def test_name_only_roster_adopts_columns(spark):
    roster = roster_df(spark, FIXTURE_ROSTER).select("entry_id", F.col("name").alias("Name"), F.col("born").alias("Born"))
    merged = M.reconcile(roster, _facts(spark), M.MergeRules(key="Name"))
    assert merged.columns == ["entry_id", "Name", "Born", "description", "occupation", "birthplace"]


def test_audit_and_changes_agree(spark):
    roster = roster_df(spark, FIXTURE_ROSTER)
    attached = M.attach_facts(roster, _facts(spark))
    audit = M.conflict_audit(attached).collect()
    assert sorted((r["name"], r["field"], r["roster_value"], r["page_value"]) for r in audit) == [
        ("Ada Quill", "birthplace", "Bergen", "Oslo, Norway"),
        ("Ada Quill", "born", "1901-03-05", "1901-03-04"),
    ]
    merged = M.reconcile(roster, _facts(spark))
    changes = {(r["entry_id"], r["field"]): (r["old_value"], r["new_value"], r["kind"]) for r in M.field_changes(roster, merged).collect()}
    assert changes[(1, "born")] == ("1901-03-05", "1901-03-04", "override")
    assert changes[(2, "born")] == (None, "1950-01-02", "fill")
    assert changes[(4, "occupation")] == (" ", None, "fill")
    assert (3, "birthplace") not in changes


def test_report_pieces(spark):
    roster = roster_df(spark, FIXTURE_ROSTER + [(9, None, None, None, None, None, None, None, None)])
    facts = _facts(spark)
    assert M.distinct_keys(roster).first()["distinct_names"] == 5
    assert M.match_rate(roster, facts).first()["match_rate"] == 40.0
    assert M.total_conflicts(M.attach_facts(roster, facts)).first()["total_conflicts"] == 2
    counts = {r["table"]: r["rows"] for r in M.row_counts(roster=roster, facts=facts).collect()}
    assert counts == {"roster": 5, "facts": 3}
