"""Audit jobs checked against brute-force Python over small tables built here."""

import datetime as dt
import re

import pytest

from tests.builders import FIXTURE_PAGES, FIXTURE_ROSTER, page_row, pages_df, parse_query, roster_df
from wikiroster.plans import audits


@pytest.fixture()
def tables(spark, tmp_path):
    extra = [
        page_row(20, "A. Quill", "#REDIRECT [[Ada Quill]]", redirect="Ada Quill"),
        page_row(21, "Bo M.", "#REDIRECT [[Nobody]]", redirect="Nobody"),
        page_row(22, "Zed Box", "{{infobox Writer\n| Birth Date = {{birth date|1950|1|2}}\n| spouse = [[A|b]]\n|occupation=Poet\n}}\nZed writes."),
    ]
    pages_df(spark, FIXTURE_PAGES + extra).write.parquet(str(tmp_path / "wiki_pages.parquet"))
    roster = FIXTURE_ROSTER + [(5, "A. Quill", None, None, None, None, None, None, None), (6, "Bo M.", None, None, None, None, None, None, None)]
    roster_df(spark, roster).write.parquet(str(tmp_path / "roster.parquet"))
    # Made-up search log rows for the test.
    log = [
        (1, dt.datetime(2024, 1, 1, 10), "poet"),
        (1, dt.datetime(2024, 1, 1, 10), "poet"),
        (2, dt.datetime(2024, 1, 1, 23, 59), "poet"),
        (3, dt.datetime(2024, 1, 2, 0, 1), '"unclosed'),
        (4, dt.datetime(2024, 1, 2, 5), "jazz AND poet"),
        (5, dt.datetime(2024, 1, 2, 6), "   "),
    ]
    spark.createDataFrame(log, "request_id bigint, issued_at timestamp, query_text string").write.parquet(
        str(tmp_path / "search_requests.parquet")
    )
    return str(tmp_path)


def test_infobox_key_census(spark, tables):
    got = {(r["template"], r["key"]): r["pages"] for r in audits.infobox_key_census(spark, tables).collect()}
    assert got[("person", "birth_date")] == 1
    assert got[("writer", "birth date")] == 1
    assert got[("writer", "spouse")] == 1
    assert got[("person", "occupation")] == 4  # Ada, Gus, Cy Oslo (painter) and the upper-case INFOBOX page
    assert ("writer", "df") not in got


def test_redirect_matches(spark, tables):
    rows = [r.asDict() for r in audits.redirect_matches(spark, tables).collect()]
    assert [(r["entry_id"], r["name"], r["target"], r["occupation"]) for r in rows] == [(5, "A. Quill", "Ada Quill", "Poet")]


def test_request_log_profile(spark, tables):
    got = {r["day"]: (r["requests"], r["distinct_texts"], r["parse_errors"], r["plain_requests"]) for r in audits.request_log_profile(spark, tables).collect()}
    log = {1: ("2024-01-01", "poet"), 2: ("2024-01-01", "poet"), 3: ("2024-01-02", '"unclosed'), 4: ("2024-01-02", "jazz AND poet"), 5: ("2024-01-02", "   ")}
    expect = {}
    for rid, (day, text) in log.items():
        d = dt.date.fromisoformat(day)
        n, texts, bad, plain = expect.get(d, (0, set(), 0, 0))
        is_plain = bool(re.fullmatch(r"[\w\s]*", text)) and bool(text.split()) and not ({"AND", "OR", "NOT"} & set(text.split()))
        expect[d] = (n + 1, texts | {text}, bad + (parse_query(text)["error"] is not None), plain + is_plain)
    assert got == {d: (n, len(t), b, p) for d, (n, t, b, p) in expect.items()}


def test_roster_aliases(spark, tables):
    rows = sorted((r["entry_id"], r["alias"]) for r in audits.roster_aliases(spark, tables).collect())
    assert rows == [(1, "A. Quill")]


def test_fact_changes_follow_parent_links(spark, tmp_path):
    texts = {
        1: "{{Infobox person\n| occupation = Poet\n}}\nAda writes.",
        2: "{{Infobox person\n| occupation = Poet\n}}\nAda writes.",
        3: "{{Infobox person\n| occupation = Painter\n| birth_date = 1901-3-4\n}}\nAda paints.",
        4: "No box at all.",
    }
    parents = {1: None, 2: 1, 3: 2, 4: 3}
    rows = []
    for rid, text in texts.items():
        r = page_row(1, "Ada Quill", text, rev_id=rid, ts=dt.datetime(2024, 1, 5 - rid))
        rev = list(r[4])
        rev[1] = parents[rid]
        rows.append((r[0], r[1], r[2], r[3], tuple(rev), r[5]))
    rows.append(rows[2])  # a repeated delivery
    pages_df(spark, rows).write.parquet(str(tmp_path / "wiki_pages.parquet"))
    got = sorted((r["rev_id"], r["fact"], r["old_value"], r["new_value"]) for r in audits.fact_changes(spark, str(tmp_path)).collect())
    assert got == [
        (3, "born", "", "1901-03-04"),
        (3, "description", "Ada writes.", "Ada paints."),
        (3, "occupation", "Poet", "Painter"),
        (4, "born", "1901-03-04", ""),
        (4, "description", "Ada paints.", "No box at all."),
        (4, "occupation", "Painter", ""),
    ]
