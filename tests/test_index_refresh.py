"""A refreshed index equals one built anew, and a lookup opens only the ranges that hold its terms."""

import pytest

from tests.builders import ADA, page_row, pages_df, roster_df
from wikiroster.operators import index as I
from wikiroster.operators import search as S
from wikiroster.plans import people_search

COLUMNS = "entry_id bigint, name string, occupation string"
BEFORE = [(1, "Ada Quill", "Poet and poet"), (2, "Bo Marsh", None), (3, "Cy Oslo", "Painter"), (4, "Di Marsh", "cook")]
#: One row unchanged, one longer, one gone, one that differs in case alone, one new.
AFTER = [(1, "Ada Quill", "Poet and poet"), (2, "Bo Marsh", "Drummer"), (4, "DI MARSH", "Cook"), (5, "Ed Void", "poet")]


def tables(index):
    plain = lambda df, *drop: sorted(map(str, df.drop(*drop).select(*sorted(set(df.columns) - set(drop))).collect()))
    return plain(index.docs), plain(index.postings, "part"), plain(index.terms, "parts"), plain(index.field_stats)


@pytest.mark.parametrize("size", [2, 1_000_000])
def test_refreshed_index_equals_a_new_one(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(I, "RANGE", size)
    before, after = spark.createDataFrame(BEFORE, COLUMNS), spark.createDataFrame(AFTER, COLUMNS)
    I.save_index(I.build_index(before, "entry_id"), str(tmp_path / "old"))
    I.save_index(I.build_index(after, "entry_id"), str(tmp_path / "new"))
    changes = I.refresh_index(spark, str(tmp_path / "old"), after, "entry_id")
    found = {(r["doc_id"], r["field"], r["term"]): (r["change"], r["tf"], r["dl"]) for r in changes.collect()}
    assert found == {
        (2, "occupation", "drummer"): ("added", 1, 1), (5, "name", "ed"): ("added", 1, 2), (5, "name", "void"): ("added", 1, 2),
        (5, "occupation", "poet"): ("added", 1, 1), (3, "name", "cy"): ("removed", None, None),
        (3, "name", "oslo"): ("removed", None, None), (3, "occupation", "painter"): ("removed", None, None),
    }
    assert tables(I.load_index(spark, str(tmp_path / "old"))) == tables(I.load_index(spark, str(tmp_path / "new")))
    versions = spark.read.parquet(str(tmp_path / "old" / "versions")).count()
    assert I.refresh_index(spark, str(tmp_path / "old"), after, "entry_id").count() == 0
    assert spark.read.parquet(str(tmp_path / "old" / "versions")).count() == versions == 2


def test_a_lookup_opens_few_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(I, "RANGE", 50)
    rows = [(k, f"common word{k}", "poet" if k % 3 else "cook") for k in range(300)]
    I.save_index(I.build_index(spark.createDataFrame(rows, COLUMNS), "entry_id"), str(tmp_path / "idx"))
    index = I.load_index(spark, str(tmp_path / "idx"))
    parts = {r["term"]: r["parts"] for r in index.terms.collect()}
    assert len(parts["common"]) > 2 and len(parts["word7"]) == 1
    opened = S.postings_of(index, ["word7"])
    assert opened.count() == 1 and S.postings_of(index, ["common"]).count() == 300 and S.postings_of(index, ["absent"]).count() == 0
    assert "part#" in opened._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:80]


def test_new_dump_files_change_only_their_people(spark, tmp_path):
    roster = [(1, "Ada Quill", None, None, None, None, None, None, None), (2, "Cy Oslo", None, None, None, None, "Painter", None, None)]
    pages = [page_row(1, "Ada Quill", ADA, dump_file="d1"), page_row(2, "Cy Oslo", ADA.replace("Ada Quill", "Cy Oslo"), dump_file="d2")]
    roster_df(spark, roster).write.parquet(str(tmp_path / "roster.parquet"))
    pages_df(spark, pages).write.parquet(str(tmp_path / "wiki_pages.parquet"))
    changes = people_search.refresh_search_index(spark, str(tmp_path), since="d2").collect()
    assert {r["doc_id"] for r in changes} == {2}
    assert ("occupation", "painter", "removed") in {(r["field"], r["term"], r["change"]) for r in changes}
