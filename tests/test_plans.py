"""Plan shape: no Python in the merge or index paths, no cartesian products, pushed term filters."""

from tests.builders import FIXTURE_PAGES, FIXTURE_ROSTER, pages_df, roster_df, search_records_df
from wikiroster.operators import index as I
from wikiroster.operators import revisions as R
from wikiroster.operators import search as S
from wikiroster.plans.enrichment import merge_roster, roster_articles


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_plan_stays_in_the_jvm(spark):
    merged = merge_roster(roster_df(spark, FIXTURE_ROSTER), R.article_pages(pages_df(spark, FIXTURE_PAGES)))
    text = plan(merged)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_latest_revision_combines_before_the_shuffle(spark):
    text = plan(R.article_pages(pages_df(spark, FIXTURE_PAGES)))
    assert "partial_max" in text


def test_postings_need_no_shuffle(spark):
    text = plan(I.build_postings(I.to_fields(search_records_df(spark), "doc_id")))
    assert "Exchange" not in text


def test_stored_index_pushes_term_filters(spark, tmp_path):
    I.save_index(I.build_index(search_records_df(spark), "doc_id"), str(tmp_path / "idx"))
    idx = I.load_index(spark, str(tmp_path / "idx"))
    hits = S.match_terms(idx, ["poet"], fields=["occupation"])
    text = plan(hits)
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,poet)]" in text or "In(term, [poet])" in text or "EqualTo(term,poet)" in text
    assert "PartitionFilters: [isnotnull(field" in text or "occupation" in text
    assert hits.count() == 2


def test_only_the_rosters_pages_are_shuffled_and_parsed(spark):
    roster = roster_df(spark, FIXTURE_ROSTER)
    text = plan(merge_roster(roster, roster_articles(roster, pages_df(spark, FIXTURE_PAGES))))
    # The choice of the latest revision and every infobox pattern sit above the semi-join with the names.
    semi = text.index("LeftSemi")
    assert text.rindex("infobox\\s+.*?") < semi
    assert text.rindex("partial_max") < semi
