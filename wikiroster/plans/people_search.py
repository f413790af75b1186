"""Index and search jobs over people records.

Roster-level jobs index the roster as it is (doc_id = entry_id); the
enriched-people jobs index the merged roster, store the index tables and search
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.operators import index as I
from wikiroster.operators import search as S
from wikiroster.plans import inputs
from wikiroster.plans.enrichment import merge_roster, roster_articles, write_merged
from wikiroster.session import scratch_path, stored

QUERY = "jazz singer"
#: Dump files from this name on count as new when the stored index is refreshed.
NEW_DUMPS = "pages-meta-2026"


def _roster_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.to_fields(inputs.roster(spark, tables_dir), "entry_id")


def roster_index(spark: SparkSession, tables_dir: str) -> I.SearchIndex:
    """Lazy index over the roster as it is, for jobs that read it once."""
    return I.build_index(inputs.roster(spark, tables_dir), "entry_id")


def tokenized_roster(spark: SparkSession, tables_dir: str) -> I.SearchIndex:
    """Index over the roster with its postings stored, so that no search tokenizes it twice."""
    index = roster_index(spark, tables_dir)
    postings = stored(index.postings, "roster-postings")
    return I.SearchIndex(index.docs, postings, I.term_stats(postings), I.field_stats_from_postings(postings))


def enriched_people_index(spark: SparkSession, tables_dir: str) -> I.SearchIndex:
    """Enrich the roster, store the merged table and its index, and reopen the stored index."""
    roster = inputs.roster(spark, tables_dir)
    articles = roster_articles(roster, inputs.wiki_pages(spark, tables_dir))
    merged = write_merged(merge_roster(roster, articles), scratch_path(spark, "enriched-roster"))
    path = scratch_path(spark, "people-index")
    I.save_index(I.build_index(merged, "entry_id"), path)
    return I.load_index(spark, path)


def index_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One searchable (doc_id, field, value) entry per non-empty roster cell."""
    return _roster_fields(spark, tables_dir)


def tokenize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens with positions of every roster field entry."""
    return I.tokenize(_roster_fields(spark, tables_dir))


def term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and occurrences per field and term."""
    return roster_index(spark, tables_dir).terms


def field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and mean length per field."""
    return roster_index(spark, tables_dir).field_stats


def search_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields an unqualified query searches: all present fields."""
    return I.search_fields(_roster_fields(spark, tables_dir))


def first_doc_search_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields an unqualified query searches under the legacy first-document rule."""
    ids = inputs.roster(spark, tables_dir).select(F.col("entry_id").alias("doc_id"))
    return I.first_doc_fields(_roster_fields(spark, tables_dir), ids)


def top_terms_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most widespread terms of each field."""
    return I.top_terms(roster_index(spark, tables_dir).terms, 10)


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per field."""
    return I.approx_distinct_terms(I.tokenize(_roster_fields(spark, tables_dir)))


def approx_distinct_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL roster names."""
    return inputs.roster(spark, tables_dir).agg(
        F.approx_count_distinct("name", 0.01).cast("double").alias("approx_names")
    )


def _doc_scores(hits: DataFrame) -> DataFrame:
    return S.across_fields(hits)


def match_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 per document field for 'jazz singer', any word sufficing."""
    idx = tokenized_roster(spark, tables_dir)
    return S.match_terms(idx, S.analyze(spark, QUERY))


def across_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document sum of the field scores for 'jazz singer'."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_terms(idx, S.analyze(spark, QUERY)))


def boolean_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'+singer jazz -drummer' tested field by field."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_boolean(idx, must=["singer"], should=["jazz"], must_not=["drummer"]))


def document_boolean_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'+male +singer' with each word required somewhere in the document."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_boolean(idx, must=["male", "singer"], per_field=False))


def field_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'occupation:poet', scored in the occupation field only."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_field(idx, "occupation", S.analyze(spark, "poet")))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrase 'jazz singer' in any field."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_phrase(idx, S.analyze(spark, QUERY)))


def near_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'singer' then 'jazz' within two position moves."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_near(idx, ["singer", "jazz"], slop=2))


def wildcard_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms matching 'pain*', one point per matching field."""
    return _doc_scores(S.match_wildcard(tokenized_roster(spark, tables_dir), "pain*"))


def regex_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms wholly matching /pa.*er/, one point per matching field."""
    return _doc_scores(S.match_regex(tokenized_roster(spark, tables_dir), "pa.*er"))


def fuzzy_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms within two edits of 'paintr', similarity-weighted BM25."""
    return _doc_scores(S.match_fuzzy(tokenized_roster(spark, tables_dir), "paintr", max_edits=2))


def range_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms in ['po' TO 'pr'], one point per matching field."""
    return _doc_scores(S.match_range(tokenized_roster(spark, tables_dir), "po", "pr"))


def boosted_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'poet^2 painter': poet weighs twice."""
    idx = tokenized_roster(spark, tables_dir)
    return _doc_scores(S.match_terms(idx, ["poet", "painter"], boosts={"poet": 2.0}))


def match_all_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'*:*': every document with score 1."""
    return S.match_all(roster_index(spark, tables_dir)).select("doc_id", "score")


def top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best documents for 'jazz singer'."""
    idx = tokenized_roster(spark, tables_dir)
    return S.top_k(_doc_scores(S.match_terms(idx, S.analyze(spark, QUERY))), 10)


def hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching documents for 'jazz singer', 'poet' and the phrase '"jazz singer"'."""
    idx = tokenized_roster(spark, tables_dir)
    parts = [
        ("jazz singer", _doc_scores(S.match_terms(idx, S.analyze(spark, "jazz singer")))),
        ("poet", _doc_scores(S.match_terms(idx, S.analyze(spark, "poet")))),
        ('"jazz singer"', _doc_scores(S.match_phrase(idx, S.analyze(spark, "jazz singer")))),
    ]
    counts = None
    for text, scores in parts:
        c = S.hit_count(scores).select(F.lit(text).alias("query_text"), "hits")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def fetch_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten for 'jazz singer' with stored name and description."""
    idx = tokenized_roster(spark, tables_dir)
    top = S.top_k(_doc_scores(S.match_terms(idx, S.analyze(spark, QUERY))), 10)
    return S.fetch_hits(top, idx.docs)


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the enriched roster, store docs, postings, terms and field_stats; return stored postings."""
    return enriched_people_index(spark, tables_dir).postings.select(*I.POSTING_COLUMNS)


def refresh_search_index(spark: SparkSession, tables_dir: str, since: str = NEW_DUMPS) -> DataFrame:
    """Bring the people index up to date with dump files from ``since`` on; return every changed posting.

    The index is first stored as it was before those files.
    """
    roster, pages = inputs.roster(spark, tables_dir), inputs.wiki_pages(spark, tables_dir)
    merged = lambda rows: merge_roster(roster, roster_articles(roster, rows))
    path = scratch_path(spark, "people-index")
    earlier = write_merged(merged(pages.where(F.col("dump_file") < since)), scratch_path(spark, "enriched-roster"))
    I.save_index(I.build_index(earlier, "entry_id"), path)
    now = write_merged(merged(pages), scratch_path(spark, "enriched-roster"))
    return I.refresh_index(spark, path, now, "entry_id")


def search_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten enriched people for 'jazz singer' with name and description."""
    idx = enriched_people_index(spark, tables_dir)
    top = S.top_k(_doc_scores(S.match_terms(idx, S.analyze(spark, QUERY))), 10)
    return S.fetch_hits(top, idx.docs)
