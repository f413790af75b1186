"""Jobs about people and their articles: links, duplicates, and how facts and the roster changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.operators import extract, history, linking, spelling
from wikiroster.operators import revisions as R
from wikiroster.operators.reconcile import restrict_to_roster
from wikiroster.plans import inputs
from wikiroster.plans.enrichment import enrich_roster, roster_articles
from wikiroster.plans.people_search import enriched_people_index
from wikiroster.plans.requests import plain_requests
from wikiroster.session import stored


def link_people_to_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article about each roster row's person, namesakes told apart by their facts."""
    roster = inputs.roster(spark, tables_dir)
    articles = R.article_pages(linking.restrict_to_names(inputs.wiki_pages(spark, tables_dir), roster))
    return linking.link_articles(roster, linking.person_facts(articles))


def merge_duplicate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched record per person, however many roster entries list them."""
    return linking.merge_duplicates(enrich_roster(spark, tables_dir))


def missing_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who have an article but no roster entry, with their facts."""
    facts = linking.person_facts(R.article_pages(inputs.wiki_pages(spark, tables_dir)))
    return linking.missing_people(inputs.roster(spark, tables_dir), facts)


def birth_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article about each enriched person's birthplace, and its country."""
    places = stored(linking.place_countries(R.article_pages(inputs.wiki_pages(spark, tables_dir))), "places")
    return linking.birth_countries(enrich_roster(spark, tables_dir), places)


def fact_history_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact value that changed from one revision of a page to the next in time."""
    facts = history.revision_facts(inputs.wiki_pages(spark, tables_dir))
    return history.fact_history(facts, lambda df: stored(df, "fact-history"))


def roster_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched roster value that each dump file changed, with the files applied in order."""
    roster = inputs.roster(spark, tables_dir)
    pages = restrict_to_roster(inputs.wiki_pages(spark, tables_dir), roster)
    return history.change_feed(roster, history.title_states(pages, lambda df: stored(df, "title-states")))


def value_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision and editor behind every roster value that the enrichment took from an article."""
    roster, pages = inputs.roster(spark, tables_dir), inputs.wiki_pages(spark, tables_dir)
    facts = stored(extract.extract_facts(roster_articles(roster, pages)), "facts")
    sources = history.fact_sources(facts, history.edited_facts(pages), lambda df: stored(df, "fact-sources"))
    return history.value_sources(roster, facts, sources)


def did_you_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest indexed word for every searched word that no person's record holds."""
    index = enriched_people_index(spark, tables_dir)
    documents = index.postings.select("term", "doc_id").distinct()
    vocabulary = stored(documents.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "vocabulary")
    words = spelling.unknown_words(plain_requests(inputs.search_requests(spark, tables_dir)), vocabulary)
    return spelling.suggest(stored(words, "unknown-words"), vocabulary)
