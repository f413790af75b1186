"""Audit jobs of our own: where extraction and matching lose people, and how the search log looks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.functions import wikitext as W
from wikiroster.operators import extract as X
from wikiroster.operators import revisions as R
from wikiroster.plans import inputs
from wikiroster.plans.requests import distinct_requests, is_plain, parse_texts
from wikiroster.session import stored

# Template name after '{{infobox' and the parameter keys of an infobox body.
TEMPLATE_NAME = r"(?is)^\{\{infobox\s+([^\n|}]*)"
BODY = r"(?s)^\{\{[^\n|]*(.*)\}\}$"
PARAM_KEY = r"\|\s*([^=|\n{}\[\]]+?)\s*="


def infobox_keys(infobox) -> F.Column:
    """Distinct lower-cased parameter keys of an infobox, nested templates and links set aside."""
    body = F.regexp_extract(infobox, BODY, 1)
    body = W.unwrap_wiki_links(W.strip_templates(body, passes=2), keep="target")
    keys = F.regexp_extract_all(body, F.lit(PARAM_KEY), 1)
    return F.array_distinct(F.transform(keys, lambda k: F.lower(F.trim(k))))


def infobox_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per infobox template and parameter key, how many current articles carry it.

    Shows which spellings of the birth date, occupation and birthplace keys
    occur, and which infoboxes carry none of them.
    """
    arts = R.article_pages(inputs.wiki_pages(spark, tables_dir)).filter(F.col("text").isNotNull())
    boxed = X.with_infobox(arts.select("title", "text")).filter(F.col("infobox") != "")
    rows = boxed.select(
        F.lower(F.trim(F.regexp_extract("infobox", TEMPLATE_NAME, 1))).alias("template"),
        F.explode_outer(infobox_keys(F.col("infobox"))).alias("key"),
    ).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return rows.groupBy("template", "key").agg(F.count(F.lit(1)).alias("pages"))


def redirect_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows without facts whose name is a redirect to an article that has facts.

    Name matching is exact and redirects are not followed by the enrichment;
    this lists the people one redirect hop would enrich, with the facts found.
    """
    pages = inputs.wiki_pages(spark, tables_dir)
    redirects = current_redirects(pages).select(F.col("alias").alias("_via"), "target")
    facts = stored(X.extract_facts(R.article_pages(pages)), "facts")
    roster = inputs.roster(spark, tables_dir)
    unmatched = roster.join(facts.select(F.col("name").alias("_fn")), F.col("name") == F.col("_fn"), "left_anti")
    hop = unmatched.select("entry_id", "name").join(redirects, F.col("name") == F.col("_via"), "inner")
    found = facts.select(F.col("name").alias("target"), *X.FACT_COLUMNS)
    return hop.join(found, "target", "inner").select("entry_id", "name", "target", *X.FACT_COLUMNS)


def request_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the search log: requests, distinct texts, unparsable and plain requests."""
    reqs = distinct_requests(inputs.search_requests(spark, tables_dir))
    parsed = parse_texts(reqs.select("query_text").distinct())
    texts = parsed.select(F.col("qkey").alias("query_text"), F.col("parsed.error").isNotNull().alias("_bad"))
    tagged = reqs.join(texts, "query_text", "left")
    # Whole UTC days since the epoch, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("issued_at")) / F.lit(86_400_000_000)).cast("int"))
    return tagged.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("query_text").alias("distinct_texts"),
        F.count_if(F.col("_bad")).alias("parse_errors"),
        F.count_if(is_plain(F.col("query_text"))).alias("plain_requests"),
    )


def current_redirects(pages: DataFrame) -> DataFrame:
    """(alias, target): namespace-0 titles whose current revision redirects, and where to."""
    flat = R.flatten_revisions(X.filter_namespace(pages)).select("title", "rev_timestamp", "rev_id", "dump_file", "redirect_title")
    current = R.latest_per_key(flat, "title", ["rev_timestamp", "rev_id", "dump_file"], ["redirect_title"])
    return current.filter(F.col("redirect_title").isNotNull()).select(
        F.col("title").alias("alias"), F.col("redirect_title").alias("target")
    )


def roster_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative names of roster people: current redirect titles whose target is exactly their name.

    Abbreviated titles such as 'J. Smith' redirect to full names; indexing them
    next to the roster lets searches for the short form find the person.
    """
    redirects = current_redirects(inputs.wiki_pages(spark, tables_dir))
    roster = inputs.roster(spark, tables_dir).select("entry_id", "name").filter(F.col("name").isNotNull())
    return roster.join(redirects, F.col("name") == F.col("target"), "inner").select("entry_id", "name", "alias")


def revision_fact_values(pages: DataFrame) -> DataFrame:
    """Per distinct article revision id: its parent id and the four fact values ('' when absent).

    Rows sharing a revision id keep the one from the greatest dump file.
    """
    arts = X.filter_namespace(pages).select(
        "page_id", "title", "dump_file",
        F.col("revision.id").alias("rev_id"), F.col("revision.parentid").alias("parent_id"),
        F.col("revision.timestamp").alias("rev_timestamp"), F.col("revision.text._VALUE").alias("text"),
    ).filter(F.col("rev_id").isNotNull() & F.col("text").isNotNull())
    revs = R.latest_per_key(arts, "rev_id", ["dump_file"], ["page_id", "title", "parent_id", "rev_timestamp", "text"])
    boxed = X.with_infobox(revs)
    return X.computed_once(boxed, ["rev_id", "page_id", "title", "parent_id", "rev_timestamp"], X.fact_columns("text"))


def fact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact value an article edit changed, along the dump's own parent links.

    Each revision is compared with the revision its ``parentid`` names: an
    equi-join on unique revision ids, so a page with millions of edits is
    spread over all tasks like any other.
    """
    values = stored(revision_fact_values(inputs.wiki_pages(spark, tables_dir)), "revision-facts")
    parent = values.select(F.col("rev_id").alias("parent_id"), *[F.col(f).alias("_old_" + f) for f in X.FACT_COLUMNS])
    pairs = values.join(parent, "parent_id", "inner")
    items = [
        F.struct(
            F.lit(f).alias("fact"),
            F.col("_old_" + f).alias("old_value"),
            F.col(f).alias("new_value"),
            (F.col("_old_" + f) != F.col(f)).alias("_changed"),
        )
        for f in X.FACT_COLUMNS
    ]
    return (
        pairs.select("page_id", "title", "rev_id", "parent_id", "rev_timestamp", F.inline(F.array(*items)))
        .filter("_changed")
        .drop("_changed")
    )
