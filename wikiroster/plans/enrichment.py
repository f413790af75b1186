"""Roster enrichment jobs: facts from current articles merged into the roster.

The full enrichment keeps only articles named on the roster (a semi-join on
distinct names) before the costly regular expressions run, then merges with a
left join that keeps every roster row.  Jobs that also write
the merged table write it under the session's checkpoint folder and return the
written table, which also cuts the lineage for any later steps.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.functions.text import is_blank
from wikiroster.functions.wikitext import strip_qualifier
from wikiroster.operators import extract as X
from wikiroster.operators import reconcile as M
from wikiroster.operators import revisions as R
from wikiroster.plans import inputs
from wikiroster.session import scratch_path, stored
from wikiroster.sources.tsv import read_tsv, write_tsv

log = logging.getLogger(__name__)


def roster_articles(roster: DataFrame, pages: DataFrame, key: str = "name") -> DataFrame:
    """Current articles whose title names someone on the roster.

    The dump history is restricted first, so no other page's text is shuffled.
    """
    return R.article_pages(M.restrict_to_roster(pages, roster, key=key))


def merge_roster(roster: DataFrame, articles: DataFrame) -> DataFrame:
    """The enriched roster, lazily."""
    return M.reconcile(roster, X.extract_facts(articles))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of all current articles, extracted once however often they are used."""
    return stored(X.extract_facts(R.article_pages(inputs.wiki_pages(spark, tables_dir))), "facts")


def _roster_facts(roster: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_facts(roster_articles(roster, inputs.wiki_pages(spark, tables_dir)))


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster = inputs.roster(spark, tables_dir)
    return M.attach_facts(roster, _roster_facts(roster, spark, tables_dir))


def write_merged(merged: DataFrame, path: str) -> DataFrame:
    """Writes the merged table, replacing earlier output, and returns it read back."""
    merged.write.mode("overwrite").parquet(path)
    return merged.sparkSession.read.parquet(path)


def enrich_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row with born, occupation, birthplace and description merged from articles.

    The roster's facts are written once; the merged table and the run report
    (roster rows, distinct names, matched facts, match rate, conflicts, output
    rows, logged) are both computed from them.
    """
    roster = inputs.roster(spark, tables_dir)
    facts_path = scratch_path(spark, "roster-facts")
    _roster_facts(roster, spark, tables_dir).write.mode("overwrite").parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    merged = write_merged(M.reconcile(roster, facts), scratch_path(spark, "enriched-roster"))
    log.info("enrichment report: %s", M.merge_report(roster, facts).first().asDict())
    return merged


def enrich_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report: roster rows, distinct names, matched facts, rate, conflicts, output rows."""
    roster = inputs.roster(spark, tables_dir)
    return M.merge_report(roster, _roster_facts(roster, spark, tables_dir))


def roster_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current articles named on the roster, with how many roster rows list the name."""
    roster = inputs.roster(spark, tables_dir)
    articles = M.restrict_to_roster(R.article_ids(inputs.wiki_pages(spark, tables_dir)), roster)
    return articles.join(M.roster_names(roster), F.col("title") == F.col("_name"), "inner").select("title", "page_id", "listed")


def roster_with_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row with the facts of its exact name (NULL when none)."""
    return _attached(spark, tables_dir).drop("_fact_name")


def override_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """born, occupation and birthplace after the override rule."""
    a = _attached(spark, tables_dir)
    return a.select(
        "entry_id",
        *[M.merge_override(F.col(c), F.col(M.INCOMING_PREFIX + c)).alias(c) for c in ("born", "occupation", "birthplace")],
    )


def fill_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """description after the fill rule, and whether it was filled."""
    a = _attached(spark, tables_dir)
    base = F.col("description")
    return a.select(
        "entry_id",
        M.merge_fill(base, F.col("wiki_description")).alias("description"),
        is_blank(base).alias("filled"),
    )


def conflict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster row, how many override fields disagree with the article."""
    a = _attached(spark, tables_dir)
    return a.select("entry_id", M.conflict_count(a).alias("conflicts"))


def enrich_name_only_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A names-only roster gains the facts as new columns."""
    roster = inputs.roster(spark, tables_dir).select("entry_id", "name")
    return M.reconcile(roster, _roster_facts(roster, spark, tables_dir))


def blank_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and NULL cells per roster column."""
    roster = inputs.roster(spark, tables_dir)
    return M.blank_cells(roster, [c for c in roster.columns if c != "entry_id"])


def conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overridden field with the roster value and the page value."""
    return M.conflict_audit(_attached(spark, tables_dir))


def unmatched_roster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows without facts and why."""
    titles = R.article_ids(inputs.wiki_pages(spark, tables_dir))
    return M.unmatched_rows(inputs.roster(spark, tables_dir), _facts(spark, tables_dir), titles, strip_qualifier)


def name_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched names that match a fact name after folding case and white space."""
    return M.name_near_misses(inputs.roster(spark, tables_dir), _facts(spark, tables_dir))


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed on two or more roster rows."""
    return M.namesake_groups(inputs.roster(spark, tables_dir))


def fact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact: supplied by articles, fills and overrides in the merge."""
    facts = _facts(spark, tables_dir)
    attached = M.attach_facts(inputs.roster(spark, tables_dir), facts)
    return M.fact_coverage(facts, attached)


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value the merge fills or overrides, with old and new value."""
    roster = inputs.roster(spark, tables_dir)
    articles = roster_articles(roster, inputs.wiki_pages(spark, tables_dir))
    return M.field_changes(roster, merge_roster(roster, articles))


def roster_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster written as TSV with a header and read back as text, entry_id as bigint."""
    roster = inputs.roster(spark, tables_dir)
    path = scratch_path(spark, "roster-tsv")
    write_tsv(roster, path)
    back = read_tsv(spark, path)
    return back.select(F.col("entry_id").cast("long").alias("entry_id"), *[c for c in back.columns if c != "entry_id"])


def export_merged_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched roster as one TSV file with a header, read back as text."""
    roster = inputs.roster(spark, tables_dir)
    articles = roster_articles(roster, inputs.wiki_pages(spark, tables_dir))
    path = scratch_path(spark, "merged-tsv")
    write_tsv(merge_roster(roster, articles), path, single_file=True)
    back = read_tsv(spark, path)
    return back.select(F.col("entry_id").cast("long").alias("entry_id"), *[c for c in back.columns if c != "entry_id"])
