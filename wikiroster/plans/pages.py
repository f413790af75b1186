"""Jobs over the dump history: current pages, article text and per-page extraction steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.functions import wikitext as W
from wikiroster.operators import extract as X
from wikiroster.operators import revisions as R
from wikiroster.plans import inputs


def current_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current revision of every namespace-0 title."""
    return R.article_pages(inputs.wiki_pages(spark, tables_dir))


def article_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current revision (title, page_id, rev_id, rev_timestamp, text) of every article title."""
    return current_articles(spark, tables_dir)


def revision_counts_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: deliveries, distinct revisions, time span and dump files."""
    return R.revision_counts(inputs.wiki_pages(spark, tables_dir))


def namespace_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pages and redirects per namespace with its name."""
    current = R.page_kinds(inputs.wiki_pages(spark, tables_dir))
    return R.namespace_page_counts(current, inputs.wiki_namespaces(spark, tables_dir))


def title_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct title with its join key (one trailing qualifier removed)."""
    titles = inputs.wiki_pages(spark, tables_dir).select("title").distinct()
    key = W.strip_qualifier(F.col("title"))
    return titles.select("title", key.alias("join_key"), (key != F.col("title")).alias("qualified"))


def _with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_articles(spark, tables_dir).filter(F.col("text").isNotNull()).select("title", "text")


def lead_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wikitext before the first heading of each current article."""
    return _with_text(spark, tables_dir).select("title", W.lead_section(F.col("text")).alias("lead"))


def infobox_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First infobox block of each article's lead, or ''."""
    return X.with_infobox(_with_text(spark, tables_dir)).select("title", "infobox")


def _boxed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.with_infobox(_with_text(spark, tables_dir)).filter(F.col("infobox") != "").select("title", "infobox")


def infobox_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw birth date, occupation and birthplace values, one row per article and fact."""
    return X.infobox_field_values(_boxed(spark, tables_dir))


def clean_infobox_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text occupation and birthplace of every infobox."""
    ib = F.col("infobox")
    return _boxed(spark, tables_dir).select(
        "title",
        W.clean_field(W.infobox_field(ib, W.OCCUPATION_KEY)).alias("occupation"),
        W.clean_field(W.infobox_field(ib, W.BIRTHPLACE_KEY)).alias("birthplace"),
    )


def normalize_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO birth date of every infobox, or ''."""
    return _boxed(spark, tables_dir).select(
        "title", W.normalize_date(W.infobox_field(F.col("infobox"), W.BORN_KEY)).alias("born")
    )


def page_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sentence plain-text description of every article."""
    return _with_text(spark, tables_dir).select("title", W.describe_page(F.col("text")).alias("description"))


def strip_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead with innermost templates deleted once, and the '{{' left."""
    lead = W.lead_section(F.col("text"))
    return _with_text(spark, tables_dir).select("title", W.strip_templates(lead).alias("lead")).select(
        "title", "lead", W.count_template_openings(F.col("lead")).alias("remaining")
    )


def strip_templates_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead with templates deleted pass after pass until nothing changes, and the pass count.

    Each changing pass removes at least one '{{', so the passes are bounded by
    the openings in the lead; the loop runs per row inside the JVM.
    """
    df = _with_text(spark, tables_dir).select("title", W.lead_section(F.col("text")).alias("lead"))
    start = F.struct(F.col("lead").alias("t"), F.lit(0).alias("n"))

    def step(acc, _i):
        nxt = F.regexp_replace(acc["t"], W.TEMPLATE, "")
        return F.when(nxt == acc["t"], acc).otherwise(F.struct(nxt.alias("t"), (acc["n"] + 1).alias("n")))

    bound = F.sequence(F.lit(0), W.count_template_openings(F.col("lead")))
    done = F.aggregate(bound, start, step)
    return df.select("title", done["t"].alias("lead"), done["n"].cast("int").alias("passes"))


def clean_lead_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain lead text before sentence cutting."""
    return _with_text(spark, tables_dir).select("title", W.clean_lead(F.col("text")).alias("text"))


def first_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sentence of each raw, uncleaned lead."""
    return _with_text(spark, tables_dir).select(
        "title", W.first_sentence(W.lead_section(F.col("text"))).alias("sentence")
    )


def page_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current article the first extraction rule that drops it, or NULL."""
    return X.drop_reasons(current_articles(spark, tables_dir))


def extract_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts (name, description, born, occupation, birthplace) of every qualifying article."""
    return X.extract_facts(current_articles(spark, tables_dir))


def revision_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of every article revision in the history, one row per revision id."""
    pages = inputs.wiki_pages(spark, tables_dir)
    flat = R.flatten_revisions(X.filter_namespace(pages)).filter(F.col("rev_id").isNotNull())
    revs = R.latest_per_key(flat, "rev_id", ["dump_file"], ["page_id", "title", "rev_timestamp", "text"])
    cands = X.filter_candidates(revs)
    return X.facts_from_candidates(cands, ["rev_id", "page_id", "title", "rev_timestamp"])


def upsert_pages(spark: SparkSession, table_root: str, dump_rows: DataFrame) -> DataFrame:
    """Upserts dump rows into the current-pages table at ``table_root`` as a new version.

    Merging keeps the latest revision per page, so repeated rows and late, older
    revisions change nothing, and applying the same rows again is a no-op.
    """
    from wikiroster.streaming.jobs import CURRENT_PAGES_SCHEMA
    from wikiroster.streaming.versioned import VersionedTable

    table = VersionedTable(table_root)
    latest = table.latest(spark)
    version = 0 if latest is None else latest + 1
    current = table.read(spark, CURRENT_PAGES_SCHEMA)
    table.write(R.merge_current_pages(current, R.flatten_revisions(dump_rows)), version)
    return spark.read.parquet(table.path(version))


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-pages table: the latest revision of every page, upserted from the dump rows."""
    from wikiroster.session import scratch_path

    return upsert_pages(spark, scratch_path(spark, "current-pages"), inputs.wiki_pages(spark, tables_dir))
