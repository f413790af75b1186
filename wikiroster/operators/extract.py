"""Page filters and fact extraction over current articles.

A page yields facts when it passes, in order: it has text; the text carries a
case-sensitive infobox marker; its title has no trailing qualifier; its lead
holds an infobox block; at least one fact is non-empty.  The cheap tests run
before the regular expressions, and all of it is projections and filters
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroster.functions import wikitext as W

FACT_COLUMNS = ["description", "born", "occupation", "birthplace"]


def filter_namespace(pages: DataFrame, ns: int = 0) -> DataFrame:
    """Keeps rows of one namespace; a NULL namespace is dropped."""
    return pages.filter(F.col("ns") == ns)


def filter_candidates(articles: DataFrame, title: str = "title", text: str = "text") -> DataFrame:
    """Cheap filters before extraction: text present, marker present, unqualified title."""
    t = F.col(text)
    return articles.filter(
        t.isNotNull() & W.has_infobox_marker(t) & (F.col(title) == W.strip_qualifier(F.col(title)))
    )


def computed_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` ones, evaluated once per row.

    The computed columns come out of a one-row generator.  Catalyst does not
    push filters on generator output below the generator, so a later filter on
    them neither re-evaluates the expressions nor moves below an earlier join
    (such as the roster restriction that must run before extraction).
    """
    return df.select(*keep, F.inline_outer(F.array(F.struct(*computed))))


def with_infobox(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``infobox``: the first infobox block of the lead, or ''."""
    return computed_once(df, df.columns, [W.extract_infobox(W.lead_section(F.col(text))).alias("infobox")])


def fact_columns(text: str = "text", infobox: str = "infobox") -> list[Column]:
    """description, born, occupation and birthplace; a missing fact is ''."""
    ib = F.col(infobox)
    return [
        W.describe_page(F.col(text)).alias("description"),
        W.normalize_date(W.infobox_field(ib, W.BORN_KEY)).alias("born"),
        W.clean_field(W.infobox_field(ib, W.OCCUPATION_KEY)).alias("occupation"),
        W.clean_field(W.infobox_field(ib, W.BIRTHPLACE_KEY)).alias("birthplace"),
    ]


def any_fact() -> Column:
    cond = None
    for c in FACT_COLUMNS:
        x = F.col(c) != ""
        cond = x if cond is None else (cond | x)
    return cond


def facts_from_candidates(candidates: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Facts of pages that already passed ``filter_candidates``.

    Keeps the ``keep`` columns, drops pages with no infobox block or no fact.
    """
    boxed = filter_has_infobox(with_infobox(candidates.select(*keep, text), text))
    return filter_any_fact(computed_once(boxed, keep, fact_columns(text)))


def extract_facts(articles: DataFrame) -> DataFrame:
    """One fact row per current article passing every rule; name is the exact title."""
    cands = filter_candidates(articles)
    facts = facts_from_candidates(cands, ["title"])
    return facts.select(F.col("title").alias("name"), *FACT_COLUMNS)


def drop_reasons(articles: DataFrame) -> DataFrame:
    """Per current article, the first rule that drops it, or NULL when it yields facts."""
    t = F.col("text")
    df = articles.select("title", "text")
    df = df.withColumn("_lead", W.lead_section(t)).withColumn("infobox", W.extract_infobox(F.col("_lead")))
    facts = fact_columns("text", "infobox")
    no_fact = None
    for f in facts:
        x = f == ""
        no_fact = x if no_fact is None else (no_fact & x)
    reason = (
        F.when(t.isNull(), "no_text")
        .when(~W.has_infobox_marker(t), "no_marker")
        .when(F.col("title") != W.strip_qualifier(F.col("title")), "qualified")
        .when(F.col("infobox") == "", "no_infobox")
        .when(no_fact, "no_fact")
    )
    return df.select("title", reason.alias("reason"))


def infobox_field_values(boxed: DataFrame) -> DataFrame:
    """Long form: per page with an infobox and per fact, the raw parameter value."""
    ib = F.col("infobox")
    raws = F.array(
        F.struct(F.lit("born").alias("fact"), W.infobox_field(ib, W.BORN_KEY).alias("raw")),
        F.struct(F.lit("occupation").alias("fact"), W.infobox_field(ib, W.OCCUPATION_KEY).alias("raw")),
        F.struct(F.lit("birthplace").alias("fact"), W.infobox_field(ib, W.BIRTHPLACE_KEY).alias("raw")),
    )
    return boxed.select("title", F.inline(raws))


def filter_has_infobox(df: DataFrame, infobox: str = "infobox") -> DataFrame:
    """Keeps pages whose lead holds an infobox block."""
    return df.filter(F.col(infobox) != "")


def filter_any_fact(df: DataFrame, cols: list[str] = FACT_COLUMNS) -> DataFrame:
    """Keeps rows with at least one non-empty fact."""
    cond = None
    for c in cols:
        x = F.col(c) != ""
        cond = x if cond is None else (cond | x)
    return df.filter(cond)
