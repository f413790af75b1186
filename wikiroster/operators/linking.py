"""Who is who: which article is about a person or a birthplace, who is listed twice, and who is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroster.functions.text import fold_name, is_blank, is_filled
from wikiroster.functions.wikitext import clean_field, has_infobox_marker, infobox_field, strip_qualifier
from wikiroster.operators.extract import FACT_COLUMNS, computed_once, facts_from_candidates, with_infobox

#: Facts that tell namesakes apart.
TELLING = ("born", "occupation", "birthplace")


def restrict_to_names(pages: DataFrame, roster: DataFrame) -> DataFrame:
    """Pages whose title, without a qualifier, names someone on the roster up to case and white space."""
    names = roster.where("name IS NOT NULL").select(fold_name("name").alias("_name")).distinct()
    return pages.join(names, fold_name(strip_qualifier(F.col("title"))) == F.col("_name"), "left_semi")


def person_facts(articles: DataFrame) -> DataFrame:
    """(title, description, born, occupation, birthplace) of current articles, qualified titles included."""
    marked = articles.filter(F.col("text").isNotNull() & has_infobox_marker(F.col("text")))
    return facts_from_candidates(marked, ["title"])


def _combinations(rows: DataFrame, keep: list[Column]) -> DataFrame:
    """Each row once for every set of its filled TELLING values: the set's size and the folded values in it."""
    sets = [[name for k, name in enumerate(TELLING) if number >> k & 1] for number in range(1 << len(TELLING))]

    def one(chosen: list[str]) -> Column:
        filled = F.lit(True)
        for name in chosen:
            filled = filled & is_filled(name)
        values = F.struct(*(fold_name(name).alias(name) if name in chosen else F.lit(None).cast("string").alias(name) for name in TELLING))
        return F.struct(filled.alias("_filled"), F.lit("+".join(chosen)).alias("_set"), F.lit(len(chosen)).alias("_size"), F.to_json(values).alias("_values"))

    return rows.select(*keep, F.inline(F.array(*map(one, sets)))).where("_filled").drop("_filled")


def link_articles(roster: DataFrame, facts: DataFrame) -> DataFrame:
    """(entry_id, name, title, agreements, candidates): the article that fits each roster row best.

    Candidates are the articles of ``person_facts`` with the row's name, up to case, white space and a
    qualifier.  The one that agrees on most of born, occupation and birthplace wins; ties go to an
    unqualified title, then to the smaller one.

    Rows and articles meet by equal sets of values, not in pairs: for each set the best article is
    found beforehand, so a name with thousands of namesakes costs each of them eight lookups.
    """
    title, key = F.col("title"), strip_qualifier(F.col("title"))
    known = _combinations(facts, [fold_name(key).alias("_name"), F.struct((title != key).alias("qualified"), title).alias("_article")])
    best = known.groupBy("_name", "_set", "_values").agg(F.min("_article").alias("_article"), F.count(F.lit(1)).alias("_n"))
    asked = _combinations(roster, ["entry_id", "name", fold_name("name").alias("_name")])
    found = asked.join(best, ["_name", "_set", "_values"], "left")
    choice = F.min(F.when(F.col("_article").isNotNull(), F.struct((-F.col("_size")).alias("size"), "_article")))
    linked = found.groupBy("entry_id", "name").agg(
        choice.alias("_best"), F.coalesce(F.max(F.when(F.col("_size") == 0, F.col("_n"))), F.lit(0)).alias("candidates")
    )
    return linked.select("entry_id", "name", "_best._article.title", (-F.col("_best.size")).alias("agreements"), "candidates")


def merge_duplicates(people: DataFrame) -> DataFrame:
    """One row per person: person_id, entry_ids and the first non-blank value of each other column.

    Entries list the same person if their names are equal up to case and white space and they are
    born in the same year; an entry without a name or a year stands alone.  Values are those of the
    smallest entry_id that has one, and NULL if none has.
    """
    columns = [c for c in people.columns if c != "entry_id"]
    year = F.regexp_extract("born", "(?<![0-9])[0-9]{4}(?![0-9])", 0)
    known = F.coalesce((fold_name("name") != "") & (year != ""), F.lit(False))
    keyed = people.select(
        "*", F.when(known, fold_name("name")).alias("_name"), F.when(known, year).alias("_year"), F.when(~known, F.col("entry_id")).alias("_alone")
    )
    first = lambda c: F.min(F.when(~is_blank(c), F.struct("entry_id", F.col(c).alias("value"))))["value"].alias(c)
    merged = keyed.groupBy("_name", "_year", "_alone").agg(
        F.min("entry_id").alias("person_id"), F.sort_array(F.collect_list("entry_id")).alias("entry_ids"), *map(first, columns)
    )
    return merged.select("person_id", "entry_ids", *columns)


def missing_people(roster: DataFrame, facts: DataFrame) -> DataFrame:
    """People of ``person_facts`` whom the roster lacks, as (title, name, description, born, occupation, birthplace).

    An article with a birth date or an occupation is about a person.  Names are compared up to case and white space.
    """
    people = facts.where("born <> '' OR occupation <> ''").withColumn("name", strip_qualifier(F.col("title")))
    listed = roster.where("name IS NOT NULL").select(fold_name("name").alias("_name")).distinct()
    return people.join(listed, fold_name("name") == F.col("_name"), "left_anti").select("title", "name", *FACT_COLUMNS)


def place_countries(articles: DataFrame) -> DataFrame:
    """(title, country) of the current articles whose infobox names a country."""
    boxed = with_infobox(articles.where("text IS NOT NULL").select("title", "text")).where("infobox <> ''")
    return computed_once(boxed, ["title"], [clean_field(infobox_field(F.col("infobox"), "country")).alias("country")]).where("country <> ''")


def birth_countries(people: DataFrame, places: DataFrame) -> DataFrame:
    """(entry_id, birthplace, place_title, country): the place that each birthplace names before its first comma.

    Places match up to case and white space; one written exactly so comes first, then the smallest title.
    """
    named = F.regexp_replace(F.substring_index("birthplace", ",", 1), r"(?U)^\s+|\s+$", "")
    place = F.struct("title", "country")
    exact = places.select(F.col("title").alias("_title"), place.alias("_exact"))
    alike = places.groupBy(fold_name("title").alias("_fold")).agg(F.min(place).alias("_alike"))
    found = people.select("entry_id", "birthplace", named.alias("_named")).join(exact, F.col("_named") == F.col("_title"), "left")
    found = found.join(alike, fold_name("_named") == F.col("_fold"), "left").withColumn("_place", F.coalesce("_exact", "_alike"))
    return found.select("entry_id", "birthplace", F.col("_place.title").alias("place_title"), "_place.country")
