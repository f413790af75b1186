"""Reconciling a roster with extracted facts: join, override, fill, conflicts, report.

Blank means NULL, '' or only spaces; a tab is not blank.  Override fields take a
differing non-blank fact value; fill fields only fill blanks.  Matching is an
exact equi-join on the name: case, spaces and Unicode count and NULL never
matches.  Facts hold at most one row per name, so every roster row survives
once; a hot name on the roster side is split by adaptive skew-join handling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiroster.functions.text import fold_name, is_blank, is_filled

INCOMING_PREFIX = "wiki_"


@dataclass(frozen=True)
class MergeRules:
    """Which roster columns a merge overrides and which it only fills."""

    key: str = "name"
    override: tuple[str, ...] = ("born", "occupation", "birthplace")
    fill: tuple[str, ...] = ("description",)
    # Order in which facts missing from the roster are adopted as new columns.
    adopt_order: tuple[str, ...] = field(default=("description", "born", "occupation", "birthplace"))


PEOPLE_RULES = MergeRules()


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` regardless of case, or None."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def roster_names(roster: DataFrame, key: str = "name") -> DataFrame:
    """Distinct non-NULL names with how many roster rows list each."""
    return roster.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_name")).agg(
        F.count(F.lit(1)).alias("listed")
    )


def restrict_to_roster(pages: DataFrame, roster: DataFrame, title: str = "title", key: str = "name") -> DataFrame:
    """Pages whose title names someone on the roster, before costly extraction.

    A semi-join on the distinct names; adaptive execution broadcasts the names
    only when their measured size is small, else it sort-merges.
    """
    names = roster.select(F.col(key).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    return pages.join(names, F.col(title) == F.col("_name"), "left_semi")


def attach_facts(roster: DataFrame, facts: DataFrame, rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """Every roster row with the facts of its exact name as ``wiki_*`` columns (NULL if none)."""
    fact_cols = [c for c in facts.columns if c != "name"]
    incoming = facts.select(
        F.col("name").alias("_fact_name"), *[F.col(c).alias(INCOMING_PREFIX + c) for c in fact_cols]
    )
    joined = roster.join(incoming, roster[rules.key] == incoming["_fact_name"], "left")
    return joined.select(*roster.columns, *[INCOMING_PREFIX + c for c in fact_cols], "_fact_name")


def merge_override(base: Column, incoming: Column) -> Column:
    """A blank base takes incoming; a non-blank base takes a differing non-blank incoming."""
    return F.when(is_blank(base), incoming).when(is_filled(incoming) & (base != incoming), incoming).otherwise(base)


def merge_fill(base: Column, incoming: Column) -> Column:
    """A blank base takes incoming; anything else stays."""
    return F.when(is_blank(base), incoming).otherwise(base)


def is_conflict(base: Column, incoming: Column) -> Column:
    """Both non-blank and different in any character; never NULL."""
    return is_filled(base) & is_filled(incoming) & (base != incoming)


def conflict_count(attached: DataFrame, rules: MergeRules = PEOPLE_RULES) -> Column:
    total: Column = F.lit(0)
    for f in rules.override:
        base = resolve_column(attached, f)
        if base is None:
            continue
        total = total + is_conflict(F.col(base), F.col(INCOMING_PREFIX + f)).cast("int")
    return total.cast("int")


def reconcile_attached(attached: DataFrame, roster_columns: list[str], rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """Merged columns from an attached table: roster columns, then adopted new columns."""
    out: list[Column] = []
    lowered = {c.lower(): c for c in roster_columns}
    for c in roster_columns:
        low = c.lower()
        if low in rules.override:
            out.append(merge_override(F.col(c), F.col(INCOMING_PREFIX + low)).alias(c))
        elif low in rules.fill:
            out.append(merge_fill(F.col(c), F.col(INCOMING_PREFIX + low)).alias(c))
        else:
            out.append(F.col(c))
    for f in rules.adopt_order:
        if f not in lowered:
            out.append(F.col(INCOMING_PREFIX + f).alias(f))
    return attached.select(*out)


def reconcile(roster: DataFrame, facts: DataFrame, rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """The merged roster: one row per roster row."""
    attached = attach_facts(roster, facts, rules)
    return reconcile_attached(attached, roster.columns, rules)


def merge_report(roster: DataFrame, facts: DataFrame, rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """One-row run report, computed in a single aggregation over the attached table."""
    attached = attach_facts(roster, facts, rules)
    key = F.col(rules.key)
    matched_name = F.when(F.col("_fact_name").isNotNull(), key)
    rows = F.count(F.lit(1))
    matched = F.count_distinct(matched_name)
    rate = F.round(F.try_divide(matched.cast("decimal(38,6)") * F.lit(100), rows.cast("decimal(38,6)")), 2)
    return attached.agg(
        rows.alias("roster_rows"),
        (F.count_distinct(key) + F.coalesce(F.max(key.isNull().cast("int")), F.lit(0))).cast("long").alias("distinct_names"),
        matched.alias("matched_facts"),
        rate.cast("double").alias("match_rate"),
        F.sum(conflict_count(attached, rules)).cast("long").alias("total_conflicts"),
        rows.alias("output_rows"),
    )


def conflict_audit(attached: DataFrame, id_col: str = "entry_id", rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """One row per overridden field with both values."""
    items = []
    for f in rules.override:
        base = F.col(f)
        inc = F.col(INCOMING_PREFIX + f)
        items.append(
            F.struct(
                F.lit(f).alias("field"),
                base.alias("roster_value"),
                inc.alias("page_value"),
                is_conflict(base, inc).alias("_hit"),
            )
        )
    return (
        attached.select(id_col, rules.key, F.inline(F.array(*items)))
        .filter("_hit")
        .drop("_hit")
    )


def field_changes(roster: DataFrame, merged: DataFrame, id_col: str = "entry_id", rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """Every value the merge changes (NULL-aware), with kind 'fill' or 'override'."""
    fields = list(rules.override) + list(rules.fill)
    old = roster.select(id_col, *[F.col(f).alias("_old_" + f) for f in fields])
    new = merged.select(id_col, *[F.col(f).alias("_new_" + f) for f in fields])
    both = old.join(new, id_col, "inner")
    items = [
        F.struct(
            F.lit(f).alias("field"),
            F.col("_old_" + f).alias("old_value"),
            F.col("_new_" + f).alias("new_value"),
            F.when(is_blank(F.col("_old_" + f)), "fill").otherwise("override").alias("kind"),
            (~F.col("_old_" + f).eqNullSafe(F.col("_new_" + f))).alias("_changed"),
        )
        for f in fields
    ]
    return both.select(id_col, F.inline(F.array(*items))).filter("_changed").drop("_changed")


def blank_cells(roster: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: blank cells, NULL cells and the row count, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(is_blank(F.col(c))).alias(f"_b_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
    one = roster.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_b_{c}").alias("blank"),
            F.col(f"_n_{c}").alias("nulls"),
            F.col("_rows").alias("row_count"),
        )
        for c in columns
    ]
    return one.select(F.inline(F.array(*items)))


def namesake_groups(roster: DataFrame, key: str = "name", id_col: str = "entry_id") -> DataFrame:
    """Names held by two or more roster rows, with their sorted entry ids."""
    return (
        roster.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list(id_col)).alias("entry_ids"))
        .filter(F.col("entries") >= 2)
    )


def unmatched_rows(
    roster: DataFrame,
    facts: DataFrame,
    articles: DataFrame,
    join_key,
    key: str = "name",
    id_col: str = "entry_id",
) -> DataFrame:
    """Roster rows without facts, with the first reason that explains it."""
    fact_names = facts.select(F.col("name").alias("_fn")).distinct()
    unmatched = roster.join(fact_names, F.col(key) == F.col("_fn"), "left_anti").select(id_col, key)
    titles = articles.select(F.col("title").alias("_title")).distinct()
    qualified = (
        articles.select(F.col("title"), join_key(F.col("title")).alias("_jk"))
        .filter(F.col("_jk") != F.col("title"))
        .select(F.col("_jk"))
        .distinct()
    )
    out = unmatched.join(titles, F.col(key) == F.col("_title"), "left").join(
        qualified, F.col(key) == F.col("_jk"), "left"
    )
    reason = (
        F.when(F.col(key).isNull(), "null_name")
        .when(F.col("_title").isNotNull(), "no_facts")
        .when(F.col("_jk").isNotNull(), "qualified_only")
        .otherwise("no_article")
    )
    return out.select(id_col, key, reason.alias("reason"))


def name_near_misses(roster: DataFrame, facts: DataFrame, key: str = "name", id_col: str = "entry_id") -> DataFrame:
    """Unmatched roster names equal to fact names after folding case and white space."""
    fact_names = facts.select(F.col("name").alias("_fn")).distinct()
    unmatched = roster.filter(F.col(key).isNotNull()).join(fact_names, F.col(key) == F.col("_fn"), "left_anti")
    folded = (
        facts.select(fold_name(F.col("name")).alias("_fold"), F.col("name"))
        .groupBy("_fold")
        .agg(F.min("name").alias("title"), F.count(F.lit(1)).alias("candidates"))
    )
    return unmatched.select(id_col, key, fold_name(F.col(key)).alias("_fold")).join(folded, "_fold", "inner").select(
        id_col, key, "title", "candidates"
    )


def fact_coverage(facts: DataFrame, attached: DataFrame, rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """Per fact: rows supplying it, roster fills and roster overrides."""
    order = list(rules.adopt_order)
    sup = facts.agg(*[F.count_if(F.col(f) != "").alias(f) for f in order])
    sup_long = sup.select(F.inline(F.array(*[F.struct(F.lit(f).alias("fact"), F.col(f).alias("supplied")) for f in order])))
    aggs = []
    for f in order:
        base, inc = F.col(f), F.col(INCOMING_PREFIX + f)
        aggs.append(F.count_if(is_blank(base) & is_filled(inc)).alias(f"_fill_{f}"))
        if f in rules.override:
            aggs.append(F.count_if(is_conflict(base, inc)).alias(f"_over_{f}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_over_{f}"))
    merged = attached.agg(*aggs)
    merged_long = merged.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("fact"), F.col(f"_fill_{f}").alias("fills"), F.col(f"_over_{f}").alias("overrides"))
                    for f in order
                ]
            )
        )
    )
    return sup_long.join(merged_long, "fact", "inner").select("fact", "supplied", "fills", "overrides")


def row_counts(**tables: DataFrame) -> DataFrame:
    """(table, rows) for each named table, one aggregation per table unioned together."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def distinct_keys(roster: DataFrame, key: str = "name") -> DataFrame:
    """Distinct names and how many there are; NULL counts as one name."""
    keys = roster.select(key).distinct()
    return keys.agg(F.count(F.lit(1)).alias("distinct_names"))


def total_conflicts(attached: DataFrame, rules: MergeRules = PEOPLE_RULES) -> DataFrame:
    """Sum of per-row conflicts; NULL for an empty table."""
    return attached.agg(F.sum(conflict_count(attached, rules)).cast("long").alias("total_conflicts"))


def match_rate(roster: DataFrame, facts: DataFrame, key: str = "name") -> DataFrame:
    """100 x fact rows named on the roster / roster rows, to two decimals; NULL for an empty roster.

    Both counts come from one aggregation over the union of marked rows.
    """
    names = roster.select(F.col(key).alias("_n")).filter(F.col("_n").isNotNull()).distinct()
    matched = facts.join(names, facts["name"] == names["_n"], "left_semi").select(
        F.lit(1).alias("m"), F.lit(0).alias("r")
    )
    rows = roster.select(F.lit(0).alias("m"), F.lit(1).alias("r"))
    both = matched.unionByName(rows).agg(F.sum("m").alias("m"), F.sum("r").alias("r"))
    rate = F.round(F.try_divide(F.col("m").cast("decimal(38,6)") * F.lit(100), F.col("r").cast("decimal(38,6)")), 2)
    return both.select(rate.cast("double").alias("match_rate"))
