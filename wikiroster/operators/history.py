"""How facts and the roster changed over time: by revision, and by dump file; and where roster values come from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiroster.functions.text import is_filled
from wikiroster.functions.wikitext import has_infobox_marker
from wikiroster.operators import extract as X
from wikiroster.operators import reconcile as M
from wikiroster.operators import revisions as R

#: Rows of one range when neighbours in time are looked up.
RANGE = 500_000


def with_previous(rows: DataFrame, key: str, order: list[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` with ``previous``: the row before it of the same ``key`` by ``order``, NULL for the first.

    A window over the key would put a key that holds a tenth of all rows in one task.  Instead the
    rows are cut into even ranges of key and order.  Within a range the row before is at hand, and the
    first row of a range takes the last one of the range before.  ``store`` writes rows and reads them
    back, since ranges must stay as they are once cut.
    """
    row = F.struct(key, *order, *(c for c in rows.columns if c not in (key, *order)))
    rows = store(rows)
    ranged = rows.repartitionByRange(rows.count() // RANGE + 1, key, *order).select(F.spark_partition_id().alias("_range"), row.alias("_row"))
    ranged = store(ranged)
    last = ranged.groupBy("_range").agg(F.max("_row").alias("_last"))
    # One row for each range.
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    within = F.lag("_row").over(Window.partitionBy("_range").orderBy("_row"))
    both = ranged.select("*", within.alias("_before")).join(carried, "_range")
    before = F.coalesce("_before", "_carried")
    return both.select("_row.*", F.when(before[key] == F.col("_row")[key], before).alias("previous"))


def revision_facts(pages: DataFrame) -> DataFrame:
    """Facts of every article revision of a page, with its title and time; text is never shuffled.

    Rows that share page and revision count once, with the values of the greatest dump file.
    """
    flat = R.flatten_revisions(X.filter_namespace(pages)).filter(F.col("rev_id").isNotNull())
    keep = ["page_id", "rev_id", "title", "rev_timestamp", "dump_file"]
    facts = X.facts_from_candidates(X.filter_candidates(flat), keep)
    return R.latest_per_key(facts, ["page_id", "rev_id"], ["dump_file"], ["title", "rev_timestamp", *X.FACT_COLUMNS])


def _changes(pairs: DataFrame, keep: list, fields: list[str], old: Callable[[str], Column], new: Callable[[str], Column], name: str) -> DataFrame:
    """A row for each field whose old and new value differ, a NULL and a value included."""
    items = [
        F.struct(F.lit(f).alias(name), old(f).alias("old_value"), new(f).alias("new_value"), (~old(f).eqNullSafe(new(f))).alias("_changed"))
        for f in fields
    ]
    return pairs.select(*keep, F.inline(F.array(*items))).filter("_changed").drop("_changed")


def fact_history(facts: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every fact value that differs from that of the page's revision before it in time."""
    pairs = with_previous(facts, "page_id", ["rev_timestamp", "rev_id"], store).where("previous IS NOT NULL")
    keep = ["page_id", "rev_id", "title", "rev_timestamp", F.col("previous.rev_id").alias("prev_rev_id")]
    changed = _changes(pairs, keep, X.FACT_COLUMNS, lambda f: F.col(f"previous.{f}"), F.col, "fact")
    return changed.select("page_id", "rev_id", "fact", "title", "rev_timestamp", "prev_rev_id", "old_value", "new_value")


def title_states(pages: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(title, dump_file, facts, earlier): each dump file that replaced a title's current revision.

    ``facts`` are those of the new revision and ``earlier`` those of the one before, NULL without any.
    The rows of one file are first reduced to the newest of each title, so a title has no more rows than
    there are files; a running maximum then tells which of them were newer than all before.
    """
    flat = R.flatten_revisions(X.filter_namespace(pages)).select("title", "dump_file", "page_id", "rev_timestamp", "rev_id", "text")
    newest = store(R.latest_per_key(flat, ["title", "dump_file"], ["rev_timestamp", "rev_id"], ["page_id", "rev_id", "rev_timestamp", "text"]))
    by_file = Window.partitionBy("title").orderBy("dump_file")
    age = F.struct("rev_timestamp", "rev_id")
    # Text stays out of the window.
    won = newest.select("title", "dump_file", age.alias("_age"), F.max(age).over(by_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_best"))
    won = won.where("_best IS NULL OR _age >= _best").select("title", "dump_file")
    texts = newest.where(F.col("text").isNotNull() & has_infobox_marker(F.col("text")))
    facts = X.facts_from_candidates(X.filter_candidates(texts), ["title", "dump_file"])
    states = won.join(facts.select("title", "dump_file", F.struct(*X.FACT_COLUMNS).alias("facts")), ["title", "dump_file"], "left")
    return states.withColumn("earlier", F.lag("facts").over(by_file)).where(~F.col("facts").eqNullSafe(F.col("earlier")))


def change_feed(roster: DataFrame, states: DataFrame, rules: M.MergeRules = M.PEOPLE_RULES) -> DataFrame:
    """(dump_file, entry_id, field, old_value, new_value): every merged roster value that a dump file changed."""

    def merged(side: str) -> Callable[[str], Column]:
        rule = lambda f: M.merge_override if f in rules.override else M.merge_fill
        return lambda f: rule(f)(F.col(f"_roster.{f}"), F.col(f"{side}.{f}"))

    people = roster.select(F.col(rules.key).alias("title"), F.struct(*roster.columns).alias("_roster"))
    pairs = people.join(states, "title")
    keep = ["dump_file", F.col("_roster.entry_id").alias("entry_id")]
    return _changes(pairs, keep, [*rules.override, *rules.fill], merged("earlier"), merged("facts"), "field")


def edited_facts(pages: DataFrame) -> DataFrame:
    """Facts of every delivered article revision, with its title, place in time and editor (name, else address)."""
    editor = F.coalesce("revision.contributor.username", "revision.contributor.ip").alias("editor")
    rows = X.filter_namespace(pages).select(
        "title", F.struct("revision.timestamp", "revision.id", "dump_file").alias("age"), editor, F.col("revision.text._VALUE").alias("text")
    )
    return X.facts_from_candidates(X.filter_candidates(rows), ["title", "age", "editor"])


def fact_sources(facts: DataFrame, edits: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(title, and per fact a struct of age and editor): the revision since which each current fact has stood.

    That is the earliest one after the last revision with another value.  Both are grouped extremes,
    combined before rows are shuffled, so the revisions of one page are never gathered or sorted in a task.
    """
    now = facts.select(F.col("name").alias("title"), F.struct(*X.FACT_COLUMNS).alias("_now"))
    differs = [(F.col(f) != F.col(f"_now.{f}")).alias(f) for f in X.FACT_COLUMNS]
    compared = store(edits.join(now, "title").select("title", "age", "editor", *differs))
    # Stored, so that the join below can split a title with very many revisions.
    last = store(compared.groupBy("title").agg(*[F.max(F.when(F.col(f), F.col("age"))).alias(f"_last_{f}") for f in X.FACT_COLUMNS]))

    def first(f: str) -> Column:
        since = F.col(f"_last_{f}").isNull() | (F.col("age") > F.col(f"_last_{f}"))
        return F.min(F.when(since, F.struct("age", "editor"))).alias(f)

    return compared.join(last, "title").groupBy("title").agg(*[first(f) for f in X.FACT_COLUMNS])


def value_sources(roster: DataFrame, facts: DataFrame, sources: DataFrame, rules: M.MergeRules = M.PEOPLE_RULES) -> DataFrame:
    """(entry_id, field, value, rev_id, rev_timestamp, editor): the origin of each value the merge took from an article."""
    fields = [*rules.override, *rules.fill]
    origins = sources.select(F.col("title").alias("_fact_name"), F.struct(*fields).alias("_source"))
    taken = M.attach_facts(roster, facts, rules).join(origins, "_fact_name")

    def item(f: str) -> Column:
        rule = M.merge_override if f in rules.override else M.merge_fill
        value, age = rule(F.col(f), F.col(M.INCOMING_PREFIX + f)), F.col(f"_source.{f}.age")
        return F.struct(
            F.lit(f).alias("field"), value.alias("value"), age["id"].alias("rev_id"), age["timestamp"].alias("rev_timestamp"),
            F.col(f"_source.{f}.editor").alias("editor"), (is_filled(value) & ~value.eqNullSafe(F.col(f))).alias("_taken"),
        )

    return taken.select("entry_id", F.inline(F.array(*[item(f) for f in fields]))).where("_taken").drop("_taken")
