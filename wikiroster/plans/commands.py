"""The three file-level commands: merge, index and search.

merge   roster TSV + wiki XML dump(s) -> merged TSV (and a run report)
index   merged TSV -> stored index tables (docs, postings, terms, field_stats)
search  stored index + query strings in the classic syntax -> top hits, totals and errors

Each is a function over paths, so it runs the same in a notebook, a
scheduled job or a command line wrapper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.functions.query_syntax import QuerySyntaxError
from wikiroster.operators import index as I
from wikiroster.operators import reconcile as M
from wikiroster.plans.dumps import dump_facts
from wikiroster.plans.people_search import enriched_people_index
from wikiroster.plans.requests import parse_texts, score_requests, top_per_text
from wikiroster.session import scratch_path
from wikiroster.sources.dump import classify_distinct, corrupt_records, parsed_pages, read_page_records
from wikiroster.sources.tsv import read_tsv, write_tsv


def merge(
    spark: SparkSession,
    roster_path: str,
    dump_path: str,
    output_path: str,
    single_file: bool = False,
    rules: M.MergeRules | None = None,
    quarantine_path: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Enrich a roster TSV from XML dumps and write the merged TSV; returns the one-row report.

    Roster columns are matched to the merge rules without regard to case; a roster without some of them
    gains them as new columns.  The report also counts valid and malformed pages; the malformed ones are
    written to ``quarantine_path`` with their file names, if one is given.  A roster whose values hold no
    line breaks can be read by many tasks with ``multiline=False``.
    """
    roster = read_tsv(spark, roster_path, multiline)
    rules = rules or M.MergeRules(key=M.resolve_column(roster, "name") or "name")
    classified = classify_distinct(read_page_records(spark, dump_path))
    parsed_path, facts_path = scratch_path(spark, "merge-pages"), scratch_path(spark, "merge-facts")
    # Parsed once: the facts, the counts and the quarantine are all taken from these rows.
    classified.withColumn("record", F.when(F.col("status") == "corrupt", F.col("record"))).write.parquet(parsed_path)
    classified = spark.read.parquet(parsed_path)
    if quarantine_path:
        corrupt_records(classified).write.mode("overwrite").parquet(quarantine_path)
    dump_facts(M.restrict_to_roster(parsed_pages(classified), roster, key=rules.key)).write.parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    write_tsv(M.reconcile(roster, facts, rules), output_path, single_file=single_file)
    pages = classified.agg(F.count_if(F.col("status") == "page").alias("pages"), F.count_if(F.col("status") == "corrupt").alias("malformed_pages"))
    return M.merge_report(roster, facts, rules).crossJoin(pages)  # one row each


def index(spark: SparkSession, merged_path: str, index_dir: str, id_col: str | None = None, multiline: bool = True) -> DataFrame:
    """Index every column of a merged TSV; documents are numbered when no id column is given."""
    records = read_tsv(spark, merged_path, multiline)
    if id_col is None:
        id_col = "doc_id"
        # Numbers follow the file's row order within each split.  They are written once, so
        # that every table of the index holds the same ones.
        numbered = scratch_path(spark, "numbered-records")
        records.withColumn(id_col, F.monotonically_increasing_id()).write.parquet(numbered)
        records = spark.read.parquet(numbered)
    I.save_index(I.build_index(records, id_col), index_dir)
    return I.load_index(spark, index_dir).docs.agg(F.count(F.lit(1)).alias("documents"))


def answer(
    spark: SparkSession, idx: I.SearchIndex, queries: list[str], k: int = 10, cols: tuple[str, ...] = ("name", "description")
) -> DataFrame:
    """(query_text, rank, total, doc_id, the stored ``cols``, score, error): the k best documents of each query.

    Queries use the classic syntax and are answered together.  ``total`` counts all matching documents.
    A query that matches nothing has one row with rank 0, and so has one that does not parse: its total is
    NULL and ``error`` says why.  Stored values are 'N/A' when missing.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query_text string")
    root = scratch_path(spark, "search")
    parsed, scores = score_requests(spark, idx, asked, root)
    # Written once, as both the totals and the best documents are taken from them.
    scores.select("query_text", "doc_id", "score").write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    totals = scores.groupBy("query_text").agg(F.count(F.lit(1)).alias("_total"))
    # Stored columns are looked up by their index field name (lower case, '_' for spaces).
    by_field = {I.field_name(c): c for c in idx.docs.columns}
    shown = [F.coalesce(F.nullif(F.col(by_field[c]), F.lit("")), F.lit("N/A")).alias(c) for c in cols if c in by_field]
    best = idx.docs.select("doc_id", *shown).join(F.broadcast(top_per_text(scores, k)), "doc_id")
    errors = parsed.select(F.col("qkey").alias("query_text"), F.col("parsed.error").alias("error"))
    found = asked.join(errors, "query_text", "left").join(totals, "query_text", "left").join(best, "query_text", "left")
    return found.select(
        "query_text",
        F.coalesce("rank", F.lit(0)).alias("rank"),
        F.when(F.col("error").isNull(), F.coalesce("_total", F.lit(0))).alias("total"),
        "doc_id", *(c for c in cols if c in by_field), F.round("score", 4).alias("score"), "error",
    )


def search(spark: SparkSession, index_dir: str, query: str, k: int = 10, cols: tuple[str, ...] = ("name", "description")) -> DataFrame:
    """Top k documents for one query, as in ``answer``; a query that does not parse raises a QuerySyntaxError."""
    error = parse_texts(spark.createDataFrame([(query,)], "query_text string")).first()["parsed"]["error"]
    if error:
        raise QuerySyntaxError(error)
    found = answer(spark, I.load_index(spark, index_dir), [query], k, cols)
    return found.where("rank > 0").drop("query_text", "error").orderBy("rank")


def search_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to four queries over enriched people: two that match, one that does not, and one with a missing quote."""
    return answer(spark, enriched_people_index(spark, tables_dir), ["jazz singer", '"jazz singer"', "zzyzx", '"unclosed singer'])
