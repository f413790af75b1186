"""Jobs without an SQL oracle, checked against brute force or exact counts on sf0.01."""

import glob
import re

from pyspark.sql import functions as F

from wikiroster.plans import enrichment, pages, people_search
from wikiroster.sources.tsv import read_tsv

TEMPLATE = re.compile(r"\{\{[^{}]*\}\}")


def test_strip_templates_fixpoint_brute_force(spark, sf001):
    leads = {r["title"]: r["lead"] for r in pages.lead_sections(spark, sf001).collect()}
    got = {r["title"]: (r["lead"], r["passes"]) for r in pages.strip_templates_fixpoint(spark, sf001).collect()}
    for title, lead in leads.items():
        passes = 0
        while True:
            nxt = TEMPLATE.sub("", lead)
            if nxt == lead:
                break
            lead, passes = nxt, passes + 1
        assert got[title] == (lead, passes), title


def test_approx_counts_within_five_percent(spark, sf001):
    exact = {r["field"]: r["n"] for r in people_search.term_stats(spark, sf001).groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {r["field"]: r["approx_terms"] for r in people_search.approx_distinct_terms(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f, n in exact.items():
        assert abs(approx[f] - n) <= 0.05 * n
    names = spark.read.parquet(f"{sf001}/roster.parquet").filter("name IS NOT NULL").select("name").distinct().count()
    est = people_search.approx_distinct_roster_names(spark, sf001).first()["approx_names"]
    assert abs(est - names) <= 0.05 * names


def test_export_writes_one_file_that_reads_back(spark, sf001, tmp_path):
    merged = enrichment.merge_roster(
        enrichment.inputs.roster(spark, sf001), enrichment.R.article_pages(enrichment.inputs.wiki_pages(spark, sf001))
    )
    path = str(tmp_path / "merged")
    enrichment.write_tsv(merged, path, single_file=True)
    enrichment.write_tsv(merged, path, single_file=True)
    assert len(glob.glob(f"{path}/part-*")) == 1
    back = read_tsv(spark, path).withColumn("entry_id", F.col("entry_id").cast("long"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, merged.collect()))


def _rerun_tables(spark, sf001, out, tmp_path, source):
    root = str(tmp_path / "again")
    out.write.parquet(f"{root}/roster.parquet")
    spark.read.parquet(f"{sf001}/{source}.parquet").write.parquet(f"{root}/{source}.parquet")
    return root


def test_one_file_leaves_earlier_work_to_many_tasks(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4).withColumn("task", F.spark_partition_id())
    enrichment.write_tsv(rows, str(tmp_path), single_file=True)
    assert len(glob.glob(f"{tmp_path}/part-*")) == 1
    assert read_tsv(spark, str(tmp_path)).select("task").distinct().count() == 4


def test_enrichment_rerun_is_stable(spark, sf001, tmp_path):
    first = enrichment.enrich_roster(spark, sf001)
    again = enrichment.enrich_roster(spark, _rerun_tables(spark, sf001, first, tmp_path, "wiki_pages"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)


def test_dump_enrichment_rerun_is_stable(spark, sf001, tmp_path):
    from wikiroster.plans import dumps

    first = dumps.enrich_roster_from_dump(spark, sf001)
    again = dumps.enrich_roster_from_dump(spark, _rerun_tables(spark, sf001, first, tmp_path, "dump_records"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)


def test_laws_on_sf001(spark, sf001):
    from wikiroster.plans import dumps

    kept = {r["title"] for r in pages.page_drop_reasons(spark, sf001).filter("reason IS NULL").collect()}
    assert kept == {r["name"] for r in pages.extract_facts(spark, sf001).collect()}

    for r in dumps.dump_parse_report(spark, sf001).collect():
        assert r["records"] == r["headers"] + r["pages"] + r["corrupt"]
        assert r["repeated"] == r["row_count"] - r["records"]

    audit = {}
    for r in enrichment.conflict_audit(spark, sf001).collect():
        audit[r["entry_id"]] = audit.get(r["entry_id"], 0) + 1
    for r in enrichment.conflict_counts(spark, sf001).collect():
        assert audit.get(r["entry_id"], 0) == r["conflicts"]

    rep = enrichment.enrich_report(spark, sf001).first()
    assert rep["output_rows"] == rep["roster_rows"]

    counts = pages.revision_counts_per_page(spark, sf001).agg(F.sum("row_count")).first()[0]
    assert counts == spark.read.parquet(f"{sf001}/wiki_pages.parquet").count()
