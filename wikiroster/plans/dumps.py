"""Jobs over raw dump records: parsing, quarantine, per-file report and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.operators import extract as X
from wikiroster.operators import reconcile as M
from wikiroster.operators import revisions as R
from wikiroster.plans import inputs
from wikiroster.plans.enrichment import write_merged
from wikiroster.session import scratch_path
from wikiroster.sources import dump as D


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.classify_records(inputs.dump_records(spark, tables_dir))


def parse_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed page records as typed rows, one per (source_file, byte_offset)."""
    return D.parsed_pages(_classified(spark, tables_dir))


def corrupt_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of records that are neither a header nor a valid page, written and read back."""
    path = scratch_path(spark, "dump-quarantine")
    D.corrupt_records(_classified(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dump_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: rows, distinct records, headers, pages, corrupt and repeated rows."""
    records = inputs.dump_records(spark, tables_dir)
    return D.parse_report(records, D.classify_records(records))


def current_dump_articles(parsed: DataFrame) -> DataFrame:
    """Latest parsed namespace-0 page per exact title."""
    arts = parsed.filter(F.col("ns") == 0)
    out = R.latest_per_key(
        arts, "title", ["rev_timestamp", "rev_id", "source_file", "byte_offset"], ["page_id", "rev_id", "rev_timestamp", "text"]
    )
    return out


def dump_facts(parsed: DataFrame) -> DataFrame:
    return X.extract_facts(current_dump_articles(parsed))


def dump_record_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person facts straight from raw dump records."""
    return dump_facts(D.parsed_pages(_classified(spark, tables_dir)))


def enrich_roster_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole enrichment with facts parsed from raw dump records; the quarantine is written too."""
    classified = _classified(spark, tables_dir)
    D.corrupt_records(classified).write.mode("overwrite").parquet(scratch_path(spark, "dump-quarantine"))
    roster = inputs.roster(spark, tables_dir)
    facts = dump_facts(M.restrict_to_roster(D.parsed_pages(classified), roster))
    return write_merged(M.reconcile(roster, facts), scratch_path(spark, "enriched-roster-dump"))
