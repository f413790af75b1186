"""Typed reads of the input tables a job needs, pruned to the columns it uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.sources.tables import read_table

ROSTER_COLUMNS = ["entry_id", "name", "born", "died", "gender", "nationality", "occupation", "birthplace", "description"]


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with entry_id as bigint and every other column as text."""
    df = read_table(spark, tables_dir, "roster")
    return df.select(
        F.col("entry_id").cast("long").alias("entry_id"),
        *[F.col(c).cast("string").alias(c) for c in df.columns if c != "entry_id"],
    )


def wiki_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_pages")


def wiki_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_namespaces")


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_records")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
