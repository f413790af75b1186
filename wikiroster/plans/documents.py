"""Index and search jobs over a free-text documents corpus (fields text, lang, source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikiroster.operators import index as I
from wikiroster.operators import search as S
from wikiroster.plans import inputs
from wikiroster.session import scratch_path

DOCUMENT_FIELDS = ["text", "lang", "source"]


def documents_index(spark: SparkSession, tables_dir: str) -> I.SearchIndex:
    """Build, store and reopen the index over the documents corpus."""
    docs = inputs.documents(spark, tables_dir).select("doc_id", *DOCUMENT_FIELDS)
    path = scratch_path(spark, "documents-index")
    I.save_index(I.build_index(docs, "doc_id"), path)
    return I.load_index(spark, path)


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored postings of the documents corpus."""
    return documents_index(spark, tables_dir).postings.select(*I.POSTING_COLUMNS)


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best documents for 'nicht dans reth' in the text field.

    A one-off query scans the text once for lengths and term frequencies
    instead of building postings for every term.
    """
    docs = inputs.documents(spark, tables_dir).select("doc_id", "text")
    fields = I.to_fields(docs, "doc_id")
    root = scratch_path(spark, "documents-scan")

    def store(df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(root)
        return spark.read.parquet(root)

    hits = S.scan_match_terms(fields, S.analyze(spark, "nicht dans reth"), store=store)
    return S.top_k(S.across_fields(hits), 10)
