"""Dump history: current revision per page or title, and per-page delivery profiles.

Choosing the latest row per key is a grouped ``max`` over a struct whose first
fields are the ordering keys.  Spark aggregates it partially on the map side,
so a page edited millions of times (or delivered many times over) collapses to
one row per task before the shuffle: a hot key never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENT_PAGE_COLUMNS = [
    "page_id",
    "rev_id",
    "rev_timestamp",
    "title",
    "ns",
    "redirect_title",
    "text",
    "dump_file",
]


def flatten_revisions(pages: DataFrame) -> DataFrame:
    """Dump rows (nested revision struct) as flat revision rows."""
    return pages.select(
        F.col("page_id"),
        F.col("revision.id").alias("rev_id"),
        F.col("revision.timestamp").alias("rev_timestamp"),
        F.col("title"),
        F.col("ns"),
        F.col("redirect._title").alias("redirect_title"),
        F.col("revision.text._VALUE").alias("text"),
        F.col("dump_file"),
    )


def recency_key(*cols: str) -> list[Column]:
    """Struct fields ordering rows oldest to newest; a NULL sorts before any value."""
    out: list[Column] = []
    for name in cols:
        out.append(F.col(name).isNotNull())
        out.append(F.col(name))
    return out


def latest_per_key(
    rows: DataFrame,
    key: str | list[str],
    order: list[str],
    payload: list[str],
) -> DataFrame:
    """For each key, the row that is greatest by ``order`` (NULLs earliest).

    Exact duplicates collapse; ties on ``order`` are settled by the payload, so
    the choice never depends on partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_names = [f"_o{i}" for i in range(2 * len(order))]
    best = F.max(
        F.struct(
            *[c.alias(n) for c, n in zip(recency_key(*order), order_names)],
            *[F.col(p) for p in payload],
        )
    ).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def current_pages(pages: DataFrame) -> DataFrame:
    """Latest revision of every page_id: by timestamp, then revision id, then dump file."""
    flat = flatten_revisions(pages)
    payload = [c for c in CURRENT_PAGE_COLUMNS if c != "page_id"]
    out = latest_per_key(flat, "page_id", ["rev_timestamp", "rev_id", "dump_file"], payload)
    return out.select(*CURRENT_PAGE_COLUMNS)


def merge_current_pages(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: the union of a current-pages table and new flat rows, latest row per page."""
    payload = [c for c in CURRENT_PAGE_COLUMNS if c != "page_id"]
    both = current.select(*CURRENT_PAGE_COLUMNS).unionByName(incoming.select(*CURRENT_PAGE_COLUMNS))
    return latest_per_key(both, "page_id", ["rev_timestamp", "rev_id", "dump_file"], payload).select(
        *CURRENT_PAGE_COLUMNS
    )


def article_pages(pages: DataFrame, ns: int = 0) -> DataFrame:
    """Current revision of every title in namespace ``ns`` (NULL namespace dropped)."""
    flat = flatten_revisions(pages.filter(F.col("ns") == ns))
    out = latest_per_key(
        flat,
        "title",
        ["rev_timestamp", "rev_id", "dump_file"],
        ["page_id", "rev_id", "rev_timestamp", "text"],
    )
    return out.select("title", "page_id", "rev_id", "rev_timestamp", "text")


def article_ids(pages: DataFrame, ns: int = 0) -> DataFrame:
    """(title, page_id) of the current revision of every title in a namespace, without reading any text."""
    rows = pages.filter(F.col("ns") == ns).select(
        "title", "page_id", F.col("revision.id").alias("rev_id"), F.col("revision.timestamp").alias("rev_timestamp"), "dump_file"
    )
    return latest_per_key(rows, "title", ["rev_timestamp", "rev_id", "dump_file"], ["page_id"])


def page_kinds(pages: DataFrame) -> DataFrame:
    """(page_id, ns, redirect_title) of the latest revision of every page, without reading any text."""
    rows = pages.select(
        "page_id", "ns", F.col("redirect._title").alias("redirect_title"), "title",
        F.col("revision.id").alias("rev_id"), F.col("revision.timestamp").alias("rev_timestamp"), "dump_file",
    )
    return latest_per_key(rows, "page_id", ["rev_timestamp", "rev_id", "dump_file"], ["title", "ns", "redirect_title"]).drop("title")


def revision_counts(pages: DataFrame) -> DataFrame:
    """Per page: rows delivered, distinct revisions, timestamp span and dump files."""
    return pages.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("revision.id")).alias("revisions"),
        F.min("revision.timestamp").alias("first_timestamp"),
        F.max("revision.timestamp").alias("last_timestamp"),
        F.count_distinct("dump_file").alias("dump_files"),
    )


def namespace_page_counts(current: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Current pages and redirects per namespace number, with the namespace's name."""
    counts = current.groupBy("ns").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("redirect_title").alias("redirects"),
    )
    names = namespaces.select("ns", "ns_name")
    return counts.join(names, "ns", "left").select("ns", "ns_name", "pages", "redirects")
