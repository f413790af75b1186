"""Inverted index as ordinary Spark tables.

Records become (doc_id, field, value) entries, values become lower-cased word
tokens with positions, and tokens become postings.  Because every token of a
(document, field) comes from one input row, postings are built without a shuffle;
no term's postings are ever gathered into one row.

Tables:
  docs         doc_id and the stored record columns
  postings     field, term, doc_id, tf, positions, dl
  terms        field, term, df, cf
  field_stats  field, n_docs, total_tokens, avgdl

Stored postings are cut into ranges of (field, term, doc_id), a folder each, and every stored
term knows the ranges that hold it: ``part`` of a posting, ``parts`` of a term.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.functions.text import tokens
from wikiroster.sources.fs import exists, remove

#: Postings in a range, and terms in a file of the stored terms.
RANGE, TERMS = 1_000_000, 5_000_000
#: Tokens that are cut into postings at once.
TOKENS = 1_000_000

POSTING_COLUMNS = ["field", "term", "doc_id", "tf", "positions", "dl"]


def field_name(column: str) -> str:
    """Index field name of a record column: lower case, spaces as '_'."""
    return column.lower().replace(" ", "_")


def to_fields(records: DataFrame, id_col: str) -> DataFrame:
    """One (doc_id, field, value) row per cell that is neither NULL nor ''."""
    cols = [c for c in records.columns if c != id_col]
    if not cols:
        return records.sparkSession.createDataFrame([], "doc_id bigint, field string, value string")
    cells = F.array(
        *[F.struct(F.lit(field_name(c)).alias("field"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return (
        records.select(F.col(id_col).cast("long").alias("doc_id"), F.inline(cells))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
    )


def tokenize(fields: DataFrame) -> DataFrame:
    """One (doc_id, field, pos, term) row per token; pos counts from 0 per entry."""
    # The outer form avoids an inferred filter that would tokenize twice.
    return (
        fields.select("doc_id", "field", F.posexplode_outer(tokens(F.col("value"))).alias("pos", "term"))
        .filter(F.col("term").isNotNull())
        .select("doc_id", "field", F.col("pos").cast("int").alias("pos"), "term")
    )


def build_postings(fields: DataFrame) -> DataFrame:
    """Postings: per field, term and document the frequency, sorted positions and length.

    Every token of a (document, field) comes from one entry, so postings are
    built entry by entry: the only shuffle of an index build is the one that lays
    out the stored tables.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Postings of entries (doc_id, field, tokens), about a million tokens at a time."""
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch["tokens"]).to_numpy())
            start = 0
            while start < batch.num_rows:
                base = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, base + TOKENS, side="right")))
                entries, sizes = batch.slice(start, end - start), np.diff(ends[start:end], prepend=base)
                start = end
                words = entries["tokens"].flatten().dictionary_encode()
                row = np.repeat(np.arange(len(sizes)), sizes)
                position = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                # A stable sort keeps the positions of a word in order.
                key = row * len(words.dictionary) + words.indices.to_numpy()
                order = np.argsort(key, kind="stable")
                first = np.flatnonzero(np.diff(key[order], prepend=-1))
                bounds = np.append(first, len(order))
                rows = row[order[first]]
                columns = {
                    "field": entries["field"].take(pa.array(rows)),
                    "term": words.dictionary.take(words.indices.take(pa.array(order[first]))),
                    "doc_id": entries["doc_id"].take(pa.array(rows)),
                    "tf": pa.array(np.diff(bounds), pa.int32()),
                    "positions": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(position[order], pa.int32())),
                    "dl": pa.array(sizes[rows], pa.int32()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    entries = fields.select("doc_id", "field", tokens(F.col("value")).alias("tokens"))
    return entries.mapInArrow(cut, "field string, term string, doc_id long, tf int, positions array<int>, dl int")


def term_stats(postings: DataFrame) -> DataFrame:
    """Document frequency and total occurrences per field and term."""
    return postings.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )


def field_stats_from_lengths(lengths: DataFrame) -> DataFrame:
    """Per field: documents with a token, token total and mean length."""
    return lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("dl").cast("long").alias("total_tokens"),
    ).select("field", "n_docs", "total_tokens", (F.col("total_tokens") / F.col("n_docs")).alias("avgdl"))


def field_stats_from_postings(postings: DataFrame) -> DataFrame:
    """Field statistics from postings alone.

    The posting holding position 0 is the one posting of each (document, field)
    that starts it, and every posting carries its field's length.
    """
    firsts = postings.filter(F.element_at("positions", 1) == 0).select("field", "doc_id", "dl")
    return field_stats_from_lengths(firsts)


def search_fields(fields: DataFrame) -> DataFrame:
    """Fields an unqualified query covers: every field with at least one entry."""
    return fields.select("field").distinct()


def first_doc_fields(fields: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Fields of the document with the smallest doc_id only (the legacy default).

    ``doc_ids`` lists every document, so a first document without any
    non-empty cell yields no fields.
    """
    first = doc_ids.agg(F.min("doc_id").alias("_first"))
    return fields.join(first, F.col("doc_id") == F.col("_first"), "left_semi").select("field").distinct()


def top_terms(terms: DataFrame, k: int = 10) -> DataFrame:
    """The k terms of each field with the highest df, ties to the smaller term."""
    from pyspark.sql import Window

    w = Window.partitionBy("field").orderBy(F.col("df").desc(), F.col("term"))
    return (
        terms.select("field", "term", "df")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("field", "rank", "term", "df")
    )


def approx_distinct_terms(toks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct terms per field."""
    return toks.groupBy("field").agg(F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))


@dataclass
class SearchIndex:
    """The four index tables; those of a stored index also tell which ranges hold what."""

    docs: DataFrame
    postings: DataFrame
    terms: DataFrame
    field_stats: DataFrame


def build_index(records: DataFrame, id_col: str) -> SearchIndex:
    """Lazy index over ``records`` keyed by ``id_col``."""
    docs = records.withColumn("doc_id", F.col(id_col).cast("long"))
    fields = to_fields(records, id_col)
    postings = build_postings(fields)
    return SearchIndex(
        docs=docs,
        postings=postings,
        terms=term_stats(postings),
        field_stats=field_stats_from_postings(postings),
    )


def _write_ranges(postings: DataFrame, path: str) -> None:
    """Writes postings as ranges of (field, term, doc_id), each sorted and in a folder of its own.

    A term held by a third of all documents fills many ranges, and a rare one shares its range.
    """
    order = ["field", "term", "doc_id"]
    ranged = postings.repartitionByRange(postings.count() // RANGE + 1, *order).withColumn("part", F.spark_partition_id())
    ranged.sortWithinPartitions("part", *order).write.partitionBy("part").parquet(path)


def _write_index(docs: DataFrame, postings: DataFrame, path: str) -> None:
    """Writes all tables of an index as its newest version; ``postings`` are read more than once."""
    spark, root = docs.sparkSession, path.rstrip("/")
    name = uuid.uuid4().hex
    base = f"{root}/{name}"
    docs.write.parquet(f"{base}/docs")
    _write_ranges(postings.select(*POSTING_COLUMNS), f"{base}/postings")
    stored = spark.read.parquet(f"{base}/postings")
    terms = stored.groupBy("field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"), F.sequence(F.min("part"), F.max("part")).alias("parts")
    )
    files = stored.agg(F.approx_count_distinct(F.struct("field", "term"))).first()[0] // TERMS + 1
    terms.repartitionByRange(files, "field", "term").sortWithinPartitions("field", "term").write.parquet(f"{base}/terms")
    field_stats_from_postings(stored).write.parquet(f"{base}/field_stats")
    number = spark.read.parquet(f"{root}/versions").agg(F.max("number")).first()[0] + 1 if exists(spark, f"{root}/versions") else 1
    spark.createDataFrame([(number, name)], "number long, name string").write.mode("append").parquet(f"{root}/versions")


def save_index(index: SearchIndex, path: str) -> None:
    """Writes the index, replacing any earlier one at ``path`` as a whole.

    Each index goes to a folder of its own and is listed in ``path``/versions once all of it
    is written.  Until then, and if a write fails, readers see the one before.  Folders of
    earlier versions stay, as searches may still be reading them.
    """
    spark = index.postings.sparkSession
    # Built once, since cutting ranges reads the postings twice.
    built = f"{path.rstrip('/')}/building-{uuid.uuid4().hex}"
    index.postings.write.parquet(built)
    _write_index(index.docs, spark.read.parquet(built), path)
    remove(spark, built)


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Reopens the newest index stored at ``path``; a missing table raises."""
    root = path.rstrip("/")
    base = f"{root}/{spark.read.parquet(f'{root}/versions').orderBy(F.desc('number'), 'name').first()['name']}"
    return SearchIndex(
        docs=spark.read.parquet(f"{base}/docs"),
        postings=spark.read.parquet(f"{base}/postings").select(*POSTING_COLUMNS, "part"),
        terms=spark.read.parquet(f"{base}/terms").select("field", "term", "df", "cf", "parts"),
        field_stats=spark.read.parquet(f"{base}/field_stats"),
    )


def changed_records(old: DataFrame, new: DataFrame, id_col: str) -> DataFrame:
    """(doc_id, old, new): records that differ, as structs; one that only one side has is NULL on the other.

    Both tables have the same columns, and ids are unique in each.
    """
    columns = [c for c in new.columns if c != id_col]
    whole = lambda df, name: df.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*columns).alias(name))
    return whole(old, "old").join(whole(new, "new"), "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def posting_changes(changed: DataFrame) -> DataFrame:
    """(field, term, doc_id, change, tf, positions, dl): how the postings of ``changed_records`` differ.

    ``change`` is added, removed or changed; the other values are the new posting's, NULL for a removed one.
    """

    def side(name: str) -> DataFrame:
        records = changed.where(F.col(name).isNotNull()).select("doc_id", f"{name}.*")
        return build_postings(to_fields(records, "doc_id")).select(
            "field", "term", "doc_id", F.lit(name).alias("_side"), F.struct("tf", "positions", "dl").alias("_posting")
        )

    one = lambda name: F.max(F.when(F.col("_side") == name, F.col("_posting"))).alias(name)
    pairs = side("old").union(side("new")).groupBy("field", "term", "doc_id").agg(one("old"), one("new"))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differ = pairs.where(~F.col("old").eqNullSafe(F.col("new")))
    return differ.select("field", "term", "doc_id", kind.alias("change"), "new.tf", "new.positions", "new.dl")


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """``postings`` with the rows of ``posting_changes`` applied."""
    kept = postings.join(changes.select("field", "term", "doc_id"), ["field", "term", "doc_id"], "left_anti")
    return kept.select(*POSTING_COLUMNS).unionByName(changes.where("change <> 'removed'").select(*POSTING_COLUMNS))


def refresh_index(spark: SparkSession, path: str, records: DataFrame, id_col: str) -> DataFrame:
    """Brings the index stored at ``path`` up to date with ``records`` and returns its ``posting_changes``.

    Only records that differ from the stored ones are tokenized; the new version is written from the
    stored postings and the changes, which are kept beside it.  If no record differs, the index stays
    as it is, so a repeated run changes nothing.
    """
    stored, work = load_index(spark, path), f"{path.rstrip('/')}/changes-{uuid.uuid4().hex}"
    old = stored.docs.select(*records.columns)
    changed_records(old, records, id_col).write.parquet(f"{work}/records")
    changed = spark.read.parquet(f"{work}/records")
    posting_changes(changed).write.parquet(f"{work}/postings")
    changes = spark.read.parquet(f"{work}/postings")
    if not changed.isEmpty():
        docs = records.withColumn("doc_id", F.col(id_col).cast("long"))
        _write_index(docs, apply_changes(stored.postings, changes), path)
    return changes
