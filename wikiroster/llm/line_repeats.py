"""Drops lines that many documents share, except in the last document that holds them.

Lines are compared by a 128-bit hash.  The hashes are range-partitioned and sorted by document,
so one pass over each range sees every line's documents from the last one on, whatever their
number.  A line that many documents of one slice share is settled there and sent on once, so
that a line found everywhere fills no task.  The result is a compressed bitmap of the lines to
keep for each document; texts are only read again to apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from wikiroster.llm.common import slices, table, texts, written

#: Columns of the rows that tasks exchange.  ``docs`` tells how many documents a line's row
#: stands for; OWN marks a document's own row, whose ``line`` is its number of lines, and DROPPED
#: a line that is known to go.
COLUMNS = ("high", "low", "id", "row", "line", "docs")
OWN, DROPPED = 0, -1
SCHEMA = ", ".join(f"{name} long" for name in COLUMNS)
LAST_ID = int(np.iinfo(np.int64).min)


def _identified(documents: DataFrame) -> list[Column]:
    """A row's id, the smallest of all for a null, and a hash that tells rows of one id apart."""
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), row.alias("row")]


def _judged(rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first row of each line, documents that hold it, whether each row's line goes there).

    ``rows`` has the COLUMNS and is sorted by line, then from the last document on.
    """
    new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    starts = np.flatnonzero(new)
    other = new | np.concatenate(([True], rows[1:, 2] != rows[:-1, 2]))
    docs = np.add.reduceat(np.where(other | (rows[:, 5] >= least), rows[:, 5], 0), starts)
    line = np.cumsum(new) - 1
    return starts, docs, (docs[line] >= least) & (rows[:, 2] != rows[starts[line], 2])


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(rows.shape[1])], names=COLUMNS[: rows.shape[1]])


def long_lines(documents: DataFrame, chars: int, least: int) -> DataFrame:
    """A row for each line of at least ``chars`` characters, and one for each document, as COLUMNS."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lists = pc.split_pattern(texts(batch["text"]), "\n")
            offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            counts, ids, row = np.diff(offsets), batch["id"].to_numpy(), batch["row"].to_numpy()
            zero = np.zeros(len(ids), np.int64)
            yield _batch(np.column_stack((zero, zero, ids, row, counts, zero + OWN)))
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lists.flatten()))
            place = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), chars).to_numpy(zero_copy_only=False))
            if not len(place):
                continue
            digests = b"".join(map(xxh3_128_digest, keys.take(pa.array(place)).cast(pa.binary()).to_pylist()))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            owner = np.searchsorted(offsets, place, side="right") - 1
            rows = np.column_stack((high, low, ids[owner], row[owner], place - offsets[owner], np.ones(len(place), np.int64)))
            rows = rows[np.lexsort((rows[:, 4], ~rows[:, 2], low, high))]
            starts, docs, goes = _judged(rows, least)
            # The last document of a settled line speaks for all others.
            rows[:, 5] = np.where(goes, DROPPED, np.where(docs >= least, docs, 1)[np.searchsorted(starts, np.arange(len(rows)), side="right") - 1])
            yield _batch(rows)

    return documents.select(*_identified(documents), "text").mapInArrow(dealt, SCHEMA)


def repeated_rows(lines: DataFrame, least: int) -> DataFrame:
    """(id, row, line) of the lines that go, from rows as COLUMNS that are not settled yet."""

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, len(COLUMNS)), np.int64)
        for batch in chain(batches, [None]):
            more = [] if batch is None else [np.column_stack([batch[name].to_numpy() for name in COLUMNS])]
            rows = np.concatenate([rest, *more])
            if not len(rows):
                continue
            starts, docs, goes = _judged(rows, least)
            if batch is not None:
                # The last line may go on: keep its rows until enough documents are seen, then only the first.
                enough = docs[-1] >= least
                rest = rows[starts[-1] :][: 1 if enough else None].copy()
                if enough:
                    rest[0, 5] = docs[-1]
            found = rows[goes]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in (2, 3, 4)], names=["id", "row", "line"])

    ranged = lines.repartitionByRange("high", "low").sortWithinPartitions("high", "low", F.desc("id"), "line")
    return ranged.mapInArrow(streamed, "id long, row long, line long")


def keep_bitmaps(documents: DataFrame, chars: int = 40, least: int = 5) -> DataFrame:
    """(id, row, n_lines, n_dropped, keep): which lines of each document (doc_id, text, ...) stay.

    Lines are compared without outer white space and with A-Z lower-cased.  One of at least
    ``chars`` characters that ``least`` documents hold stays only in the one with the largest id.
    ``keep`` has a bit for each line, compressed; it is null if all stay.  A null text is one empty
    line.  Rows that share an id count as one document; a null id comes before all others.
    """
    lines = written(long_lines(documents, chars, least), "lines")
    settled = lines.where(F.col("docs") == DROPPED).select("id", "row", "line")
    gone = settled.union(repeated_rows(lines.where(F.col("docs") > OWN), least))
    own = lines.where(F.col("docs") == OWN).select("id", "row", F.col("line").alias("n_lines"), F.lit(None).cast("long").alias("line"))
    both = own.union(gone.select("id", "row", F.lit(None).cast("long"), "line"))
    grouped = both.groupBy("id", "row").agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("gone"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, dropped = [], []
            for n, places in zip(batch["n_lines"].to_pylist(), batch["gone"]):
                bits = np.ones(n, bool)
                bits[places.values.to_numpy()] = False
                dropped.append(n - int(bits.sum()))
                keep.append(zlib.compress(np.packbits(bits).tobytes(), 1) if dropped[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["row"], batch["n_lines"], pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
                names=["id", "row", "n_lines", "n_dropped", "keep"],
            )

    return grouped.mapInArrow(marked, "id long, row long, n_lines long, n_dropped long, keep binary")


def kept_text(text: str, keep: bytes | None) -> str:
    """``text`` with the lines that its bitmap keeps."""
    if keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])


def without_repeated_lines(documents: DataFrame, chars: int = 40, least: int = 5) -> DataFrame:
    """(others, n_lines, n_dropped, text): each row's other columns, its lines, those dropped, and what stays.

    A null text stays null; see ``keep_bitmaps`` for which lines go.
    """
    bitmaps = written(keep_bitmaps(documents, chars, least), "bitmaps")
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("others")
    joined = documents.select(others, "text", *_identified(documents)).join(bitmaps, ["id", "row"])
    rows = joined.select("others", "n_lines", "n_dropped", "text", "keep")
    kept = [field for field in rows.schema if field.name != "keep"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [None if t is None else kept_text(t, k) for t, k in zip(batch["text"].to_pylist(), batch["keep"].to_pylist())]
            columns = {field.name: batch[field.name] for field in kept}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(found, pa.string())})

    return rows.mapInArrow(cut, StructType(kept))


def drop_repeated_lines(documents: DataFrame, chars: int = 40, least: int = 5) -> DataFrame:
    """``documents`` (doc_id, text, ...) with their columns and rows, without repeated lines."""
    kept = without_repeated_lines(documents, chars, least)
    return kept.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses to later ones, with a digest of what stays."""
    kept = without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("others.doc_id", "n_lines", "n_dropped", digest)
