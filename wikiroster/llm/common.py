"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back.

    Later jobs then neither repeat the work nor depend on any executor's local files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Shared:
    """A value that every worker reads once.  Its classes travel with it, so workers need not have them installed."""

    def __init__(self, spark: SparkSession, value: Any):
        self.data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        if not hasattr(self.data, "built"):
            self.data.built = cloudpickle.loads(self.data.value)
        return self.data.built

    def unpersist(self) -> None:
        self.data.unpersist()


def fold(column: str, modulus: int) -> Column:
    """Number of the fold a row belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept."""
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(exact)


def texts(column: pa.Array) -> pa.Array:
    """A text column with nulls read as empty texts."""
    return pc.fill_null(column, "")


def split_words(texts_: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, of all texts in a row, and each text's number of words."""
    lists = pc.ascii_split_whitespace(texts_)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return flat.filter(real), np.diff(before[bounds])


def slices(batches: Iterator[pa.RecordBatch], text_column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``limit`` bytes of text at most, or one text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text_column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
