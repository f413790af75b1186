"""Tab-separated files with a header, every column read as text.

Quotes are escaped by doubling, values are written without trimming, '' is
written as a quoted empty field and NULL as an empty one, and values holding a
tab, quote or line break are quoted, so a write followed by a read returns
every value exactly.  Reading with ``multiLine`` keeps quoted line breaks; it
reads each file as one split, so writers keep many part files for parallel
reads unless one file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# An unquoted empty field is NULL and a quoted one is ''.  The CSV reader maps
# any field equal to its null marker to NULL, so reading uses a marker no text
# field holds; unquoted empty fields are handed over as that marker.
_READ_NULL_MARKER = "\u0000\u0000null\u0000\u0000"


def read_tsv(spark: SparkSession, path: str, multiline: bool = True, **options: str) -> DataFrame:
    """Every column as a nullable string; no type inference.  ``options`` override the defaults."""
    reader = (
        spark.read.options(**TSV_OPTIONS)
        .option("inferSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", _READ_NULL_MARKER)
        .option("mode", "FAILFAST")
    )
    return reader.options(**options).csv(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = False, **options: str) -> None:
    """Writes ``df`` as TSV with a header into the folder ``path``, replacing it.

    With ``single_file`` the folder holds exactly one data file, written by one
    task; use it only where one file is the requirement.
    """
    out = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if single_file:
        # Unlike coalesce, this leaves the work before it to many tasks; the last one only writes.
        out = out.repartition(1)
    (
        out.write.mode("overwrite")
        .options(**TSV_OPTIONS)
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
        .csv(path)
    )
