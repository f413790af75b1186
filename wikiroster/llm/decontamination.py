"""Finds and removes training text that repeats benchmark items.

Everything runs as DataFrame expressions.  An item is cut into windows of words.  Each
window is looked up by its longest word, which is rare in running text, in a broadcast
hash table; the few candidates are then compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import lower_ascii, table, written

#: Characters that separate words, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows sent to the executors at once; a larger benchmark is searched in blocks of this size.
WINDOWS_PER_BLOCK = 200_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def item_windows(benchmark: DataFrame, window: int = 13, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows (words, size, anchor, place, items) of the benchmark items.

    An item with fewer words than ``window`` is one window; one without words has none.
    ``anchor`` is the window's longest word and ``place`` its first position there.
    """
    items = benchmark.select(F.col(id_column).alias("item"), _words(F.col(text_column)).alias("all")).where("size(all) > 0")
    last = F.greatest(F.size("all") - window + 1, F.lit(1))
    cut = items.select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("all", i, window))).alias("words"))
    longest = F.array_max(F.transform("words", lambda w, k: F.struct(F.length(w).alias("n"), w.alias("word"), (-k).alias("k"))))
    return (
        cut.groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("longest", longest)
        .select("words", F.size("words").alias("size"), F.col("longest.word").alias("anchor"), (-F.col("longest.k")).alias("place"), "items")
    )


def find_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, text_hash, n_words, hits, items) for each document row.

    ``hits`` are the positions, from 0, of the words inside any occurrence of a window, and
    ``items`` the ids of the items those windows come from; both are empty for clean texts.
    A null text has no words.  Rows that share an id are told apart by their text.
    """
    windows = written(item_windows(benchmark, window), "windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))
    # An empty word closes every text and meets an empty window, so that each row gives its number of words.
    closing = windows.sparkSession.createDataFrame([([], 0, "", 0, [])], windows.schema)
    words = F.array_append(F.coalesce(_words(F.col("text")), F.array().cast("array<string>")), "")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The one-row generator keeps the split from being repeated for every use of its result.
    split = texts.select("id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), F.inline(F.array(F.struct(words.alias("words")))))
    placed = split.select("id", "text_hash", "words", F.posexplode("words").alias("position", "word"))
    start = F.col("position") - F.col("place")
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        part = (part if block else part.union(closing)).withColumnRenamed("words", "wanted")
        hits = (
            placed.join(F.broadcast(part), F.col("word") == F.col("anchor"))
            .where((start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("wanted")))
            .select("id", "text_hash", start.alias("start"), "size", "items")
        )
        found = hits if found is None else found.union(hits)
    closes = F.col("size") == 0
    covered = F.when(~closes, F.sequence("start", F.col("start") + F.col("size") - 1))
    per_text = found.groupBy("id", "text_hash").agg(
        F.max(F.when(closes, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if(closes).cast("int").alias("copies"),
    )
    return per_text.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` repeats the benchmark."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20, spans: bool = False) -> DataFrame:
    """``documents`` (doc_id, text, ...) without contaminated rows, columns unchanged.

    With ``spans`` the rows stay and lose only the repeated words, with the separators in
    front of them.  Texts that are not contaminated are returned as they are.
    """
    found = find_items(documents, benchmark, window)
    bad = found.where(is_contaminated(F.size("hits"), F.col("n_words"), share)).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("hits").alias("_hits")
    ).distinct()
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.coalesce(F.xxhash64(documents["text"]), F.lit(0)) == F.col("_hash"))
    if not spans:
        return documents.join(bad, same, "left_anti")
    # Each part is one word with the separators in front of it; the last may hold separators alone.
    letters = r"0-9A-Za-z\x{80}-\x{10FFFF}"
    parts = F.regexp_extract_all("text", F.lit(f"[^{letters}]*+[{letters}]++|[^{letters}]++$"), F.lit(0))
    kept = F.array_join(F.filter(parts, lambda _, k: ~F.array_contains("_hits", k)), "")
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(kept)
    return documents.join(bad, same, "left").withColumn("text", text).select(*documents.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items, by windows of 13 words."""
    found = find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
