"""Suggests indexed words for searched words that no record holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiroster.functions.text import tokens, typing_distance
from wikiroster.operators.query_eval import FUZZY_PREFIX, term_deletions


def unknown_words(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, requests): searched words missing from ``vocabulary`` (term), and how many requests hold each.

    ``requests`` has unique (request_id, query_text).
    """
    words = requests.select("request_id", F.explode(F.array_distinct(tokens("query_text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(vocabulary, F.col("word") == F.col("term"), "left_anti")


def suggest(words: DataFrame, vocabulary: DataFrame, edits: int = 2) -> DataFrame:
    """``words`` (word, ...) with suggestion, distance and df of the closest term of ``vocabulary`` (term, df).

    A term lies at most ``edits`` (up to 2) typing errors away and fewer than either word is long.  Ties go
    to the term in more documents, then to the smaller one.  The values are NULL if no term is close.

    Words within two errors share a string that is left when up to two characters are deleted from the
    beginning of each, so candidates come from a join on these strings.
    """
    # The outer form keeps Spark from building the strings twice.
    keyed = lambda df, name: df.select("*", F.explode_outer(term_deletions(F.substring(name, 1, FUZZY_PREFIX), edits)).alias("_key"))
    near = F.abs(F.length("word") - F.length("term")) <= edits
    pairs = keyed(words.select("word"), "word").join(keyed(vocabulary, "term"), "_key").where(near)
    pairs = pairs.select("word", "term", "df").distinct()
    distance = typing_distance(F.col("word"), F.col("term")).cast("int")
    close = pairs.withColumn("distance", distance).where((F.col("distance") <= edits) & (F.col("distance") < F.least(F.length("word"), F.length("term"))))
    best = F.min(F.struct("distance", (-F.col("df")).alias("rare"), "term")).alias("_best")
    found = close.groupBy("word").agg(best)
    return words.join(found, "word", "left").select(
        *words.columns, F.col("_best.term").alias("suggestion"), "_best.distance", (-F.col("_best.rare")).alias("df")
    )
