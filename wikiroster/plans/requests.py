"""Jobs answering the logged search requests against the enriched-people index.

Requests are de-duplicated twice: by request_id (a request logged twice is
one request) and by query text, so a text typed by a tenth of all users is
scored once and joined back to its requests afterwards.  All requests are
answered together: each of their words and clauses is matched once with the
stored postings, and a text then meets only documents that can be among its
best.  The per-text top ten uses a ranking window that Spark limits on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroster.functions.query_syntax import query_items, query_nodes, query_tree
from wikiroster.functions.text import tokens
from wikiroster.operators import index as I
from wikiroster.operators import search as S
from wikiroster.operators.extract import computed_once
from wikiroster.operators.query_eval import evaluate, spread
from wikiroster.operators.word_sets import best_documents, count_documents, word_sets
from wikiroster.plans import inputs
from wikiroster.plans.people_search import enriched_people_index
from wikiroster.session import scratch_path, stored

# Letters, combining marks, decimal digits and white space only.
PLAIN_TEXT = r"(?U)^[\p{L}\p{M}\p{Nd}\s]*$"
# An upper-case boolean operator written as a word.
UPPER_OPERATOR = r"(?U)(?:^|\s)(?:AND|OR|NOT)(?=\s|$)"
#: Query texts that one task parses.
TEXTS = 500


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing it are copies)."""
    return requests.groupBy("request_id").agg(
        F.any_value("issued_at").alias("issued_at"), F.any_value("query_text").alias("query_text")
    )


def is_plain(text: Column) -> Column:
    return F.regexp_like(text, F.lit(PLAIN_TEXT)) & (F.size(tokens(text)) > 0) & ~F.regexp_like(text, F.lit(UPPER_OPERATOR))


def plain_requests(requests: DataFrame) -> DataFrame:
    """Requests a plain any-word search answers: no operators or syntax at all."""
    return distinct_requests(requests).filter(is_plain(F.col("query_text")))


def text_words(texts: DataFrame) -> DataFrame:
    """(qkey, clause, qtf): the distinct words of each query text and how often it holds them."""
    words = texts.select(F.col("query_text").alias("qkey"), F.explode(tokens(F.col("query_text"))).alias("clause"))
    return words.groupBy("qkey", "clause").agg(F.count(F.lit(1)).alias("qtf"))


def word_hits(index: I.SearchIndex, words: DataFrame) -> DataFrame:
    """(clause, doc_id, score): BM25 of each word over all fields of a document."""
    wanted = words.select(F.col("clause").alias("term")).distinct()
    stats = (
        index.terms.join(wanted, "term", "left_semi")
        .join(F.broadcast(index.field_stats.select("field", "n_docs", "avgdl")), "field")
        .select("field", "term", "avgdl", S.idf(F.col("n_docs"), F.col("df")).alias("idf"))
    )
    bm25 = S.bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))
    return index.postings.join(stats, ["field", "term"]).groupBy(F.col("term").alias("clause"), "doc_id").agg(F.sum(bm25).alias("score"))


def score_texts(index: I.SearchIndex, texts: DataFrame, best: int) -> DataFrame:
    """(query_text, doc_id, score): the ``best`` documents by any-word BM25 over all fields; a word given twice counts twice."""
    words = stored(text_words(texts), "request-words")
    hits = stored(word_hits(index, words), "word-hits")
    return best_documents(word_sets(words, hits, stored), hits, best, stored).withColumnRenamed("qkey", "query_text")


def count_texts(index: I.SearchIndex, texts: DataFrame) -> DataFrame:
    """(query_text, hits): documents with any word of each text; texts without one are missing."""
    words = stored(text_words(texts), "request-words")
    hits = stored(word_hits(index, words), "word-hits")
    return count_documents(word_sets(words, hits, stored)).withColumnRenamed("qkey", "query_text")


def top_per_text(scores: DataFrame, k: int = 10, key: str = "query_text") -> DataFrame:
    w = Window.partitionBy(key).orderBy(S.rank_score().desc(), F.col("doc_id").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def answer_plain(index: I.SearchIndex, requests: DataFrame, k: int = 10) -> DataFrame:
    plain = plain_requests(requests)
    top = top_per_text(score_texts(index, plain.select("query_text").distinct(), k), k)
    return plain.join(top, "query_text").select("request_id", "rank", "doc_id", "score")


def count_plain(index: I.SearchIndex, requests: DataFrame) -> DataFrame:
    plain = plain_requests(requests)
    hits = count_texts(index, plain.select("query_text").distinct())
    return plain.join(hits, "query_text", "left").select(
        "request_id", "issued_at", "query_text", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def batch_plain_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten enriched people for every plain-word request in the log."""
    return answer_plain(enriched_people_index(spark, tables_dir), inputs.search_requests(spark, tables_dir))


def plain_request_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matching enriched people for every plain-word request, zero included."""
    return count_plain(enriched_people_index(spark, tables_dir), inputs.search_requests(spark, tables_dir))


# ------------------------------------------------------------ full query syntax


def _table_store(spark: SparkSession, root: str):
    """Writes an intermediate table under ``root`` and returns it read back (cuts lineage)."""

    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return store


def parse_texts(texts: DataFrame) -> DataFrame:
    """(qkey, parsed) for distinct query texts; ``parsed`` holds an error or the nodes of the query."""
    items = computed_once(spread(texts, TEXTS), ["query_text"], [query_items(F.col("query_text")).alias("items")])
    trees = items.withColumn("tree", query_tree(F.col("items")))
    nodes = query_nodes(F.col("tree.tree"), F.col("items")).alias("nodes")
    return trees.select(F.col("query_text").alias("qkey"), F.struct("tree.error", nodes).alias("parsed"))


def score_requests(
    spark: SparkSession, index: I.SearchIndex, reqs: DataFrame, work_root: str, best: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(parsed texts, scores per text and document) for de-duplicated requests.

    With ``best``, documents that cannot be among the best so many of their text may be missing.
    """
    store = _table_store(spark, work_root)
    parsed = store(parse_texts(reqs.select("query_text").distinct()), "parsed")
    # Field names: one row per index field, bounded by the record schema.
    fields = sorted(r["field"] for r in index.field_stats.select("field").collect())
    scores = evaluate(index, parsed, fields, store, best)
    return parsed, scores.withColumnRenamed("qkey", "query_text")


def answer_requests(spark: SparkSession, index: I.SearchIndex, requests: DataFrame, work_root: str, k: int = 10) -> DataFrame:
    """(request_id, rank, doc_id, score): each request's best k documents."""
    # Stored, since every read of a stream's batch would run its search for repeated requests again.
    reqs = _table_store(spark, work_root)(distinct_requests(requests), "requests")
    _, scores = score_requests(spark, index, reqs, work_root, k)
    top = top_per_text(scores, k)
    return reqs.join(top, "query_text").select("request_id", "rank", "doc_id", "score")


def zero_hit(spark: SparkSession, index: I.SearchIndex, requests: DataFrame, work_root: str) -> DataFrame:
    """(request_id, issued_at, query_text, error): requests matching nothing; error set when unparsable."""
    reqs = distinct_requests(requests)
    parsed, scores = score_requests(spark, index, reqs, work_root, best=1)
    matched = scores.select("query_text").distinct()
    errors = parsed.select(F.col("qkey").alias("query_text"), F.col("parsed.error").alias("error"))
    return (
        reqs.join(matched, "query_text", "left_anti")
        .join(errors, "query_text", "left")
        .select("request_id", "issued_at", "query_text", "error")
    )


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten enriched people for every logged request, in the full query syntax."""
    index = enriched_people_index(spark, tables_dir)
    return answer_requests(spark, index, inputs.search_requests(spark, tables_dir), scratch_path(spark, "batch-search"))


def zero_hit_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests that match no enriched person, including those that do not parse."""
    index = enriched_people_index(spark, tables_dir)
    return zero_hit(spark, index, inputs.search_requests(spark, tables_dir), scratch_path(spark, "zero-hits"))


def answer_request_stream(spark: SparkSession, index: I.SearchIndex, requests: DataFrame, root: str, checkpoint: str) -> None:
    """Answers the requests that arrived in a stream since the last run with the same ``checkpoint``.

    Each request_id is answered once; answers are added under ``root``, a folder per batch,
    so a batch repeated after a stop replaces its own.
    """
    from wikiroster.streaming.sources import run_to_end

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = answer_requests(batch.sparkSession, index, batch, f"{root}/work/batch={batch_id:012d}")
        out.write.mode("overwrite").parquet(f"{root}/answers/batch={batch_id:012d}")

    run_to_end(requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(answer), checkpoint)


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    """All answers (request_id, rank, doc_id, score) that a request stream has written."""
    from wikiroster.sources.fs import exists

    if not exists(spark, f"{root}/answers"):
        return spark.createDataFrame([], "request_id bigint, rank int, doc_id bigint, score double")
    return spark.read.parquet(f"{root}/answers").select("request_id", "rank", "doc_id", "score")


def stream_batch_search(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests answered as the log arrives as a stream; each request_id answered once."""
    from wikiroster.streaming.sources import stream_table

    base = scratch_path(spark, "stream-search")
    stream = stream_table(spark, tables_dir, "search_requests", max_files_per_trigger)
    answer_request_stream(spark, enriched_people_index(spark, tables_dir), stream, base, f"{base}/_checkpoint")
    return read_answers(spark, base)
