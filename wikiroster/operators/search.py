"""Ranked search over the index tables, one operator per query form.

Matchers return hits ``(doc_id, field, score)``: one row per document field that
matches.  ``across_fields`` sums them per document, ``top_k`` ranks.  Literal
query terms become ``IN`` filters that reach the Parquet scan of a stored,
term-sorted index; per-field statistics are one row per field, a size bounded by
the record schema, and are broadcast.

Scoring is BM25 with k1 = 1.2 and b = 0.75 without the (k1 + 1) factor:
    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = idf * tf / (tf + k1 * (1 - b + b * dl / avgdl))
where N counts documents with a token in the field.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroster.functions.query_syntax import wildcard_like
from wikiroster.functions.text import tokens, typing_distance
from wikiroster.operators.index import SearchIndex

K1 = 1.2
B = 0.75


def analyze(spark: SparkSession, text: str) -> list[str]:
    """Query text to tokens, with the same tokenizer as field values."""
    row = spark.range(1).select(tokens(F.lit(text)).alias("t")).first()
    return list(row["t"]) if row and row["t"] else []


def idf(n_docs: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25(idf_col: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    tf = tf.cast("double")
    return idf_col * tf / (tf + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / avgdl))


def _scoped(df: DataFrame, fields: list[str] | None) -> DataFrame:
    return df if fields is None else df.filter(F.col("field").isin(list(fields)))


def postings_of(index: SearchIndex, terms: list[str], fields: list[str] | None = None) -> DataFrame:
    """Postings of literal terms; of a stored index, only the ranges that hold them are opened."""
    wanted = F.col("term").isin(list(set(terms)))
    found = _scoped(index.postings.filter(wanted), fields)
    if "parts" not in index.terms.columns:
        return found
    parts = _scoped(index.terms.filter(wanted), fields).select(F.explode("parts")).distinct().collect()
    return found.filter(F.col("part").isin([r[0] for r in parts])).drop("part")


def _field_stats(index: SearchIndex) -> DataFrame:
    # One row per field: bounded by the number of record columns.
    return F.broadcast(index.field_stats.select("field", "n_docs", "avgdl"))


def term_idf(index: SearchIndex, terms: list[str], fields: list[str] | None = None) -> DataFrame:
    """(field, term, df, idf) for literal terms; at most |terms| x |fields| rows."""
    t = _scoped(index.terms.filter(F.col("term").isin(list(set(terms)))), fields).select("field", "term", "df")
    return t.join(_field_stats(index), "field").select(
        "field", "term", "df", "avgdl", idf(F.col("n_docs"), F.col("df")).alias("idf")
    )


def _weight_of(weights: dict[str, float]) -> Column:
    pairs = []
    for term, w in weights.items():
        pairs += [F.lit(term), F.lit(float(w))]
    return F.create_map(*pairs)[F.col("term")]


def scored_postings(index: SearchIndex, terms: list[str], fields: list[str] | None = None) -> DataFrame:
    """Postings of literal terms with their BM25 score in that field."""
    p = postings_of(index, terms, fields)
    stats = F.broadcast(term_idf(index, terms, fields))
    return p.join(stats, ["field", "term"]).withColumn(
        "bm25", bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))
    )


def match_terms(
    index: SearchIndex,
    terms: list[str],
    fields: list[str] | None = None,
    boosts: dict[str, float] | None = None,
) -> DataFrame:
    """Any-word match per field; a term given twice counts twice; optional per-term boosts."""
    if not terms:
        return _empty_hits(index)
    weights = {t: float(c) for t, c in Counter(terms).items()}
    for t, b in (boosts or {}).items():
        if t in weights:
            weights[t] *= b
    sp = scored_postings(index, terms, fields)
    return sp.groupBy("doc_id", "field").agg(F.sum(F.col("bm25") * _weight_of(weights)).alias("score"))


def across_fields(hits: DataFrame) -> DataFrame:
    """A document matches when any field does; field scores add up."""
    return hits.groupBy("doc_id").agg(F.sum("score").alias("score"))


def match_boolean(
    index: SearchIndex,
    must: list[str] = (),
    should: list[str] = (),
    must_not: list[str] = (),
    fields: list[str] | None = None,
    per_field: bool = True,
) -> DataFrame:
    """Required, optional and prohibited terms.

    With ``per_field`` each field is tested on its own and hits are per field;
    otherwise the document is tested as a whole and hits carry field NULL.
    Optional terms only add score when a required one exists; a purely
    prohibited query matches nothing.
    """
    must, should, must_not = list(must), list(should), list(must_not)
    if not must and not should:
        return _empty_hits(index)
    scoring = must + should
    allterms = scoring + must_not
    sp = scored_postings(index, allterms, fields)
    in_scoring = F.col("term").isin(scoring) if scoring else F.lit(False)
    in_must = F.col("term").isin(must) if must else F.lit(False)
    in_not = F.col("term").isin(must_not) if must_not else F.lit(False)
    keys = ["doc_id", "field"] if per_field else ["doc_id"]
    agg = sp.groupBy(*keys).agg(
        F.sum(F.when(in_scoring, F.col("bm25")).otherwise(F.lit(0.0))).alias("score"),
        F.count_distinct(F.when(in_must, F.col("term"))).alias("_must"),
        F.max(in_not.cast("int")).alias("_not"),
        F.count(F.when(in_scoring, F.lit(1))).alias("_any"),
    )
    cond = (F.col("_must") == len(set(must))) & (F.col("_not") == 0) & (F.col("_any") > 0)
    out = agg.filter(cond)
    if not per_field:
        out = out.withColumn("field", F.lit(None).cast("string"))
    return out.select("doc_id", "field", "score")


def _word_positions(index: SearchIndex, word: str, i: int, fields: list[str] | None) -> DataFrame:
    p = postings_of(index, [word], fields)
    return p.select(
        "field", "doc_id", "dl", F.transform("positions", lambda x: x - F.lit(i)).alias(f"_s{i}")
    )


def narrowest_window(p: Column, everywhere: Column, others: Column, slop: Column) -> Column:
    """Width of the narrowest window around ``p`` with a position of every other word, or NULL beyond ``slop``.

    ``others`` holds structs (i, s): a word's offset in the query and its shifted positions,
    of which the one at the raw position of ``p`` does not count.  A narrowest window starts at
    a word, so only the positions in ``everywhere`` are tried and the slop costs nothing.
    """

    def width(lo: Column) -> Column:
        ends = F.transform(others, lambda w: F.array_min(F.filter(w["s"], lambda x: (x >= lo) & (x + w["i"] != p))))
        last = F.array_max(F.concat(F.array(p), ends))
        return F.when(~F.exists(ends, lambda x: x.isNull()), last - lo)

    starts = F.filter(everywhere, lambda x: (x <= p) & (p - x <= slop))
    return F.array_min(F.filter(F.transform(starts, width), lambda d: d <= slop))


def sloppy_freq(shifted: list[Column], slop: int) -> Column:
    """Sum over occurrences p of the first word of 1/(1+d), d its least spread <= slop.

    Positions are shifted by each word's offset in the query.  The spread d of
    an occurrence is the narrowest window [lo, lo + d] holding p and one shifted
    position of every other word (at a different raw position than p).
    """
    first, everywhere = shifted[0], F.concat(*shifted)
    others = F.array(*(F.struct(F.lit(i).alias("i"), s.alias("s")) for i, s in enumerate(shifted[1:], start=1)))

    def best(p: Column) -> Column:
        return narrowest_window(p, everywhere, others, F.lit(slop))

    return F.aggregate(
        first,
        F.lit(0.0),
        lambda acc, p: acc + F.coalesce(F.lit(1.0) / (F.lit(1.0) + best(p).cast("double")), F.lit(0.0)),
    )


def match_phrase(index: SearchIndex, words: list[str], fields: list[str] | None = None, slop: int = 0) -> DataFrame:
    """Words at consecutive positions of one field (slop 0), or within ``slop`` moves.

    tf counts exact occurrences, or sums 1/(1+d) for sloppy ones; idf is the sum
    of the words' idf in the field.
    """
    if not words:
        return _empty_hits(index)
    if len(words) == 1:
        return match_terms(index, words, fields)
    idfs = term_idf(index, words, fields)
    joined = None
    idf_cols = []
    for i, w in enumerate(words):
        part = _word_positions(index, w, i, fields).join(
            F.broadcast(idfs.filter(F.col("term") == w).select("field", F.col("idf").alias(f"_idf{i}"))), "field"
        )
        joined = part if joined is None else joined.join(part, ["field", "doc_id", "dl"])
        idf_cols.append(F.col(f"_idf{i}"))
    shifted = [F.col(f"_s{i}") for i in range(len(words))]
    if slop == 0:
        acc = shifted[0]
        for s in shifted[1:]:
            acc = F.array_intersect(acc, s)
        tf = F.size(acc).cast("double")
    else:
        tf = sloppy_freq(shifted, slop)
    idf_sum = idf_cols[0]
    for c in idf_cols[1:]:
        idf_sum = idf_sum + c
    scored = joined.withColumn("_tf", tf).filter(F.col("_tf") > 0).join(_field_stats(index), "field")
    return scored.select(
        "doc_id", "field", bm25(idf_sum, F.col("_tf"), F.col("dl"), F.col("avgdl")).alias("score")
    )


def _constant_hits(index: SearchIndex, term_cond: Column, fields: list[str] | None) -> DataFrame:
    matched = _scoped(index.terms, fields).filter(term_cond).select("field", "term")
    p = index.postings.join(matched, ["field", "term"], "left_semi")
    return p.select("doc_id", "field").distinct().withColumn("score", F.lit(1.0))


def match_wildcard(index: SearchIndex, pattern: str, fields: list[str] | None = None) -> DataFrame:
    """Terms matching a lower-cased wildcard pattern; score 1 per matching field."""
    return _constant_hits(index, F.like(F.col("term"), wildcard_like(F.lower(F.lit(pattern)))), fields)


def match_regex(index: SearchIndex, pattern: str, fields: list[str] | None = None) -> DataFrame:
    """Terms wholly matching a regular expression; score 1 per matching field."""
    return _constant_hits(index, F.col("term").rlike(f"^(?:{pattern})$"), fields)


def match_range(
    index: SearchIndex,
    lo: str | None,
    hi: str | None,
    include_lo: bool = True,
    include_hi: bool = True,
    fields: list[str] | None = None,
) -> DataFrame:
    """Terms in a code-point range, either end open; score 1 per matching field."""
    cond = F.lit(True)
    t = F.col("term")
    if lo is not None:
        cond = cond & ((t >= lo) if include_lo else (t > lo))
    if hi is not None:
        cond = cond & ((t <= hi) if include_hi else (t < hi))
    return _constant_hits(index, cond, fields)


def fuzzy_candidates(
    index: SearchIndex, word: str, max_edits: int = 2, max_terms: int = 50, fields: list[str] | None = None
) -> DataFrame:
    """Per field, the best-weighted terms within ``max_edits`` of ``word``."""
    qlen = len(word)
    t = _scoped(index.terms, fields).filter(F.abs(F.length("term") - F.lit(qlen)) <= max_edits)
    t = t.withColumn("distance", typing_distance(F.lit(word), F.col("term"))).filter(
        F.col("distance") <= max_edits
    )
    t = t.withColumn(
        "weight", F.lit(1.0) - F.col("distance") / F.least(F.lit(qlen), F.length("term")).cast("double")
    ).filter(F.col("weight") > 0)
    w = Window.partitionBy("field").orderBy(F.col("weight").desc(), F.col("term"))
    return t.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_terms).drop("_r")


def match_fuzzy(
    index: SearchIndex, word: str, max_edits: int = 2, max_terms: int = 50, fields: list[str] | None = None
) -> DataFrame:
    """Similarity-weighted BM25 over near terms, all scored with the field's largest df."""
    cands = fuzzy_candidates(index, word, max_edits, max_terms, fields)
    blended = cands.groupBy("field").agg(F.max("df").alias("_df")).join(_field_stats(index), "field")
    blended = blended.select("field", "avgdl", idf(F.col("n_docs"), F.col("_df")).alias("idf"))
    p = index.postings.join(cands.select("field", "term", "weight"), ["field", "term"])
    p = p.join(F.broadcast(blended), "field")
    scored = p.select(
        "doc_id", "field", (F.col("weight") * bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))).alias("s")
    )
    return scored.groupBy("doc_id", "field").agg(F.sum("s").alias("score"))


def match_all(index: SearchIndex) -> DataFrame:
    """Every document, score 1."""
    return index.docs.select("doc_id", F.lit(None).cast("string").alias("field"), F.lit(1.0).alias("score"))


# Scores are compared at this many decimals when ranking, so that documents
# with equal scores tie whatever order their field scores were added in.
RANK_DECIMALS = 9


def rank_score(col: str = "score") -> Column:
    return F.round(F.col(col), RANK_DECIMALS)


def top_k(doc_scores: DataFrame, k: int = 10) -> DataFrame:
    """Best scores first, ties to the lower doc_id; rank from 1."""
    order = [rank_score().desc(), F.col("doc_id").asc()]
    top = doc_scores.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score")


def hit_count(doc_scores: DataFrame) -> DataFrame:
    return doc_scores.agg(F.count(F.lit(1)).alias("hits"))


def fetch_hits(top: DataFrame, docs: DataFrame, cols: tuple[str, ...] = ("name", "description"), decimals: int = 4) -> DataFrame:
    """Stored columns of the top hits ('N/A' when NULL or ''), score rounded half up."""
    stored = docs.select("doc_id", *cols)
    # ``top`` holds at most k rows.
    joined = stored.join(F.broadcast(top), "doc_id", "inner")
    shown = [F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("N/A")).alias(c) for c in cols]
    return joined.select("rank", "doc_id", *shown, F.round("score", decimals).alias("score")).orderBy("rank")


def _empty_hits(index: SearchIndex) -> DataFrame:
    """No hits, with the hits schema (a query without any scoring word)."""
    spark = index.postings.sparkSession
    return spark.createDataFrame([], "doc_id bigint, field string, score double")


def _equals(word: str):
    def same(x: Column) -> Column:
        return x == F.lit(word)

    return same


def scan_match_terms(fields: DataFrame, terms: list[str], store=None) -> DataFrame:
    """Any-word BM25 per (doc_id, field) straight from field entries, without an index.

    One tokenization pass yields each entry's length and the frequency of every
    query term; that narrow table is optionally materialized by ``store`` (a
    function DataFrame -> DataFrame) and then gives both the field statistics
    and the scores.  Used for one-off searches where building postings for
    every term would be wasted work.
    """
    words = sorted(set(terms))
    counts = Counter(terms)
    toks = fields.select("doc_id", "field", tokens(F.col("value")).alias("_t"))
    narrow = toks.select(
        "doc_id",
        "field",
        F.size("_t").cast("int").alias("dl"),
        F.array(*[F.size(F.filter("_t", _equals(w))).cast("int") for w in words]).alias("tfs"),
    ).filter(F.col("dl") > 0)
    if store is not None:
        narrow = store(narrow)
    stats = narrow.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("dl").alias("avgdl"),
        *[F.count_if(F.col("tfs")[i] > 0).alias(f"_df{i}") for i in range(len(words))],
    )
    # One row per field: bounded by the record schema.
    scored = narrow.join(F.broadcast(stats), "field")
    total: Column = F.lit(0.0)
    for i, w in enumerate(words):
        tf = F.col("tfs")[i]
        part = bm25(idf(F.col("n_docs"), F.col(f"_df{i}")), tf, F.col("dl"), F.col("avgdl")) * F.lit(float(counts[w]))
        total = total + F.when(tf > 0, part).otherwise(F.lit(0.0))
    any_hit = F.exists("tfs", lambda x: x > 0)
    return scored.filter(any_hit).select("doc_id", "field", total.alias("score"))


def match_field(index: SearchIndex, field: str, terms: list[str]) -> DataFrame:
    """A query restricted to one field (``name:marsh``), counted once."""
    return match_terms(index, terms, fields=[field])


def match_near(index: SearchIndex, words: list[str], slop: int, fields: list[str] | None = None) -> DataFrame:
    """Words within ``slop`` position moves (``"jazz poet"~2``)."""
    return match_phrase(index, words, fields, slop=slop)


def search(
    spark: SparkSession,
    index: SearchIndex,
    text: str,
    k: int = 10,
    fields: list[str] | None = None,
    cols: tuple[str, ...] = ("name", "description"),
) -> DataFrame:
    """Any-word search of ``text`` over all (or the given) fields: top k with stored columns."""
    hits = match_terms(index, analyze(spark, text), fields)
    return fetch_hits(top_k(across_fields(hits), k), index.docs, cols)
