"""Evaluating parsed queries against index tables, for many queries at once.

Input is a table of parsed nodes (see ``functions.query_syntax``) keyed by
``qkey``.  Queries with unqualified clauses are evaluated once per search field
(that field being their default field) and the per-field scores add up, as a
search over all fields does; queries whose clauses all name a field, or match
everything, are evaluated once.

Each kind of leaf becomes one join against the index:
  term      postings of the analyzed words (BM25, any word)
  phrase    postings of every word, positions compared per document field
  wildcard  terms blocked on their first or last characters, then LIKE
  regex     terms blocked on a literal prefix when there is one, then RLIKE
  fuzzy     terms whose beginning shares a deletion key with the word's (exact for <= 2 edits)
  range     terms bucketed by first character, then compared
  all       every document
Clauses that queries share are answered once.  Boolean nodes are then combined
bottom-up, one level of nesting at a time, for the documents that can be among
the best of a query (see ``contenders``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiroster.functions.text import typing_distance
from wikiroster.operators import search as S
from wikiroster.operators.index import SearchIndex

# Fuzzy clauses find their candidates by this many leading characters.
FUZZY_PREFIX = 16

HIT_COLUMNS = ["qkey", "ctx", "node", "doc_id", "score"]
#: What a clause asks for, wherever it stands in a query.
CLAUSE_COLUMNS = ["kind", "field", "terms", "pattern", "slop", "edits", "lo", "hi", "inc_lo", "inc_hi", "like", "pieces"]
#: Characters of a pattern's literal text, at most, by which it finds its terms.
_BLOCK = 6
#: Clauses that one task compares with terms.
CLAUSES = 2000
#: Clauses of a query, or of those a document matches, that are taken in pairs.
MANY = 100


def query_nodes(parsed: DataFrame) -> DataFrame:
    """(qkey, node fields...) from a table of (qkey, parsed)."""
    return parsed.filter(F.col("parsed.error").isNull()).select("qkey", F.inline("parsed.nodes"))


def with_contexts(nodes: DataFrame, fields: list[str]) -> DataFrame:
    """Adds ``ctx`` (the default field of an evaluation) and ``fld`` (the field a leaf searches)."""
    leaf = (F.col("kind") != "bool") & (F.col("kind") != "all")
    per_query = nodes.groupBy("qkey").agg(F.max((leaf & F.col("field").isNull()).cast("int")).alias("_has_default"))
    ctxs = per_query.select(
        "qkey",
        F.explode(
            F.when(F.col("_has_default") == 1, F.array(*[F.lit(f) for f in fields])).otherwise(F.array(F.lit("")))
        ).alias("ctx"),
    )
    out = nodes.join(ctxs, "qkey")
    return out.withColumn("fld", F.coalesce(F.col("field"), F.col("ctx")))


def _stats(index: SearchIndex) -> DataFrame:
    fs = F.broadcast(index.field_stats.select("field", "n_docs", "avgdl"))
    return index.terms.join(fs, "field").select(
        "field", "term", "df", "avgdl", S.idf(F.col("n_docs"), F.col("df")).alias("idf")
    )


def term_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "term").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", F.explode("terms").alias("term")
    )
    q = q.groupBy("qkey", "ctx", "node", "field", "boost", "term").agg(F.count(F.lit(1)).alias("qtf"))
    p = index.postings.join(q.select("field", "term").distinct(), ["field", "term"], "left_semi")
    scored = p.join(_stats(index), ["field", "term"]).select(
        "field", "term", "doc_id", S.bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl")).alias("bm25")
    )
    return (
        scored.join(q, ["field", "term"])
        .groupBy("qkey", "ctx", "node", "doc_id")
        .agg(F.sum(F.col("bm25") * F.col("qtf") * F.col("boost")).alias("score"))
    )


def _exact_phrase_tf(words: Column) -> Column:
    first = F.element_at(words, 1)["s"]
    rest = F.slice(words, 2, F.size(words) - 1)
    return F.size(F.filter(first, lambda p: F.forall(rest, lambda w: F.array_contains(w["s"], p)))).cast("double")


def _sloppy_phrase_tf(words: Column, slop: Column) -> Column:
    first = F.element_at(words, 1)["s"]
    rest = F.slice(words, 2, F.size(words) - 1)

    everywhere = F.flatten(F.transform(words, lambda w: w["s"]))

    def best(p: Column) -> Column:
        return S.narrowest_window(p, everywhere, rest, slop)

    return F.aggregate(
        first, F.lit(0.0), lambda acc, p: acc + F.coalesce(F.lit(1.0) / (F.lit(1.0) + best(p).cast("double")), F.lit(0.0))
    )


def phrase_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "phrase").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", "slop",
        F.size("terms").alias("n_words"), F.posexplode("terms").alias("i", "term"),
    )
    idf = (
        q.join(_stats(index), ["field", "term"])
        .groupBy("qkey", "ctx", "node")
        .agg(F.sum("idf").alias("idf"), F.count(F.lit(1)).alias("_known"))
    )
    p = index.postings.join(q.select("field", "term").distinct(), ["field", "term"], "left_semi")
    occ = p.join(q, ["field", "term"]).select(
        "qkey", "ctx", "node", "field", "doc_id", "dl", "slop", "n_words", "boost",
        F.struct(F.col("i").cast("int").alias("i"), F.transform("positions", lambda x: x - F.col("i")).alias("s")).alias("w"),
    )
    per_doc = occ.groupBy("qkey", "ctx", "node", "field", "doc_id", "dl", "slop", "n_words", "boost").agg(
        F.array_sort(F.collect_list("w")).alias("words")
    ).filter(F.size("words") == F.col("n_words"))
    tf = F.when(F.col("slop") == 0, _exact_phrase_tf(F.col("words"))).otherwise(
        _sloppy_phrase_tf(F.col("words"), F.col("slop"))
    )
    fs = F.broadcast(index.field_stats.select("field", "avgdl"))
    scored = per_doc.withColumn("tf", tf).filter(F.col("tf") > 0).join(fs, "field").join(idf, ["qkey", "ctx", "node"])
    return scored.select(
        "qkey", "ctx", "node", "doc_id",
        (S.bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl")) * F.col("boost")).alias("score"),
    )


def spread(rows: DataFrame, size: int) -> DataFrame:
    """The same rows, about ``size`` in each task: few bytes can be much work, and Spark joins tasks by their bytes."""
    return rows.repartition(rows.count() // size + 1)


def _block_keys(term: Column, side: str, length: int) -> Column:
    """The keys (side, kl, k) of one kind under which a term is found."""
    if side == "p":
        keys = F.array(F.substring(term, 1, length))
    elif side == "s":
        keys = F.array(F.substring(term, -length, length))
    else:
        starts = F.sequence(F.lit(1), F.greatest(F.length(term) - F.lit(length - 1), F.lit(1)))
        keys = F.array_distinct(F.transform(starts, lambda i: F.substring(term, i, F.lit(length))))
    kind = F.transform(keys, lambda k: F.struct(F.lit(side).alias("side"), F.lit(length).alias("kl"), k.alias("k")))
    return F.when(F.length(term) >= length, kind).otherwise(F.slice(kind, 1, 0))


def _matched_terms_blocked(index: SearchIndex, q: DataFrame, cond) -> DataFrame:
    """(leaf columns..., term) for leaves q with a literal ``block`` and its ``side``.

    A leaf joins only the terms sharing its block: the first (side 'p') or last
    (side 's') characters of the term, or a substring anywhere (side 'i'), up to
    six characters.  Only a pattern without any literal character compares
    against every term of its field, which is what it asks for.
    """
    terms = index.terms.select("field", "term")
    kl = F.least(F.length("block"), F.lit(_BLOCK))
    key = F.when(F.col("side") == "s", F.substring(F.col("block"), -kl, kl)).otherwise(
        F.substring(F.col("block"), F.lit(1), kl)
    )
    keyed = q.filter(F.length("block") > 0).withColumn("kl", kl.cast("int")).withColumn("k", key)
    # Which kinds of key this batch of clauses uses: at most 3 sides x 6 lengths.
    used = sorted((r["side"], r["kl"]) for r in keyed.select("side", "kl").distinct().collect())
    cols = [*q.columns, "term"]
    b = q.filter(F.length("block") == 0).join(terms, "field").filter(cond).select(*cols)
    if not used:
        return b
    keys = F.flatten(F.array(*[_block_keys(F.col("term"), side, length) for side, length in used]))
    # The outer form keeps Spark from building the keys twice.
    blocked_terms = terms.select("field", "term", F.inline_outer(keys))
    return keyed.join(blocked_terms, ["field", "side", "kl", "k"]).filter(cond).select(*cols).unionByName(b)


def _longest(pieces: Column) -> Column:
    ranked = F.array_sort(F.transform(pieces, lambda x: F.struct((-F.length(x)).alias("l"), x.alias("s"))))
    return F.coalesce(F.try_element_at(ranked, F.lit(1))["s"], F.lit(""))


def _constant_leaf_hits(index: SearchIndex, matched: DataFrame) -> DataFrame:
    """One hit (score = boost) per leaf and document holding any matched term in the leaf's field."""
    m = matched.select("qkey", "ctx", "node", "field", "term", "boost").distinct()
    p = index.postings.join(m.select("field", "term").distinct(), ["field", "term"], "left_semi")
    return (
        p.select("field", "term", "doc_id")
        .join(m, ["field", "term"])
        .groupBy("qkey", "ctx", "node", "doc_id")
        .agg(F.max("boost").alias("score"))
    )


def wildcard_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "wildcard").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", "like",
        F.try_element_at("pieces", F.lit(1)).alias("_pre"), F.try_element_at("pieces", F.lit(-1)).alias("_suf"), _longest(F.col("pieces")).alias("_inf"),
    )
    # The longer end is shared by fewer terms.
    longer = F.length("_pre") >= F.length("_suf")
    side = F.when(F.greatest(F.length("_pre"), F.length("_suf")) == 0, "i").when(longer, "p").otherwise("s")
    block = F.when(side == "i", F.col("_inf")).when(longer, F.col("_pre")).otherwise(F.col("_suf"))
    q = q.withColumn("side", side).withColumn("block", block)
    matched = _matched_terms_blocked(index, q.drop("_pre", "_suf", "_inf"), F.like(F.col("term"), F.col("like")))
    return _constant_leaf_hits(index, matched)


def regex_literal(pattern: Column) -> Column:
    """A literal run every match must contain, or '' when none is certain.

    Bracket classes and groups are set aside, a character followed by '?', '*'
    or '{' is optional, and any alternation means no certain literal.
    """
    flat = F.regexp_replace(pattern, r"\\[dDsSwW]", "#")
    flat = F.regexp_replace(flat, r"\[[^\]]*\]", "#")
    for _ in range(3):
        flat = F.regexp_replace(flat, r"\([^()]*\)[?*+]?(\{[^}]*\})?", "#")
    flat = F.regexp_replace(flat, r".[?*]|.\{[^}]*\}", "#")
    pieces = F.split(flat, r"[^\p{L}\p{N}_' ]+")
    return F.when(pattern.contains("|") | pattern.contains("("), F.lit("")).otherwise(_longest(pieces))


def regex_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "regex").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", "pattern"
    )
    q = q.withColumn("block", regex_literal(F.col("pattern"))).withColumn("side", F.lit("i"))
    q = q.withColumn("rx", F.concat(F.lit("^(?:"), F.col("pattern"), F.lit(")$")))
    matched = _matched_terms_blocked(index, q, F.regexp_like(F.col("term"), F.col("rx")))
    return _constant_leaf_hits(index, matched)


def range_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "range").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", "lo", "hi", "inc_lo", "inc_hi"
    )
    terms = index.terms.select("field", "term", F.substring("term", 1, 1).alias("bucket"))
    buckets = terms.select("field", "bucket").distinct()
    lo_b = F.substring("lo", 1, 1)
    hi_b = F.substring("hi", 1, 1)
    # The distinct first characters of a field are a small table.
    qb = q.join(F.broadcast(buckets), "field").filter(
        (F.col("lo").isNull() | (F.col("bucket") >= lo_b)) & (F.col("hi").isNull() | (F.col("bucket") <= hi_b))
    )
    t = F.col("term")
    cond = (
        (F.col("lo").isNull() | F.when(F.col("inc_lo"), t >= F.col("lo")).otherwise(t > F.col("lo")))
        & (F.col("hi").isNull() | F.when(F.col("inc_hi"), t <= F.col("hi")).otherwise(t < F.col("hi")))
    )
    matched = qb.join(terms, ["field", "bucket"]).filter(cond)
    return _constant_leaf_hits(index, matched)


def fuzzy_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "fuzzy").select(
        "qkey", "ctx", "node", F.col("fld").alias("field"), "boost", "pattern", "edits"
    )
    lengths = q.select(
        "field", F.explode(F.sequence(F.length("pattern") - F.col("edits"), F.length("pattern") + F.col("edits"))).alias("len")
    ).distinct()
    # At most one row per field and term length.
    terms = index.terms.select("field", "term", "df", F.length("term").alias("len")).join(
        F.broadcast(lengths), ["field", "len"], "left_semi"
    )
    # Deletion keys only as deep as the largest edit distance asked for (0 to 2).
    depth = q.agg(F.max("edits").alias("m")).first()["m"] or 0
    keyed_terms = terms.select(
        "field", "term", "df", F.explode_outer(term_deletions(F.substring("term", 1, FUZZY_PREFIX), int(depth))).alias("key")
    )
    keyed_q = q.select("*", F.explode_outer(term_deletions(F.substring("pattern", 1, FUZZY_PREFIX), int(depth))).alias("key"))
    pairs = keyed_q.join(keyed_terms, ["field", "key"]).drop("key").dropDuplicates(["qkey", "ctx", "node", "term"])
    cands = pairs.withColumn("distance", typing_distance(F.col("pattern"), F.col("term"))).filter(F.col("distance") <= F.col("edits"))
    cands = cands.withColumn(
        "weight", F.lit(1.0) - F.col("distance") / F.least(F.length("pattern"), F.length("term")).cast("double")
    ).filter(F.col("weight") > 0)
    w = Window.partitionBy("qkey", "ctx", "node").orderBy(F.col("weight").desc(), F.col("term"))
    kept = cands.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 50)
    blended = kept.groupBy("qkey", "ctx", "node", "field").agg(F.max("df").alias("_df")).join(
        F.broadcast(index.field_stats.select("field", "n_docs", "avgdl")), "field"
    ).select("qkey", "ctx", "node", "avgdl", S.idf(F.col("n_docs"), F.col("_df")).alias("idf"))
    p = index.postings.join(kept.select("field", "term").distinct(), ["field", "term"], "left_semi")
    scored = p.join(kept.select("qkey", "ctx", "node", "field", "term", "weight", "boost"), ["field", "term"]).join(
        blended, ["qkey", "ctx", "node"]
    )
    return scored.groupBy("qkey", "ctx", "node", "doc_id").agg(
        F.sum(F.col("weight") * F.col("boost") * S.bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl"))).alias("score")
    )


def term_deletions(term: Column, depth: int = 2) -> Column:
    """The term and every string made from it by deleting up to ``depth`` (0-2) characters."""

    def cut(s: Column, i: Column) -> Column:
        return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))

    if depth <= 0:
        return F.array(term)
    ones = F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: cut(term, i))
    if depth == 1:
        return F.array_distinct(F.concat(F.array(term), ones))
    twos = F.flatten(
        F.transform(ones, lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda j: cut(s, j)))
    )
    return F.array_distinct(F.concat(F.array(term), ones, twos))


def all_hits(index: SearchIndex, leaves: DataFrame) -> DataFrame:
    q = leaves.filter(F.col("kind") == "all").select("qkey", "ctx", "node", "boost", F.lit(0).alias("_k"))
    docs = index.docs.select("doc_id", F.lit(0).alias("_k"))
    # Match-all returns every document for each such clause: the result itself is that product.
    return q.join(docs, "_k").select("qkey", "ctx", "node", "doc_id", F.col("boost").alias("score"))


def leaf_hits(index: SearchIndex, nodes_ctx: DataFrame) -> DataFrame:
    leaves = nodes_ctx.filter(F.col("kind") != "bool")
    parts = [
        term_hits(index, leaves),
        phrase_hits(index, leaves),
        wildcard_hits(index, leaves),
        regex_hits(index, leaves),
        range_hits(index, leaves),
        fuzzy_hits(index, leaves),
        all_hits(index, leaves),
    ]
    out = parts[0].select(*HIT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*HIT_COLUMNS))
    return out


def combine(nodes_ctx: DataFrame, leaves: DataFrame, max_depth: int) -> DataFrame:
    """Root hits (qkey, ctx, doc_id, score) from leaf hits, one nesting level at a time."""
    meta = nodes_ctx.select("qkey", "ctx", "node", "parent", "depth", "occur", "kind", "boost")
    kids = meta.groupBy("qkey", "ctx", "parent").agg(
        F.count_if(F.col("occur") == "must").alias("n_must")
    ).withColumnRenamed("parent", "node")
    bools = meta.filter(F.col("kind") == "bool").join(kids, ["qkey", "ctx", "node"], "left").select(
        "qkey", "ctx", "node", F.coalesce("n_must", F.lit(0)).alias("n_must"), F.col("boost").alias("pboost")
    )
    child_meta = meta.select("qkey", "ctx", "node", "parent", "depth", "occur")
    hits = leaves.join(child_meta, ["qkey", "ctx", "node"])
    computed = None
    for depth in range(max_depth, 0, -1):
        level = hits.filter(F.col("depth") == depth)
        if computed is not None:
            level = level.unionByName(computed.join(child_meta, ["qkey", "ctx", "node"]).filter(F.col("depth") == depth))
        agg = level.groupBy("qkey", "ctx", "parent", "doc_id").agg(
            F.sum(F.when(F.col("occur") != "must_not", F.col("score")).otherwise(F.lit(0.0))).alias("score"),
            F.count_if(F.col("occur") == "must").alias("_must"),
            F.count_if(F.col("occur") == "must_not").alias("_not"),
            F.count_if(F.col("occur") != "must_not").alias("_pos"),
        ).withColumnRenamed("parent", "node")
        matched = agg.join(bools, ["qkey", "ctx", "node"]).filter(
            (F.col("_must") == F.col("n_must")) & (F.col("_not") == 0) & (F.col("_pos") > 0)
        )
        computed = matched.select("qkey", "ctx", "node", "doc_id", (F.col("score") * F.col("pboost")).alias("score"))
    if computed is None:
        return leaves.sparkSession.createDataFrame([], "qkey string, ctx string, doc_id bigint, score double")
    return computed.filter(F.col("node") == 0).select("qkey", "ctx", "doc_id", "score")


def same_clauses(asked: DataFrame) -> DataFrame:
    """(qkey, lead): the smallest query with the same set of clauses, from the clauses of each query (qkey, clause)."""
    sets = asked.groupBy("qkey").agg(F.array_sort(F.collect_set("clause")).alias("_set"))
    return sets.join(sets.groupBy("_set").agg(F.min("qkey").alias("lead")), "_set").select("qkey", "lead")


def clause_pairs(sets: DataFrame, owner: str) -> DataFrame:
    """(owner, a, b): every two clauses of the same owner, the smaller one first."""
    lists = sets.groupBy(owner).agg(F.array_sort(F.collect_set("clause")).alias("_all")).filter(F.size("_all") > 1)
    firsts = lists.select(owner, "_all", F.posexplode("_all").alias("_i", "a"))
    return firsts.select(owner, "a", F.explode(F.slice("_all", F.col("_i") + 2, F.size("_all"))).alias("b"))


def shared_documents(asked: DataFrame, hits: DataFrame) -> DataFrame:
    """(lead, doc_id, clauses): documents that match two or more clauses of a query, and how many they match.

    ``asked`` lists the distinct clauses of each query (lead, clause) and ``hits`` their documents (clause, doc_id).
    The pairs of clauses that a document matches meet the pairs that queries ask for.  A document so meets only
    queries it answers twice, and a common word's documents are not repeated for every query that holds it.
    Queries of many clauses, and documents that match many, would make too many pairs and are joined by clause.
    """
    long = asked.groupBy("lead").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > MANY).select("lead")
    short = asked.join(long, "lead", "left_anti")
    paired = short.join(short.groupBy("lead").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("lead"), "lead", "left_semi")
    found = hits.join(paired.select("clause").distinct(), "clause", "left_semi").select("clause", "doc_id")
    rich = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > MANY).select("doc_id")
    # A document that matches k clauses of a query meets it k * (k - 1) / 2 times.
    clauses = F.round((1 + F.sqrt(1 + 8 * F.count(F.lit(1)))) / 2).cast("long").alias("clauses")
    met = clause_pairs(found.join(rich, "doc_id", "left_anti"), "doc_id").join(clause_pairs(paired, "lead"), ["a", "b"])
    by_pair = met.groupBy("lead", "doc_id").agg(clauses)

    def by_clause(sets: DataFrame, documents: DataFrame) -> DataFrame:
        counted = sets.join(documents, "clause").groupBy("lead", "doc_id").agg(F.count(F.lit(1)).alias("clauses"))
        return counted.filter(F.col("clauses") > 1)

    of_rich = by_clause(paired, found.join(rich, "doc_id", "left_semi"))
    of_long = by_clause(asked.join(long, "lead", "left_semi"), hits.select("clause", "doc_id"))
    return by_pair.unionByName(of_rich).unionByName(of_long)


def _power(place: Column) -> Column:
    return F.floor(F.log2(place)).cast("int")


def placed(scores: DataFrame, deepest: DataFrame, key: str) -> DataFrame:
    """The first documents of each list ``key`` by score, as many as ``deepest`` (key, _deepest) says, with their ``place``."""
    order = Window.partitionBy(key).orderBy(S.rank_score().desc(), F.col("doc_id"))
    places = scores.join(deepest, key).withColumn("place", F.row_number().over(order))
    return places.filter(F.col("place") <= F.col("_deepest")).drop("_deepest").withColumn("power", _power(F.col("place")))


def first_places(readers: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """Each of ``readers`` (key, upto, ...) with the first ``upto`` documents of its list.

    Places meet readers by powers of two, so that a reader reads at most twice the places it needs.
    """
    powers = readers.withColumn("power", F.explode(F.sequence(F.lit(0), _power(F.col("upto")))))
    return powers.join(places, [key, "power"]).filter(F.col("place") <= F.col("upto"))


def contenders(asked: DataFrame, hits: DataFrame, best: int, store, whole: DataFrame | None = None) -> DataFrame:
    """(qkey, and the columns of ``hits``): all hits of the documents that can be among the ``best`` of a query.

    ``asked`` lists the clauses of each query (qkey, clause), and ``hits`` has one row (clause, doc_id, score) per
    clause and document.  These documents are the ones that match two clauses or more and, as the others rank
    the way their only clause ranks them, the first ``best`` of each clause that match no other one.  If m of a
    clause's documents match another, those are among its first ``best`` + m.  A common word is so ranked
    once, however many queries hold it.  Queries in ``whole`` (qkey) keep every document.
    """
    leads = store(same_clauses(asked), "same_clauses")
    sets = asked.join(leads.select(F.col("lead").alias("qkey")).distinct(), "qkey", "left_semi")
    sets = store(sets.select(F.col("qkey").alias("lead"), "clause").distinct(), "clause_sets")
    several = shared_documents(sets, hits)
    columns = ["lead", *hits.columns]
    several = store(several.select("lead", "doc_id").join(sets, "lead").join(hits, ["clause", "doc_id"]).select(*columns), "several")

    reach = sets.join(several.groupBy("lead", "clause").agg(F.count(F.lit(1)).alias("_m")), ["lead", "clause"], "left")
    reach = reach.withColumn("upto", F.coalesce("_m", F.lit(0)) + best)
    if whole is not None:
        every = leads.join(whole, "qkey", "left_semi").select("lead", F.lit(True).alias("_whole")).distinct()
        sizes = hits.groupBy("clause").agg(F.count(F.lit(1)).alias("n"))
        reach = reach.join(every, "lead", "left").join(sizes, "clause")
        reach = reach.withColumn("upto", F.when(F.col("_whole"), F.col("n")).otherwise(F.col("upto")))
    places = placed(hits, reach.groupBy("clause").agg(F.max("upto").alias("_deepest")), "clause")
    first = first_places(reach.select("lead", "clause", "upto"), places, "clause")
    first = first.join(several.select("lead", "doc_id").distinct(), ["lead", "doc_id"], "left_anti")
    return leads.join(several.unionByName(first.select(*columns)), "lead").drop("lead")


def clause_hits(index: SearchIndex, clauses: DataFrame, fields: list[str]) -> DataFrame:
    """(clause, doc_id, score, parts): the documents of each clause; ``parts`` are the scores by default field ('' if none)."""
    alone = clauses.select(F.col("clause").alias("qkey"), F.lit(0).alias("node"), F.lit(1.0).alias("boost"), *CLAUSE_COLUMNS)
    return leaf_hits(index, spread(with_contexts(alone, fields), CLAUSES)).groupBy(F.col("qkey").alias("clause"), "doc_id").agg(
        F.sum("score").alias("score"), F.collect_list(F.struct(F.col("ctx").alias("part"), F.col("score").alias("points"))).alias("parts")
    )


def evaluate(index: SearchIndex, parsed: DataFrame, fields: list[str], store, best: int | None = None) -> DataFrame:
    """(qkey, doc_id, score) for every matching document of every parsed query.

    With ``best``, documents that cannot be among the best so many of their query may be missing.
    ``store`` materializes a table under a name (a function (DataFrame, name) -> DataFrame).
    """
    said = F.when(F.col("kind") != "bool", F.to_json(F.struct(*CLAUSE_COLUMNS)))
    nodes = query_nodes(parsed).withColumn("said", said)
    distinct = nodes.filter(F.col("said").isNotNull()).dropDuplicates(["said"])
    clauses = store(distinct.select("said", *CLAUSE_COLUMNS, F.monotonically_increasing_id().alias("clause")), "clauses")
    nodes = store(with_contexts(nodes.join(clauses.select("said", "clause"), "said", "left").drop("said"), fields), "nodes")
    hits = store(clause_hits(index, clauses, fields), "clause_hits")
    by_default = F.col("field").isNull() & (F.col("kind") != "all")
    leaves = nodes.filter(F.col("clause").isNotNull()).select(
        "qkey", "ctx", "node", "clause", "boost", F.when(by_default, F.col("ctx")).otherwise("").alias("part")
    )
    if best is None:
        found = leaves.select("qkey", "clause").distinct().join(hits, "clause")
    else:
        # Where a boost of 0 makes scores equal, documents do not rank as their clause ranks them.
        level = nodes.filter(F.col("boost") == 0).select("qkey").distinct()
        found = contenders(leaves.select("qkey", "clause").distinct(), hits, best, store, level)
    scored = found.select("qkey", "clause", "doc_id", F.inline("parts")).join(leaves, ["qkey", "clause", "part"])
    scored = store(scored.select("qkey", "ctx", "node", "doc_id", (F.col("points") * F.col("boost")).alias("score")), "leaf_hits")
    row = nodes.agg(F.max("depth").alias("d")).first()
    max_depth = int(row["d"]) if row and row["d"] is not None else 0
    root = combine(nodes, scored, max_depth)
    return root.groupBy("qkey", "doc_id").agg(F.sum("score").alias("score"))
