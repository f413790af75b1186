"""Any-word searches for many texts at once.

The words of a text are put in order, common ones first, and every beginning of that order is a set of words with its
own best documents.  Texts share their beginnings: for ``jazz singer pelfalby`` and ``jazz singer brekalby`` the
documents of ``jazz singer`` are found and ranked once, and each text then adds those of its rarest word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiroster.operators import search as S
from wikiroster.operators.query_eval import MANY, clause_pairs, first_places, placed

#: Sets that a text is built up in, at most; the last one adds all words that are left, its rarest.
STEPS = 8


@dataclass(frozen=True)
class WordSets:
    texts: DataFrame  # (qkey, set, n): the set of all words of a text, and how many documents these have in all
    chain: DataFrame  # (set, step, part): the sets that a set was built up in, the last one being itself
    words: DataFrame  # (set, clause, qtf, added): the words of a set; those that its step added
    shared: DataFrame  # (set, doc_id, score, again): documents with an added word and another; ``again``: words that did not find them first


def _beginnings(words: Column) -> Column:
    steps = F.sequence(F.lit(1), F.least(F.size(words), F.lit(STEPS)))
    return F.transform(steps, lambda i: F.when(i == STEPS, words).otherwise(F.slice(words, F.lit(1), i)))


def meeting_documents(words: DataFrame, hits: DataFrame) -> DataFrame:
    """(set, doc_id): documents with an added word of a set and another of its words.

    The pairs of words in a document meet the pairs that sets ask for.  Sets of many words, and documents
    with many, would make too many pairs and are joined by word.
    """
    sizes = words.groupBy("set").agg(F.count(F.lit(1)).alias("_n"))
    long = words.join(sizes.filter(F.col("_n") > MANY), "set", "left_semi")
    short = words.join(sizes.filter(F.col("_n").between(2, MANY)), "set", "left_semi")
    found = hits.join(short.select("clause").distinct(), "clause", "left_semi").select("clause", "doc_id")
    rich = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > MANY).select("doc_id")

    added = short.filter("added").select("set", F.col("clause").alias("_new"))
    two = added.join(short, "set").filter(F.col("clause") != F.col("_new"))
    asked = two.select("set", F.least("_new", "clause").alias("a"), F.greatest("_new", "clause").alias("b")).distinct()
    by_pair = clause_pairs(found.join(rich, "doc_id", "left_anti"), "doc_id").join(asked, ["a", "b"]).select("set", "doc_id").distinct()

    in_rich = found.join(rich, "doc_id", "left_semi")
    near = short.filter("added").join(in_rich, "clause").select("set", "doc_id").distinct()
    several = F.count(F.lit(1)).alias("_n")
    of_rich = near.join(short, "set").join(in_rich, ["clause", "doc_id"]).groupBy("set", "doc_id").agg(several).filter("_n > 1")
    of_long = long.join(hits, "clause").groupBy("set", "doc_id").agg(several, F.max("added").alias("_new")).filter("_n > 1 AND _new")
    return by_pair.unionByName(of_rich.select("set", "doc_id")).unionByName(of_long.select("set", "doc_id"))


def word_sets(words: DataFrame, hits: DataFrame, store) -> WordSets:
    """The sets of the words (qkey, clause, qtf) of texts, for words with documents in ``hits`` (clause, doc_id, score)."""
    known = words.join(hits.groupBy("clause").agg((-F.count(F.lit(1))).alias("less")), "clause")
    texts = known.groupBy("qkey").agg(F.array_sort(F.collect_list(F.struct("less", "clause", "qtf"))).alias("words"))
    texts = store(texts, "texts")
    sets = texts.select(F.explode(_beginnings(F.col("words"))).alias("words")).distinct()
    sets = store(sets.withColumn("set", F.monotonically_increasing_id()), "sets")
    chain = sets.select("set", F.posexplode(_beginnings(F.col("words"))).alias("step", "words"))
    chain = store(chain.join(sets.select("words", F.col("set").alias("part")), "words").select("set", "step", "part"), "chain")
    of_set = sets.select("set", F.least(F.size("words"), F.lit(STEPS)).alias("_steps"), F.posexplode("words").alias("_i", "_word"))
    of_set = store(of_set.select("set", "_word.clause", "_word.qtf", (F.col("_i") >= F.col("_steps") - 1).alias("added")), "set-words")
    new, old = F.count_if(F.col("added")), F.count_if(~F.col("added"))
    shared = meeting_documents(of_set, hits).join(of_set, "set").join(hits, ["clause", "doc_id"]).groupBy("set", "doc_id").agg(
        F.sum(F.col("score") * F.col("qtf")).alias("score"), (new - F.when(old == 0, 1).otherwise(0)).alias("again")
    )
    n = F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n - w["less"]).alias("n")
    return WordSets(texts.join(sets, "words").select("qkey", "set", n), chain, of_set, store(shared, "shared"))


def count_documents(sets: WordSets) -> DataFrame:
    """(qkey, hits): documents with any word of each text: those of each word, less the ones found before."""
    again = sets.shared.groupBy(F.col("set").alias("part")).agg(F.sum("again").alias("again"))
    less = sets.chain.join(again, "part").groupBy("set").agg(F.sum("again").alias("again"))
    return sets.texts.join(less, "set", "left").select("qkey", (F.col("n") - F.coalesce("again", F.lit(0))).alias("hits"))


def best_documents(sets: WordSets, hits: DataFrame, best: int, store) -> DataFrame:
    """(qkey, doc_id, score): the ``best`` documents of each text.

    A document of a set has an added word and another (``shared``), or only an added one, or none and is then ranked by
    the set before.  If m documents are shared, the first n of the other kinds are among the first n + m of their lists.
    """
    shared = sets.shared.select("set", "doc_id", "score")
    sizes = shared.groupBy(F.col("set").alias("part")).agg(F.count(F.lit(1)).alias("m"))
    path = sets.chain.join(sizes, "part", "left").fillna(0, ["m"])
    later = Window.partitionBy("set").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    path = path.withColumn("depth", F.coalesce(F.sum("m").over(later), F.lit(0)) + best)
    path = path.withColumn("before", F.lag("part").over(Window.partitionBy("set").orderBy("step")))
    # How deep a set is read by the sets built on it, and how deep it reads the lists it is made of.
    depths = path.groupBy(F.col("part").alias("set"), "step", "before").agg(F.max("depth").alias("depth"), F.max(F.col("m") + F.col("depth")).alias("upto"))
    depths = store(depths, "depths")

    alone = sets.words.filter("added").join(depths.select("set", "upto"), "set")
    lists = placed(hits, alone.groupBy("clause").agg(F.max("upto").alias("_deepest")), "clause")
    alone = first_places(alone, lists, "clause").select("set", "doc_id", (F.col("score") * F.col("qtf")).alias("score"))
    own = store(shared.unionByName(alone.join(shared, ["set", "doc_id"], "left_anti")), "own")

    last = depths.agg(F.max("step")).first()[0] or 0
    ranked = []
    for step in range(last + 1):
        here = depths.filter(F.col("step") == step)
        rows = own.join(here.select("set"), "set", "left_semi")
        if step:
            before = first_places(here.select(F.col("set").alias("_set"), F.col("before").alias("set"), "upto"), ranked[-1], "set")
            before = before.select(F.col("_set").alias("set"), "doc_id", "score")
            rows = rows.unionByName(before.join(shared, ["set", "doc_id"], "left_anti"))
        ranked.append(store(placed(rows, here.select("set", F.col("depth").alias("_deepest")), "set"), f"ranked-{step}"))
    every = reduce(DataFrame.unionByName, ranked).filter(F.col("place") <= best)
    return sets.texts.join(every, "set").select("qkey", "doc_id", "score")
