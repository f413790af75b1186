"""Toxic language found through a fuzzy lexicon and judged by its context.

The lexicon is learned from labelled texts.  Its trie is intersected with the Levenshtein
automaton of each term into one deterministic automaton, which reads every distinct word
once and tells whether it is a term or a misspelling of one.  Hits inside quotation marks
are counted apart, so that reporting an insult weighs less than using it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import Shared, fold, slices, split_words, table, texts, written

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…"
OPENING, CLOSING = r"^[(\[]*[\"'«“„‘]", r"[\"'»”’][)\].,;:!?]*$"
#: Terms this short are matched exactly, as one edit leads to too many other words.
EXACT_BELOW = 5
#: Words on either side of a hit that may hold the quotation marks around it.
WINDOW = 8
#: Words up to this length are read all at once.
BRIEF = 32
FEATURES = ("hits", "misspelt", "density", "quoted", "strength")


class FuzzyLexicon:
    """Automaton of all words within one edit of a term: insertion, deletion or replacement.

    A term that ends in ``*`` is a stem: it stands for every word that begins with it exactly.
    """

    def __init__(self, weights: dict[str, float], harmless: frozenset[str] = frozenset()):
        self.weights, self.harmless = weights, harmless
        self.letters = {c: k + 1 for k, c in enumerate(sorted({c for term in weights for c in term.rstrip("*")}))}
        # Words are read up to here; one that is cut off is too long for any whole term.
        self.longest = max(map(len, weights), default=0) + 2
        trie: list[dict[str, int]] = [{}]
        ends: dict[int, str] = {}
        fuzzy = [False]
        for term in sorted(weights):
            node = 0
            for char in term.rstrip("*"):
                if char not in trie[node]:
                    trie[node][char] = len(trie)
                    trie.append({})
                    fuzzy.append(False)
                node = trie[node][char]
                fuzzy[node] |= len(term) >= EXACT_BELOW and term[-1] != "*"
            ends[node] = term
        fuzzy[0] = any(fuzzy)
        self._determinize(trie, ends, fuzzy)

    def _determinize(self, trie: list[dict[str, int]], ends: dict[int, str], fuzzy: list[bool]) -> None:
        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            # A letter of the term may be missing from the word.
            skipped = {(child, 1) for node, edits in states if not edits for child in trie[node].values() if fuzzy[child]}
            every = states | skipped
            return frozenset(s for s in every if not (s[1] and (s[0], 0) in every))

        start = closed({(0, 0)})
        numbers, queue, rows, value, exact = {frozenset(): 0, start: 1}, [frozenset(), start], [], [], []
        for states in queue:
            best = (0.0, False)
            for node, edits in states:
                if node in ends and (not edits or len(ends[node]) >= EXACT_BELOW and ends[node][-1] != "*"):
                    best = max(best, (self.weights[ends[node]], not edits), key=lambda b: (b[1], b[0]))
            value.append(best[0])
            exact.append(best[1])
            changed = {s for node, edits in states if not edits for s in [*((c, 1) for c in trie[node].values()), (node, 1)] if fuzzy[s[0]]}
            begun = {(node, 0) for node, edits in states if not edits and ends.get(node, "").endswith("*")}
            row = []
            for char in [None, *self.letters]:
                after = closed(changed | begun | {(trie[node][char], edits) for node, edits in states if char in trie[node]})
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.moves, self.value, self.exact = np.array(rows, np.int32), np.array(value), np.array(exact)

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The weight of the term each word stands for, 0 if none, and whether it is spelt exactly."""
        weight, exact = np.zeros(len(words)), np.zeros(len(words), bool)
        read = [k for k, w in enumerate(words) if w and w not in self.harmless]
        brief = [k for k in read if len(words[k]) <= BRIEF]
        rest = [k for k in read if len(words[k]) > BRIEF]
        # Long words are rare; a few at a time take little room however long a term is.
        for places in (brief, *(rest[k : k + 256] for k in range(0, len(rest), 256))):
            if places:
                weight[places], exact[places] = self._read([words[k] for k in places])
        return weight, exact

    def _read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Weights and exactness of some words, read letter by letter side by side."""
        width = min(self.longest, max(map(len, words)))
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), -1)
        known = np.array([0, *map(ord, self.letters)], np.uint32)
        place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        symbols = np.where(known[place] == codes, place, 0)
        state = np.ones(len(words), np.int32)
        for column in range(codes.shape[1]):
            live = codes[:, column] > 0
            state[live] = self.moves[state[live], symbols[live, column]]
        return self.value[state], self.exact[state]


def _terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, characters=PUNCTUATION))


def word_contexts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): how many different words precede each word in toxic and in clean texts.

    Counting contexts instead of texts keeps copies of one text from counting again.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = split_words(texts(batch["text"]))
            terms = _terms(words).dictionary_encode()
            code = terms.indices.to_numpy().astype(np.int64)
            toxic = np.repeat(batch["label"].to_numpy(zero_copy_only=False).astype(np.int64), counts)
            before = np.concatenate(([-1], code[:-1])) + 1
            size = len(terms.dictionary) + 1
            seen = np.unique((code * size + before) * 2 + toxic)
            names = pa.concat_arrays([pa.array([""]), terms.dictionary])
            yield pa.RecordBatch.from_pydict(
                {
                    "word": terms.dictionary.take(pa.array(seen // 2 // size)),
                    "before": names.take(pa.array(seen // 2 % size)),
                    "toxic": pa.array((seen % 2).astype(np.int32)),
                }
            )

    found = labelled.select("text", "label").mapInArrow(pairs, "word string, before string, toxic int")
    contexts = found.groupBy("word", F.xxhash64("before").alias("before")).agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("low"))
    return contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("low")).alias("clean"))


def learn_lexicon(labelled: DataFrame, least: int = 8, ratio: float = 30.0) -> FuzzyLexicon:
    """The words most typical of toxic texts, weighted by the logarithm of how typical they are.

    Terms are words and, for words that occur in many forms, the stems of several such words.
    A term needs ``least`` different contexts in toxic texts and must be ``ratio`` times as
    common there as in clean ones.  All such terms are taken; ``labelled`` bounds their number.
    """
    contexts = written(word_contexts(labelled), "contexts").where("word <> ''")
    toxic, clean = contexts.agg(F.sum("toxic"), F.sum("clean")).first()
    shorter = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))
    stems = contexts.where((F.length("word") >= 4) & (F.col("toxic") > 0)).select(F.explode(shorter).alias("stem"), "word")
    stems = stems.groupBy("stem").agg(F.count("*").alias("forms")).where("forms >= 3").select("stem")
    stemmed = contexts.where(F.length("word") >= 4).select(F.explode(shorter).alias("stem"), "toxic", "clean").join(stems, "stem")
    candidates = contexts.union(stemmed.groupBy("stem").agg(F.sum("toxic"), F.sum("clean")))
    odds = (F.col("toxic") + 0.1) / (F.col("clean") + 0.1) * float(clean or 1) / float(toxic or 1)
    typical = candidates.withColumn("odds", odds).where((F.col("toxic") >= least) & (F.col("odds") >= ratio))
    chosen = typical.select("word", "odds").collect()
    weights = {r["word"]: float(np.log(r["odds"])) for r in chosen}
    # A term that a chosen stem covers adds nothing.
    covered = lambda term: any(term[:n] + "*" in weights for n in range(4, len(term.rstrip("*")) + (term[-1] != "*")))
    lexicon = FuzzyLexicon({term: weight for term, weight in weights.items() if not covered(term)})
    # Ordinary words that happen to lie one edit from a term are no misspellings of it.
    ordinary = contexts.where((F.col("clean") > 0) & (F.length("word") <= lexicon.longest)).select("word")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, exact = lexicon.match(batch["word"].to_numpy(zero_copy_only=False).tolist())
            yield batch.filter(pa.array((weight > 0) & ~exact))

    harmless = ordinary.mapInArrow(near, "word string").collect()
    lexicon.harmless = frozenset(r["word"] for r in harmless)
    return lexicon


def toxic_features(rows: DataFrame, lexicon: FuzzyLexicon) -> DataFrame:
    """``rows``, which have a column text, with the FEATURES of the whole text instead of it."""
    shared = Shared(rows.sparkSession, lexicon)
    kept = [name for name in rows.columns if name != "text"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = split_words(texts(batch["text"]))
            coded = words.dictionary_encode()
            weight, exact = shared.value.match(_terms(coded.dictionary).to_numpy(zero_copy_only=False).tolist())
            order = coded.indices.to_numpy()
            hit = np.nonzero(weight[order])[0]
            owner = np.repeat(np.arange(len(counts)), counts)
            first = np.concatenate(([0], np.cumsum(counts)))
            marks = lambda pattern: np.concatenate(
                ([0], np.cumsum(pc.match_substring_regex(coded.dictionary, pattern).to_numpy(zero_copy_only=False)[order]))
            )
            opened, closed = marks(OPENING), marks(CLOSING)
            mine = owner[hit]
            low, high = np.maximum(hit - WINDOW, first[mine]), np.minimum(hit + WINDOW + 1, first[mine + 1])
            quoted = (opened[hit + 1] > opened[low]) & (closed[high] > closed[hit])
            total = lambda values: np.bincount(mine, weights=values, minlength=len(counts))
            strength = np.zeros(len(counts))
            np.maximum.at(strength, mine, np.where(quoted, 0.5, 1.0) * weight[order[hit]])
            features = (
                np.log1p(total(~quoted & exact[order[hit]])),
                np.log1p(total(~quoted & ~exact[order[hit]])),
                total(~quoted) / np.maximum(counts, 20),
                np.log1p(total(quoted)),
                strength,
            )
            columns = {name: batch[name] for name in kept}
            yield pa.RecordBatch.from_pydict(columns | {n: pa.array(f.astype(np.float64)) for n, f in zip(FEATURES, features)})

    types = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in kept]
    return rows.mapInArrow(measured, ", ".join([*types, *(f"{name} double" for name in FEATURES)]))


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """(doc_id, score) of each row of ``documents``, learned from ``labels`` (doc_id, label).

    At most ``sample`` labels are used, chosen by the hash of their ids.  Scores lie between
    0 and 1; texts without hits, empty and null ones included, get the lowest score.
    Without labels of both kinds every score is 0.
    """
    taken = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = written(documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "label"), "labelled")
    kinds = labelled.agg(F.count_distinct("label")).first()[0]
    if kinds < 2:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    lexicon = learn_lexicon(labelled)
    known = written(toxic_features(labelled, lexicon), "features")
    vectors = known.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors)
    log_odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        log_odds = log_odds + F.col(name) * float(weight)
    return toxic_features(documents.select("doc_id", "text"), lexicon).select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(table(spark, tables_dir, "documents"), labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
