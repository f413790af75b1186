"""A hashed maximum-entropy language model of words, trained and applied over whole corpora.

The probability of a word is that of its class after the words before it, times that of
the word within its class.  Classes come from a softmax over hashed features: the last
word, the last two words together, and the second and third last words alone (skips).
Within a class only the word itself is a feature, so its weights are the logarithms of
smoothed counts.  Words beyond the broadcast vocabulary are looked up by a join, so the
vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import Shared, fold, slices, split_words, table, texts, written

#: Stands for the end of a text; no word holds white space.
END = "\n"
#: Words whose counts are broadcast; frequent words known to the features; endings shared by all others.
COMMON, NAMED, ENDINGS = 200_000, 4096, 4095
KEYS = 1 + NAMED + ENDINGS
CLASSES, CONTEXTS, PAIRS = 32, 64, 32_768
ROWS = 3 * KEYS + PAIRS
#: Where the rows of each kind of feature begin in the weight matrix.
STARTS = (0, KEYS, 2 * KEYS, 3 * KEYS)
BATCH = 16_384


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and the class of every word by its key.

    The key of a word is its own number if it is among the NAMED most frequent ones, and
    otherwise that of its last three letters.  Key 0 is the end of a text.
    """

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray | None = None

    def keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's key and its place among the common words, -1 if it is not one."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        endings = pc.utf8_slice_codeunits(words, -3, None).dictionary_encode()
        hashed = np.array([crc32(e.encode()) % ENDINGS for e in endings.dictionary.to_numpy(zero_copy_only=False)], np.int64)
        key = 1 + NAMED + (hashed[endings.indices.to_numpy()] if len(hashed) else np.zeros(0, np.int64))
        return np.where((place >= 0) & (place < NAMED), place + 1, key), place


def _tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, every word's index among them in text order, and words per text."""
    words, counts = split_words(pc.ascii_lower(texts(column)))
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), counts


def _with_ends(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Values of the words of each text, followed by 0 for its end."""
    return np.insert(values, np.cumsum(counts), 0)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts; the end of a text counts as the word END."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, order, _ = _tokens(batch["text"])
            n = np.append(np.bincount(order, minlength=len(words)), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array([END])]), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _total(parts: DataFrame, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Sum of the arrays that tasks return as bytes, added up in a tree."""
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0], kind))
    return arrays.treeAggregate(np.zeros(np.prod(shape), kind), np.add, np.add, depth=3).reshape(shape)


def context_counts(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each key stands before and after the most frequent keys."""
    shared = Shared(documents.sparkSession, vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KEYS * 2 * CONTEXTS, np.float32)
        for batch in slices(batches, "text"):
            words, order, counts = _tokens(batch["text"])
            key = _with_ends(shared.value.keys(words)[0][order], counts)
            for side, (a, b) in enumerate(((key[1:], key[:-1]), (key[:-1], key[1:]))):
                near = b < CONTEXTS
                total += np.bincount((a[near] * 2 + side) * CONTEXTS + b[near], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    return _total(documents.select("text").mapInArrow(counted, "part binary"), (KEYS, 2 * CONTEXTS), np.float32)


def group_keys(contexts: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Classes of keys that keep similar company, by k-means; the end of a text is class 0."""
    n = contexts.sum(axis=1)
    points = np.sqrt(contexts / np.maximum(n, 1)[:, None])
    weight = np.sqrt(n)
    centres = [points[np.argmax(weight)]]
    away = np.full(len(points), np.inf)
    for _ in range(CLASSES - 2):
        away = np.minimum(away, ((points - centres[-1]) ** 2).sum(axis=1))
        centres.append(points[np.argmax(away * weight)])
    middle = np.array(centres)
    for _ in range(rounds):
        nearest = ((middle**2).sum(axis=1) - 2 * points @ middle.T).argmin(axis=1)
        for c in range(len(middle)):
            mine = nearest == c
            if weight[mine].sum() > 0:
                middle[c] = np.average(points[mine], axis=0, weights=weight[mine])
    return np.concatenate(([0], nearest[1:] + 1)).astype(np.int64)


def _features(key: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of the weight matrix that are active before each token; history ends at the start of a text."""
    place = np.arange(len(key)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    back = lambda k: np.where(place >= k, np.concatenate((np.zeros(k, np.int64), key))[: len(key)], 0)
    one, two, three = back(1), back(2), back(3)
    pair = (one * 40_503 + two * 69_069 + one * two % 8_191) % PAIRS
    return np.stack((one, two, three, pair)).astype(np.uint16)


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The softmax over classes for each column of ``features``."""
    sums = weights.take(features[0], axis=0)
    for start, rows in zip(STARTS[1:], features[1:]):
        sums += weights[start:].take(rows, axis=0)
    # Weights stay small, so exponentials of clipped sums neither vanish nor overflow.
    np.exp(np.clip(sums, -40, 40, out=sums), out=sums)
    sums /= sums.sum(axis=1, keepdims=True)
    return sums


def train(documents: DataFrame, vocabulary: Vocabulary, prior: np.ndarray, rounds: int = 2, rate: float = 0.4) -> np.ndarray:
    """Weights of the class softmax after ``rounds`` of distributed updates over disjoint parts of the texts.

    In a round every task starts from the common weights and takes gradient steps over its
    texts; each feature then moves by the mean step of the tasks that met it.
    """
    session = documents.sparkSession
    weights = np.zeros((ROWS, CLASSES), np.float32)
    weights[:KEYS] = np.log(prior)
    for turn in range(rounds):
        shared = Shared(session, (vocabulary, weights))

        def stepped(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, start = shared.value
            own, met = start.copy(), np.full(ROWS, 1e-2, np.float32)
            for batch in slices(batches, "text"):
                words, order, counts = _tokens(batch["text"])
                key = _with_ends(vocabulary.keys(words)[0][order], counts)
                target, features = vocabulary.classes[key], _features(key, counts)
                for begin in range(0, len(key), BATCH):
                    rows, wanted = features[:, begin : begin + BATCH], target[begin : begin + BATCH]
                    error = _chances(own, rows)
                    error[np.arange(len(wanted)), wanted] -= 1
                    for offset, kind in zip(STARTS, rows):
                        sort = np.argsort(kind, kind="stable")
                        first = np.flatnonzero(np.concatenate(([True], np.diff(kind[sort]) != 0)))
                        step = np.add.reduceat(error.take(sort, axis=0), first, axis=0)
                        used = kind[sort][first].astype(np.int64) + offset
                        met[used] += (step**2).sum(axis=1)
                        own[used] -= rate * step / np.sqrt(met[used])[:, None]
            moved = np.column_stack((own - start, met > 2e-2)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([moved.tobytes()], pa.binary())], names=["part"])

        part = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        moved = _total(part.mapInArrow(stepped, "part binary"), (ROWS, CLASSES + 1), np.float32)
        weights = weights + moved[:, :CLASSES] / np.maximum(moved[:, CLASSES:], 1)
        shared.unpersist()
    return weights.astype(np.float32)


def class_totals(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens and distinct words of each class."""
    shared = Shared(counts.sparkSession, vocabulary)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.where(pc.equal(batch["word"], END).to_numpy(zero_copy_only=False), 0, shared.value.keys(batch["word"])[0])
            group, n = shared.value.classes[key], batch["n"].to_numpy()
            tokens = np.bincount(group, weights=n, minlength=CLASSES).astype(np.int64)
            words = np.bincount(group, minlength=CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(tokens), pa.array(words)], names=["c", "tokens", "words"])

    sums = counts.mapInArrow(summed, "c long, tokens long, words long").groupBy("c").agg(F.sum("tokens"), F.sum("words"))
    total = np.zeros((CLASSES, 2))
    for group, tokens, words in sums.collect():
        total[group] = tokens, words
    return total


def score_texts(documents: DataFrame, learning: DataFrame) -> DataFrame:
    """Scores each row of ``documents`` (doc_id, text) with a model learned from ``learning`` (text).

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).  Scores are log10
    probabilities of the whole text and its end: ``base_score`` by smoothed word counts alone,
    ``score`` by the model.  Null texts count as empty.  Without any text to learn from, all
    words are equally unknown.
    """
    session = documents.sparkSession
    counts = written(count_words(learning), "counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    vocabulary = Vocabulary(pa.array(common["word"], pa.string()), common["n"].to_numpy(np.int64))
    vocabulary.classes = group_keys(context_counts(learning, vocabulary))
    totals = class_totals(counts, vocabulary)
    weights = train(learning, vocabulary, (totals[:, 0] + 1) / (totals[:, 0] + 1).sum())
    mass = np.log10(totals[:, 0] + 0.5 * (totals[:, 1] + 1))
    base_mass = float(np.log10(tokens + 0.5 * (distinct + 1)))
    shared = Shared(session, (vocabulary, weights, mass))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, mass = shared.value
        weigh = np.log10(np.append(vocabulary.counts, 0) + 0.5)
        for batch in slices(batches, "text"):
            words, order, n = _tokens(batch["text"])
            word_key, place = vocabulary.keys(words)
            key = _with_ends(word_key[order], n)
            features = _features(key, n)
            group = vocabulary.classes[key]
            ahead = np.empty(len(key))
            for begin in range(0, len(key), BATCH):
                chances = _chances(weights, features[:, begin : begin + BATCH])
                ahead[begin : begin + BATCH] = np.log10(chances[np.arange(len(chances)), group[begin : begin + BATCH]])
            owner = np.repeat(np.arange(len(n)), n)
            found = place[order]
            own = np.bincount(owner, weights=np.where(found >= 0, weigh[found], 0), minlength=len(n)) + np.log10(ends + 0.5)
            text = np.repeat(np.arange(len(n)), n + 1)
            classes = np.bincount(text, weights=ahead - mass[group], minlength=len(n))
            rare = found < 0
            offsets = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(n))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(n + 1), pa.array(np.bincount(owner[~rare], minlength=len(n)) + int(ends > 0)),
                    pa.array(own), pa.array(classes), pa.ListArray.from_arrays(pa.array(offsets), words.take(pa.array(order[rare]))),
                ],
                names=["doc_id", "n_tokens", "n_known", "own", "classes", "rare"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, own double, classes double, rare array<string>"
    rows = documents.select("doc_id", "text").mapInArrow(scored, schema)
    # Rows are numbered before they are stored, so that rows sharing an id stay apart.
    stored = written(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = stored.select("row", F.explode("rare").alias("word"))
    known = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("more")
    )
    none = F.lit(0.0)
    own = F.col("own") + F.coalesce("rest", none)
    return stored.drop("rare").join(known, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * base_mass).alias("base_score"),
        (own + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents")
    learning = documents.where(fold("doc_id", 5) != 1).select("text")
    return score_texts(documents, learning).withColumn("held_out", fold("doc_id", 5) == 1)
