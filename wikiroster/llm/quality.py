"""Text quality as a sparse ensemble of readable rules.

Trees are grown on statistics of labelled texts, every path from a root to a node becomes
a rule ("symbols > 0.1 and words <= 80"), and a logistic regression with a lasso penalty
keeps the few rules that matter.  The result is one Column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wikiroster.llm.common import fold, slices, split_words, table, texts, written


STATISTICS = (
    "chars", "words", "word_length", "letters", "capitals", "digits", "symbols", "stops", "marked_words",
    "lone_symbols", "line_length", "distinct_lines", "distinct_words",
)


def _classes() -> np.ndarray:
    """A bit for each kind of byte: 1 character, 2 letter, 4 capital, 8 digit, 16 symbol, 32 stop, 64 space, 128 line end."""
    kinds = np.zeros(256, np.uint8)
    for code in range(256):
        char = chr(code)
        kinds[code] |= code < 0x80 or code >= 0xC0
        kinds[code] |= 2 * (code >= 0xC0 or char.isascii() and char.isalpha())
        kinds[code] |= 4 * (char.isascii() and char.isupper()) | 8 * (char.isascii() and char.isdigit())
        kinds[code] |= 16 * (0x20 < code < 0x7F and not char.isalnum() and char not in ".,")
        kinds[code] |= 32 * (char in ".!?") | 64 * (char in " \t\n\r\v\f") | 128 * (char == "\n")
    return kinds


def _distinct(values: pa.Array, counts: np.ndarray) -> np.ndarray:
    """How many different values each text has, given how many it has in all."""
    codes = values.dictionary_encode()
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs = np.sort(owner * (len(codes.dictionary) + 1) + codes.indices.to_numpy())
    fresh = pairs[np.insert(np.diff(pairs) != 0, 0, True)[: len(pairs)]]
    return np.bincount(fresh // (len(codes.dictionary) + 1), minlength=len(counts))


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of whole texts by name; a null text counts as empty.

    Only ASCII capitals, digits and symbols are told apart; other characters are letters.
    """
    column = texts(column)
    sizes = pc.binary_length(column).to_numpy()
    # A line end closes every text, so that no run of symbols reaches into the next one.
    data = np.frombuffer(b"\n".join([*column.cast(pa.binary()).to_pylist(), b""]), np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1])).astype(np.int64)
    kinds = _classes()[data]
    total = lambda mask: np.add.reduceat(mask, starts, dtype=np.int64).astype(float)
    space, symbol = kinds & 64 > 0, kinds & 16 > 0
    before_space = np.append(space[1:], True)
    after_space = np.insert(space[:-1], 0, True)
    after_symbol = np.insert(symbol[:-1], 0, False)
    words, counts = split_words(column)
    lines = pc.split_pattern(column, "\n")
    n_lines = np.diff(lines.offsets.to_numpy())
    share = lambda part, whole: part / np.maximum(whole, 1)
    chars = total(kinds & 1) - 1
    return {
        "chars": chars,
        "words": counts.astype(float),
        "word_length": share(chars, counts),
        "letters": share(total(kinds & 2 > 0), chars),
        "capitals": share(total(kinds & 4 > 0), chars),
        "digits": share(total(kinds & 8 > 0), chars),
        "symbols": share(total(symbol), counts),
        "stops": share(total((kinds & 32 > 0) & before_space), counts),
        "marked_words": share(total(symbol & after_symbol & before_space), counts),
        "lone_symbols": share(total(symbol & after_space & before_space), counts),
        "line_length": share(counts, n_lines),
        "distinct_lines": share(_distinct(lines.flatten(), n_lines), n_lines),
        "distinct_words": share(_distinct(words, counts), counts),
    }


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, at most, threshold) that must all hold, and the rule's weight."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(name) <= value if at_most else F.col(name) > value for name, at_most, value in self.conditions]
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf in the printed form of tree models."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(found[3])], found[4] == "<=", float(found[5]))))
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return [Rule(conditions) for conditions in rules]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules whose sum is the log-odds that a text is good."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fits the ensemble on rows of (label double, one column per statistic).

    Without rows of both labels there is nothing to tell apart: the ensemble then has no
    rules and gives the share of good rows, or 0.5 without any rows.
    """
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble((), 0.0 if not n else (5.0 if good else -5.0))
    features = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5, featureSubsetStrategy="0.5")
    rules = tree_rules(forest.fit(features).toDebugString, names)
    if not rules:
        return RuleEnsemble((), 0.0)
    held = labelled.select("label", F.array(*(r.holds().cast("double") for r in rules)).alias("held"))
    held = held.select("label", array_to_vector("held").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held)
    kept = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6)
    return RuleEnsemble(kept, float(lasso.intercept))


def with_statistics(rows: DataFrame, keep_text: bool = False) -> DataFrame:
    """``rows``, which have a column text, with a column for each statistic of it, and without it unless told."""
    kept = [field for field in rows.schema if keep_text or field.name != "text"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = {field.name: batch[field.name] for field in kept}
            yield pa.RecordBatch.from_pydict(columns | {n: pa.array(v) for n, v in text_statistics(batch["text"]).items()})

    return rows.mapInArrow(measured, StructType([*kept, *(StructField(name, DoubleType()) for name in STATISTICS)]))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> RuleEnsemble:
    """Learns from ``labels`` (doc_id, label) of ``documents``, at most ``sample`` of them.

    Which labels are taken depends only on the hash of their ids.  Null texts count as empty,
    and each row of a repeated id counts.
    """
    taken = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
    measured = with_statistics(labelled.select("text", F.col("label").cast("double").alias("label")))
    return fit_rules(written(measured.coalesce(8), "statistics"), list(STATISTICS))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """(doc_id, score) of each row; the score lies between 0 and 1, higher for better texts."""
    return with_statistics(documents.select("doc_id", "text")).select("doc_id", model.score().alias("score"))


def keep_good(documents: DataFrame, model: RuleEnsemble, least: float = 0.5) -> DataFrame:
    """The rows whose score reaches ``least``, with their columns unchanged.

    Null texts are judged as empty ones; repeated rows all stay or all go.
    """
    row = F.struct(*(c for c in documents.columns if c != "text")).alias("row")
    scored = with_statistics(documents.select(row, "text"), keep_text=True).where(model.score() >= least)
    return scored.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels outside the fold held out for testing."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    return labels.select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    documents = table(spark, tables_dir, "documents")
    model = learn_quality(documents, training_labels(spark, tables_dir))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
