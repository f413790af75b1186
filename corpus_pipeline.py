"""Prepares a text corpus for training: filters, de-duplicates, decontaminates and packs it.

Every stage works on what the stage before it kept.  ``run`` stores each stage's result,
so a lost executor never sends the pipeline back to its beginning.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import table, written
from wikiroster.llm.decontamination import decontaminate
from wikiroster.llm.packing import pack_corpus
from wikiroster.llm.quality import keep_good, learn_quality, training_labels
from wikiroster.llm.repeats import remove_repeats
from wikiroster.llm.simhash import keep_one


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the stored labels, do not reject."""
    return keep_good(docs, learn_quality(docs, training_labels(spark, sf_dir)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that repeat an earlier one; lengths follow the text."""
    cleaned = remove_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in sequences of 2048 tokens."""
    return pack_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_text),
    ("benchmark", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the stored documents to packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
