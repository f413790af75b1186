"""Turns reply trees into conversations in a chat template with a training mask.

A tree's messages name the message they answer.  Every path from the root to a leaf is
one possible conversation; the best-scored ones are formatted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiroster.llm.common import written

START, END = "<|im_start|>", "<|im_end|>"


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up): every message on the path from each leaf to its root.

    ``messages`` has (tree, node, parent), unique by tree and node; tree is never null.  ``up`` is the distance
    to the leaf.  Each round joins the known paths with jumps of twice the length, so a
    thread of n messages takes log2(n) rounds.  A parent that is null or missing makes a
    root; messages that answer each other in a circle have no root and give no path.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    jumps = messages.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("to"))
    leaves = messages.select("tree", "node").join(jumps.select("tree", F.col("to").alias("node")), ["tree", "node"], "left_anti")
    paths = written(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "paths")
    jumps = written(jumps, "jumps")
    longest = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), (F.col("up") + step).alias("up"))
        paths = written(paths.union(further), "paths")
        ahead = jumps.select("tree", F.col("node").alias("to"), F.col("to").alias("next"))
        jumps = written(jumps.join(ahead, ["tree", "to"]).select("tree", "node", F.col("next").alias("to")), "jumps")
        step *= 2
    # What still jumps after that many steps runs in a circle.
    circling = jumps.select("tree", F.col("node").alias("leaf")).distinct()
    return paths.join(circling, ["tree", "leaf"], "left_anti")


def escape(text: Column) -> Column:
    """The text with no control string left in it; ``unescape`` gives it back."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given; in roles a line end is escaped too."""
    return "\\".join(p.replace("\\n", "\n").replace("\\|", "|") for p in text.split("\\\\"))


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, formatted, loss) of the ``branches`` best paths of each tree.

    ``messages`` has (tree, node, parent, role, text, score).  Paths rank by mean score, ties
    by the smaller leaf.  A turn reads ``<|im_start|>role``, a line end, the text and
    ``<|im_end|>`` with a line end; control strings inside roles and texts are escaped.
    ``loss`` lists the (start, length) in characters of each assistant text as formatted.
    Null roles and texts count as empty and null scores as 0.  Messages whose tree is null
    form a tree of their own.
    """
    # Joins skip a null, but not a struct that holds one.
    messages = messages.withColumn("tree", F.struct("tree"))
    paths = reply_paths(messages.select("tree", "node", "parent"))
    turns = paths.join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    ranked = turns.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches).select("tree", "leaf")
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = turns.join(best, ["tree", "leaf"]).select("tree", "leaf", "up", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END) + 1
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct("start", F.length("body").alias("length"), (F.col("role") == "assistant").alias("learn"), F.concat("head", "body", F.lit(END + "\n")).alias("turn"))
    listed = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return listed.select(
        "tree.tree",
        "leaf",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
    )


def read_back(formatted: str, loss: list) -> tuple[list[tuple[str, str]], str]:
    """The turns (role, text) of a formatted conversation and the text under its loss mask."""
    turns = []
    for part in formatted.split(END + "\n")[:-1]:
        role, _, text = part.removeprefix(START).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns, "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in loss)


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which every turn answers the one before.

    Turns that share a number, or have none, are ordered by role and text, and all are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    numbered = conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("tree", "node", parent.alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and returns what its formatted text reads back as, in digests."""
    formatted = format_trees(written(linear_trees(conversations), "turns")).withColumnRenamed("tree", "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
                turns, learned = read_back(text, loss)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv, len(turns), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    long, string = pa.int64(), pa.string()
    schema = pa.schema(
        {"conv_id": long, "n_turns": long, "turns_sha256": string, "loss_chars": long, "loss_sha256": string, "formatted_chars": long}
    )
    spark_schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(digests, spark_schema)
