"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

The packing plan is made from the histogram of piece lengths, never from the pieces
themselves: at most ``capacity`` numbers reach the driver however large the corpus
is.  Pieces then take the planned slots by joining on their rank within their length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroster.llm.common import Shared, slices, split_words, table, texts, written

#: Punctuation that never joins a preceding letter or digit in one token.
TAIL = ".,;:!?%&*$#|"
#: Words a worker remembers between batches; a full memory is emptied and filled anew.
REMEMBERED = 400_000


class WordTokenizer:
    """Token ids of texts, found once per distinct word.

    No token of the vocabulary spans white space, so a text's ids are its words' ids in
    order.  A broadcast instance keeps its memory of words between the tasks of a worker.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[str, bytes] = {}
        self.tokenizer = None

    def __getstate__(self):
        return {"definition": self.definition, "known": {}, "tokenizer": None}

    def _learn(self, words: list[str]) -> None:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.definition)
            vocabulary = self.tokenizer.get_vocab()
            self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closes[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        encode = lambda lines: self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        # A word of letters alone ends in a closing token, so many can be encoded as one line.
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        groups = [letters[k : k + 256] for k in range(0, len(letters), 256)]
        for group, line in zip(groups, encode([" ".join(g) for g in groups])):
            ids = np.array(line.ids, "<u4")
            ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
            if len(ends) != len(group):
                others += group
                continue
            data, ends = ids.tobytes(), ends.tolist()
            self.known.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        for k in range(0, len(others), 10_000):
            part = others[k : k + 10_000]
            self.known.update((w, np.array(found.ids, "<u4").tobytes()) for w, found in zip(part, encode(part)))

    def _ids(self, words: list[str]) -> list[bytes]:
        missing = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known = {}
            missing = list(dict.fromkeys(words))
        self._learn(missing)
        return [self.known[w] for w in words]

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words, counts = split_words(column)
        coded = words.dictionary_encode()
        distinct = pc.ascii_lower(coded.dictionary)
        # Words that differ only in closing punctuation share the ids of their stem.
        stems = pc.ascii_rtrim(distinct, characters=TAIL)
        cut = pc.match_substring_regex(stems, r"[\p{L}\p{N}]$")
        # The lower-cased form stands in only where no special token could be spelt by it.
        plain = pc.invert(pc.match_substring(coded.dictionary, "<|"))
        whole = pc.if_else(plain, distinct, coded.dictionary)
        cut = pc.and_(cut, plain)
        stems = pc.if_else(cut, stems, whole)
        whole, stems = whole.to_numpy(zero_copy_only=False).tolist(), stems.to_numpy(zero_copy_only=False).tolist()
        tails = [w[len(s) :] for w, s in zip(whole, stems)]
        closing = dict(zip(different := list(set(tails)), self._ids(different)))
        ids = [a + closing[b] for a, b in zip(self._ids(stems), tails)]
        order = coded.indices.to_numpy().tolist()
        start = 0
        for count in counts.tolist():
            yield b"".join([ids[i] for i in order[start : start + count]])
            start += count


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenizes texts, closes each with ``end_id`` and cuts it into pieces of ``capacity`` ids.

    Returns (id, piece, start, length, ids, task, place): ``ids`` are little-endian
    unsigned 32-bit numbers, and ``place`` counts the earlier pieces of the same length in
    the same ``task``.  A null or empty text gives one piece holding ``end_id`` alone;
    repeated rows give repeated pieces.  ``tokenizer_file`` is read on the driver.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = Shared(spark, WordTokenizer(file.read()))
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length int, ids binary, task int, place long"
    step, end = 4 * capacity, int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in slices(batches, "text"):
            rows, piece, start, length, ids, place = [], [], [], [], [], []
            for row, buffer in enumerate(tokenizer.value.encode(texts(batch["text"]))):
                buffer += end
                for k, at in enumerate(range(0, len(buffer), step)):
                    part = buffer[at : at + step]
                    n = len(part) // 4
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    ids.append(part)
                    place.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int32()),
                    pa.array(ids, pa.binary()),
                    pa.array([task] * len(rows), pa.int32()),
                    pa.array(place, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids", "task", "place"],
            )

    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pieces, schema)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing plan for ``histogram`` (length -> number of items).

    Returns runs (length, first_rank, n, first_sequence, offset): the items of that length
    ranked first_rank, first_rank + 1, ... open at ``offset`` in the sequences numbered
    from first_sequence on.  Sequences with equal room are handled together, so the work
    depends on the number of different lengths and not on the number of items.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> runs of sequences
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fit = min((free for free, runs in room.items() if free >= length and runs), default=None)
            if fit is None:
                # Fresh sequences take as many items of this length as each can hold.
                first, n, fit = sequences, -(-left // (capacity // length)), capacity
                sequences += n
            else:
                first, n = room[fit].pop()
            used = min(n, left)
            if used < n and fit < capacity:
                room[fit].append((first + used, n - used))
            plan.append((length, rank, used, first, capacity - fit))
            if fit > length:
                room[fit - length].append((first, used))
            rank += used
            left -= used
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds (sequence_id, offset) to the rows of ``token_pieces``, which must be a stored table.

    Every sequence holds at most ``capacity`` ids and has no gaps.  The rank of a piece
    within its length is the number of such pieces in earlier tasks plus its place in its
    own task, so no length, however common, is gathered in one task.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, capacity), "length int, first_rank long, n long, first_sequence long, offset long"
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"), "n")
    # Each run of slots is matched to the tasks whose ranks it overlaps; both sides are small.
    runs = base.alias("b").join(
        plan.alias("p"),
        (F.col("b.length") == F.col("p.length"))
        & (F.col("p.first_rank") < F.col("b.base") + F.col("b.n"))
        & (F.col("p.first_rank") + F.col("p.n") > F.col("b.base")),
    ).groupBy("b.length", "b.task").agg(
        F.sort_array(
            F.collect_list(
                F.struct((F.col("p.first_rank") - F.col("b.base")).alias("from"), "p.first_sequence", "p.offset")
            )
        ).alias("runs")
    )
    slot = F.element_at(F.filter("runs", lambda r: r["from"] <= F.col("place")), -1)
    return (
        pieces.join(runs, ["length", "task"])
        .withColumn("slot", slot)
        .withColumn("sequence_id", F.col("slot.first_sequence") + F.col("place") - F.col("slot.from"))
        .withColumn("offset", F.col("slot.offset"))
        .drop("runs", "slot", "task", "place")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences (sequence_id, length, ids) of packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def pack_corpus(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences and a checksum of their ids."""
    pieces = token_pieces(documents, tokenizer_file, capacity)
    stored = written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(stored, capacity).select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the word vocabulary in TOKENIZER_DIR."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_corpus(table(spark, tables_dir, "documents"), tokenizer_file)
