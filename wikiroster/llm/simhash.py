"""SimHash fingerprints and groups of documents whose fingerprints nearly agree.

Candidates are found by the pigeonring principle.  The 64 bits lie in five segments on a
ring.  If two fingerprints differ in at most four bits, some segment starts a chain in
which every run of l segments differs in at most 4 * l / 5 bits: the first segment is
equal and the second differs in one bit at most.  Fingerprints therefore travel once for
each segment, to the others that share it.  There they meet on the second segment with a
single bit blanked, and the longer runs of the chain are tested before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroster.llm.common import slices, table, texts, written
from wikiroster.llm.components import components, local_forest

#: Bits of each segment, from the lowest bit of the fingerprint up.
SEGMENTS = (13, 13, 13, 13, 12)
STARTS = (0, 13, 26, 39, 52)
#: Fingerprints compared with each other at once; keys with more are split into blocks.
BLOCK = 32768
#: Fingerprints for each task that compares them.
SPREAD = 50_000


def fingerprints(documents: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) of each text.

    A bit is set if more than half of the text's word shingles, repeats included, have it
    set in their XXH64 hash.  Words lie between ASCII white space, A-Z is lower-cased; a
    text of fewer words is one shingle, and one without words (or null) has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_digest

        for batch in slices(batches, "text"):
            found = np.zeros(batch.num_rows, np.uint64)
            for row, text in enumerate(texts(batch["text"]).cast(pa.binary())):
                words = text.as_py().lower().split()
                if not words:
                    continue
                joined = b" ".join(words)
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                ends = np.cumsum(sizes + 1) - 1
                starts, ends = (ends - sizes).tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
                hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts, ends)])
                bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
                majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(ends)
                found[row] = np.packbits(majority).view(">u8")[0]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    id_type = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(hashed, f"id {id_type}, fingerprint long")


def _segment(k: int) -> Column:
    return F.shiftrightunsigned("fingerprint", STARTS[k]).bitwiseAND((1 << SEGMENTS[k]) - 1)


def _segment_keys() -> Column:
    """One key for each segment: its number and its bits."""
    return F.array(*[_segment(k).bitwiseOR(F.lit(k << 13)) for k in range(5)])


def _meeting_places(first: np.ndarray, run: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and fingerprints that meet under them: one for each blanked bit of the segment after ``first``.

    Only rows of the same ``run`` meet; ``first`` never falls from one run to the next.
    """
    after = (first + 1) % 5
    widths = np.array(SEGMENTS)[after]
    segment = (prints >> np.array(STARTS, np.uint64)[after]).astype(np.int64) & ((1 << widths) - 1)
    rows = [np.flatnonzero(widths > bit) for bit in range(max(SEGMENTS))]
    places = np.concatenate([((run[r] * 16 + bit) << 13) | (segment[r] & ~(1 << bit)) for bit, r in enumerate(rows)])
    order = np.argsort(places)
    places, row = places[order], np.concatenate(rows)[order]
    return (first[row] << 30) + np.cumsum(np.diff(places, prepend=-1) != 0), prints[row]


def _close(a: np.ndarray, b: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """Whether pairs pass the chain of segments that starts at ``first`` and the full distance."""
    differing = a ^ b
    start = np.array(STARTS, np.uint64)[first]
    # Turn the ring so that the chain begins at bit 0; prefix lengths then follow from the segments.
    turned = (differing >> start) | np.where(start > 0, differing << ((np.uint64(64) - start) & np.uint64(63)), np.uint64(0))
    widths = np.array([[SEGMENTS[(k + l) % 5] for l in range(5)] for k in range(5)])
    ends = np.cumsum(widths, axis=1)
    keep = np.ones(len(a), bool)
    for length in (2, 3, 4):
        mask = (np.uint64(1) << ends[first, length - 1].astype(np.uint64)) - np.uint64(1)
        keep &= np.bitwise_count(turned & mask) <= distance * length // 5
    keep[keep] = np.bitwise_count(differing[keep]) <= distance
    return keep


def near_pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints sharing a key; ``keys`` must be sorted.

    Neighbours at every offset within a run of equal keys are compared together, and the
    links found are thinned to a forest, so that a dense group never yields all its pairs.
    """
    left, right, held = [], [], 0
    live = np.arange(len(keys))
    offset = 0
    while len(live):
        offset += 1
        live = live[live + offset < len(keys)]
        live = live[keys[live] == keys[live + offset]]
        a, b = prints[live], prints[live + offset]
        near = _close(a, b, (keys[live] >> 30).astype(np.int64), distance)
        left.append(a[near])
        right.append(b[near])
        held += int(near.sum())
        if held > 1_000_000:
            a, b = local_forest(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
    if not left:
        return prints[:0], prints[:0]
    return local_forest(np.concatenate(left), np.concatenate(right))


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) connecting all fingerprints that differ in at most ``distance`` bits, up to 4.

    Takes distinct fingerprints.  Every pair shares at least one segment; a segment shared by
    more than BLOCK fingerprints is split into pairs of blocks, which different tasks compare.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the segments allow distances from 0 to 4")
    # Comparing takes long for the size of the table, so even a small one is worth many tasks.
    tasks = 1 + prints.count() // SPREAD
    keyed = prints.select("fingerprint", F.explode(_segment_keys()).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    crowded = crowded.select("key", F.ceil(F.col("n") / (BLOCK // 2)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * 1_000_000 + F.greatest(own, other)
    )
    placed = keyed.join(crowded, "key", "left").select(
        "key", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(blocks)).alias("block")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = pa.concat_tables([*([rest] if rest else []), pa.Table.from_batches([batch])])
            if rest is None or not rest.num_rows:
                continue
            key, block = rest["key"].to_numpy(), rest["block"].to_numpy()
            # The last run may go on in the next batch.
            same = (key == key[-1]) & (block == block[-1])
            ready = rest.num_rows if batch is None else int(np.argmax(same))
            if ready:
                run = np.cumsum(np.concatenate(([0], (np.diff(key[:ready]) != 0) | (np.diff(block[:ready]) != 0))))
                prints_ = rest["fingerprint"].to_numpy()[:ready].view(np.uint64)
                a, b = near_pairs(*_meeting_places(key[:ready] >> 13, run, prints_), distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                rest = rest.slice(ready)

    dealt = placed.repartition(tasks, "key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(linked, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of each row; the component is the smallest id reachable.

    Rows are linked if their fingerprints differ in at most ``distance`` bits.  Rows with
    equal fingerprints are represented by one of them, so copies cost no comparisons.
    """
    stored = written(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    nodes = written(stored.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    found = components(near_links(nodes.select("fingerprint"), distance))
    grouped = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = written(grouped.select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")), "grouped")
    # Stored before they are joined, so that Spark can split a large group.
    smallest = written(grouped.groupBy("component").agg(F.min("smallest").alias("component_id")), "smallest")
    members = written(grouped.join(smallest, "component").select("fingerprint", "component_id"), "members")
    return stored.join(members, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` (doc_id, text, ...) with only the smallest id of each near-duplicate group.

    Rows that share that id all stay, and so do rows without an id.
    """
    groups = near_duplicate_groups(documents, shingle, distance)
    extra = groups.where("id <> component_id").select(F.col("id").alias("doc_id"))
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
