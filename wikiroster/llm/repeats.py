"""Removes long passages that repeat earlier documents, byte for byte.

A passage repeats if its ``LENGTH`` bytes also start in a document with a smaller id.
Suffixes are compared up to that length, so a suffix array here lists suffixes ordered by
a 64-bit hash of their first LENGTH bytes.  Indexing every byte of a corpus would need many
times its size, so the work is narrowed in three steps:

1. Each suffix is dealt by the smallest hash among the short strings within its first
   LENGTH bytes.  Equal suffixes have equal smallest hashes, and neighbours mostly share
   theirs, so a text has about one such hash in sixteen bytes.
2. Only hashes seen in two texts can belong to a repeat; the passages around them are sent
   to the task that owns the hash.
3. There documents arrive by id in batches.  Each batch gets a suffix array, is
   merge-scanned against the levels of a logarithmic family of earlier arrays, and joins
   it; levels of similar size are merged, so each suffix moves only a few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from wikiroster.llm.common import slices, table, texts, written

#: Bytes of a passage that must repeat, and of the short strings whose smallest hash deals it.
LENGTH, SHORT = 50, 20
#: Text bytes per bucket of hashes: what one task compares at once.
BUCKET = 16_000_000
SLICE = 4_000_000
NEVER = np.iinfo(np.int64).max


def _short_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SHORT bytes from each position on."""
    n = len(data) - SHORT + 1
    whole = np.zeros(len(data) + 8, np.uint8)
    whole[: len(data)] = data
    word = np.lib.stride_tricks.as_strided(whole, (len(data), 8), (1, 1)).copy().view(np.uint64).ravel()
    found = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    found += word[8 : n + 8]
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    found += word[SHORT - 8 : n + SHORT - 8]
    found *= np.uint64(0x94D049BB133111EB)
    found ^= found >> np.uint64(31)
    return found


def dealing_hashes(data: np.ndarray) -> np.ndarray:
    """For each position with LENGTH bytes ahead, the smallest hash of a short string among them."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    low, width, spread = _short_hashes(data), LENGTH - SHORT + 1, 1
    while spread * 2 <= width:
        low = np.minimum(low[:-spread], low[spread:])
        spread *= 2
    return np.minimum(low[: len(low) - (width - spread)], low[width - spread :])


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of positions with one dealing hash: (text, first position in ``data``, positions, hash).

    ``data`` holds several texts that end at ``ends``; no run reaches over an end.
    """
    found = [[], [], [], []]
    for begin in range(0, max(len(data) - LENGTH + 1, 0), SLICE):
        low = dealing_hashes(data[begin : begin + SLICE + LENGTH - 1])
        place = np.arange(begin, begin + len(low))
        text = np.searchsorted(ends, place, side="right")
        inside = place + LENGTH <= ends[text]
        low, place, text = low[inside], place[inside], text[inside]
        if not len(low):
            continue
        first = np.flatnonzero(np.concatenate(([True], (np.diff(low) != 0) | (np.diff(text) != 0))))
        sizes = np.diff(np.append(first, len(low)))
        for part, values in zip(found, (text[first], place[first], sizes, low[first])):
            part.append(values)
    kinds = (np.int64, np.int64, np.int64, np.uint64)
    return tuple(np.concatenate(part) if part else np.zeros(0, kind) for part, kind in zip(found, kinds))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of several texts in a row and where each ends."""
    column = texts(column).cast(pa.binary())
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]).astype(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def shared_hashes(documents: DataFrame, buckets: int) -> DataFrame:
    """(key, hash): the dealing hashes of each text that some other text has too, one in a row.

    ``documents`` has (key, text).  Within a slice of texts a repeated hash is recognised at
    once and sent on a single time, so a passage found everywhere fills no task.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            keys = batch["key"].to_numpy()
            text, _, _, low = _runs(*_joined(batch["text"]))
            order = np.lexsort((text, low))
            text, low = text[order], low[order]
            fresh = np.concatenate(([True], (np.diff(low) != 0) | (np.diff(text) != 0)))[: len(low)]
            text, low = text[fresh], low[fresh]
            first = np.concatenate(([True], np.diff(low) != 0))[: len(low)]
            alone = first & np.append(first[1:], True)[: len(low)]
            # Hashes repeated here are settled: any bucket may pass them on.
            bucket = np.where(alone, low % np.uint64(buckets), text % buckets).astype(np.int64)
            for settled, chosen in ((False, first), (True, ~alone)):
                where = (low % np.uint64(buckets)).astype(np.int64) if not settled else bucket
                rows = np.flatnonzero(chosen)
                rows = rows[np.lexsort((text[rows], where[rows]))]
                if not len(rows):
                    continue
                cuts = np.flatnonzero(np.concatenate(([True], np.diff(where[rows]) != 0)))
                sizes = np.diff(np.append(cuts, len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(where[rows][cuts]),
                        pa.array(np.full(len(cuts), settled)),
                        _lists(keys[text[rows]], sizes),
                        _lists(low[rows].view(np.int64), sizes),
                    ],
                    names=["bucket", "settled", "keys", "hashes"],
                )

    def compared(group: pa.Table) -> pa.Table:
        settled = np.repeat(group["settled"].to_numpy(), [len(x) for x in group["keys"]])
        keys, low = (group[name].combine_chunks().flatten().to_numpy() for name in ("keys", "hashes"))
        order = np.argsort(low[~settled], kind="stable")
        same = np.diff(low[~settled][order]) == 0
        twice = np.zeros(len(order), bool)
        twice[order] = np.concatenate((same, [False]))[: len(order)] | np.concatenate(([False], same))[: len(order)]
        keep = settled.copy()
        keep[~settled] = twice
        return pa.table({"key": keys[keep], "hash": low[keep]})

    sent = documents.mapInArrow(dealt, "bucket long, settled boolean, keys array<long>, hashes array<long>")
    return sent.groupBy("bucket").applyInArrow(compared, "key long, hash long")


def _order(suffixes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """An order that brings equal suffixes together and keeps their documents as they come."""
    order = np.argsort(suffixes, kind="stable")
    unlike = np.diff(checks[order]) != 0
    # Two hashes of one suffix hardly ever disagree, so the longer sort is rare.
    return np.lexsort((checks, suffixes)) if (unlike & (np.diff(suffixes[order]) == 0)).any() else order


def _firsts(suffixes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Where each suffix of a sorted array occurs first."""
    return np.flatnonzero(np.concatenate(([True], (np.diff(suffixes) != 0) | (np.diff(checks) != 0)))[: len(suffixes)])


class SuffixLevels:
    """A logarithmic family of suffix arrays; each keeps the first document of every suffix.

    A suffix is known by two independent hashes, 128 bits in all.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, checks: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Adds a batch and tells which of its suffixes occur in a smaller document.

        Documents come in order, within the batch and from batch to batch.
        """
        order = _order(suffixes, checks)
        suffixes, checks, owner = suffixes[order], checks[order], documents[order]
        first = _firsts(suffixes, checks)
        keys, proofs, earliest = suffixes[first], checks[first], owner[first]
        for known, known_proofs, since in self.levels:
            place = np.searchsorted(known, keys)
            while True:
                at = np.minimum(place, len(known) - 1)
                same = (place < len(known)) & (known[at] == keys)
                other = same & (known_proofs[at] != proofs)
                if not other.any():
                    break
                place[other] += 1
            earliest = np.where(same, np.minimum(earliest, since[at]), earliest)
        repeated = np.empty(len(order), bool)
        repeated[order] = np.repeat(earliest, np.diff(np.append(first, len(order)))) < owner
        if len(keys):
            self.levels.append((keys, proofs, earliest))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            newer, older = self.levels.pop(), self.levels.pop()
            keys, proofs, since = (np.concatenate(pair) for pair in zip(older, newer))
            order = _order(keys, proofs)
            keys, proofs, since = keys[order], proofs[order], since[order]
            first = _firsts(keys, proofs)
            self.levels.append((keys[first], proofs[first], np.minimum.reduceat(since, first)))
        return repeated


#: Odd multipliers of the two hashes of a suffix.
FACTORS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _suffixes(data: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A hash of the LENGTH bytes from each position on, from hashes of 8, 16 and 32 bytes."""
    n = len(data)
    whole = np.zeros(n + 8, np.uint8)
    whole[:n] = data
    found = np.lib.stride_tricks.as_strided(whole, (n, 8), (1, 1)).copy().view(np.uint64).ravel()
    one, two = map(np.uint64, factors)
    mix = lambda a, b: ((a ^ (a >> np.uint64(31))) * one) + ((b ^ (b >> np.uint64(29))) * two)
    for step in (8, 16):
        found = mix(found[:-step], found[step:])
    found = mix(found[: len(found) - (LENGTH - 32)], found[LENGTH - 32 :])
    return (found ^ (found >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def _compared(levels: SuffixLevels, parts: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adds passages of ordered documents: (passage, offset, repeated) of each suffix of LENGTH bytes."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    row = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    real = np.flatnonzero(offset + LENGTH <= sizes[row])
    row, offset = row[real], offset[real]
    return row, offset, levels.add(*(_suffixes(data, f)[real] for f in FACTORS), order[row])


def _stretches(text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring places in one text."""
    first = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(text) != 0)))[: len(place)])
    return first, np.append(first[1:], len(place))[: len(first)] - 1


def _repeated_runs(passages: DataFrame) -> DataFrame:
    """(key, start, stop): stretches of bytes that repeat a smaller document, from passages dealt by hash.

    Rows without a passage are stretches already known to repeat one.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "stop"]
        bucket, levels = None, SuffixLevels()
        for whole in batches:
            known = pc.is_null(whole["passage"])
            yield whole.filter(known).select(names)
            for batch in slices([whole.filter(pc.invert(known))], "passage", SLICE):
                owner, order = batch["bucket"].to_numpy(), batch["id"].to_numpy()
                cuts = np.flatnonzero(np.concatenate(([True], np.diff(owner) != 0)))
                for low, high in zip(cuts, np.append(cuts[1:], len(owner))):
                    if owner[low] != bucket:
                        bucket, levels = owner[low], SuffixLevels()
                    part = batch.slice(low, high - low)
                    row, offset, repeated = _compared(levels, part["passage"].to_pylist(), order[low:high])
                    row, offset = row[repeated], offset[repeated]
                    first, last = _stretches(row, offset)
                    start = part["start"].to_numpy()[row[first]]
                    stretch = pa.array(start + offset[first]), pa.array(start + offset[last] + LENGTH)
                    yield pa.RecordBatch.from_arrays([part["key"].take(pa.array(row[first])), *stretch], names=names)

    dealt = passages.repartition("bucket").sortWithinPartitions("bucket", "id")
    return dealt.mapInArrow(scanned, "key long, start long, stop long")


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with text as compressed bytes in ``packed``, since texts are moved between tasks twice."""
    kept = [field for field in rows.schema if field.name != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        compress = ZstdCompressor(level=1).compress
        for batch in slices(batches, "text"):
            found = [None if t is None else compress(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            columns = {field.name: batch[field.name] for field in kept}
            yield pa.RecordBatch.from_pydict(columns | {"packed": pa.array(found, pa.binary())})

    return rows.mapInArrow(pack, StructType([*kept, StructField("packed", BinaryType())]))


def _unpacked(column: pa.Array) -> list[bytes]:
    from zstandard import ZstdDecompressor

    expand = ZstdDecompressor().decompress
    return [b"" if p is None else expand(p) for p in column.to_pylist()]


def _keyed(documents: DataFrame) -> DataFrame:
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NEVER)))
    text = F.coalesce("text", F.lit(""))
    return documents.select(order.alias("id"), F.xxhash64("doc_id", text).alias("key"), text.alias("text"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(id, key, spans): the merged stretches (start, stop) of bytes that repeat a smaller document.

    ``documents`` has (doc_id, text).  ``key`` hashes id and text, so rows that share an id are
    told apart; they count as equally early and remove nothing from each other.  Rows
    without an id come after all others.  Only rows with a span are returned.  A text that an
    earlier row has word for word is one span, which saves comparing it.
    """
    rows = _keyed(documents)
    digest = F.unhex(F.md5("text"))
    sized = written(rows.select("id", "key", digest.alias("digest"), F.octet_length("text").cast("long").alias("n")), "sizes")
    buckets = max(1, int((sized.agg(F.sum("n")).first()[0] or 0) // BUCKET))
    # Stored before the join, so that Spark can split a text that many rows share.
    leaders = written(sized.groupBy("digest").agg(F.min("id").alias("least"), F.count("*").alias("rows")).where("rows > 1"), "leaders")
    copies = sized.join(leaders, "digest").where((F.col("id") > F.col("least")) & (F.col("n") >= LENGTH))
    copies = written(copies.select("id", "key", "n"), "copies")
    # Copies are few enough to be looked up by Spark in whatever way fits their number.
    unique = rows.join(copies.select(F.col("key").alias("copy")), F.col("key") == F.col("copy"), "left_anti")
    hashes = written(shared_hashes(unique.select("key", "text"), buckets), "shared")
    shared = hashes.groupBy("key").agg(F.collect_list("hash").alias("hashes"))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "id", "key", "start", "stop", "passage"]
        for batch in slices(batches, "packed", SLICE // 4):
            batch = batch.take(pc.sort_indices(batch["id"]))
            parts = _unpacked(batch["packed"])
            data, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]).astype(np.int64)
            text, first, sizes, low = _runs(data, ends)
            wanted = batch["hashes"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy())).astype(np.uint64)
            spread = np.uint64(0x9E3779B97F4A7C15)
            held = np.isin(low + text.astype(np.uint64) * spread, wanted.flatten().to_numpy().view(np.uint64) + owner * spread)
            text, first, sizes, low = text[held], first[held], sizes[held], low[held]
            if not len(text):
                continue
            whole, ids = data.tobytes(), batch["id"].to_numpy()
            passages = [whole[a : a + n + LENGTH - 1] for a, n in zip(first.tolist(), sizes.tolist())]
            row, offset, repeated = _compared(SuffixLevels(), passages, ids[text])
            place, begin = first[row] + offset, (ends - [len(p) for p in parts])[text]
            # What repeats a text of this slice is settled, so a passage found everywhere is sent on once.
            for settled in (True, False):
                chosen = np.flatnonzero(repeated == settled)
                run = text[row[chosen]] if settled else row[chosen]
                a, b = (chosen[k] for k in _stretches(run, place[chosen]))
                start, stop, of = place[a], place[b] + LENGTH, row[a]
                rows = pa.array(text[of])
                bucket = a % buckets if settled else (low[of] % np.uint64(buckets)).astype(np.int64)
                sent = [None] * len(a) if settled else [whole[x:y] for x, y in zip(start.tolist(), stop.tolist())]
                columns = [
                    pa.array(bucket), batch["id"].take(rows), batch["key"].take(rows),
                    pa.array(start - begin[of]), pa.array(stop - begin[of]), pa.array(sent, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "bucket long, id long, key long, start long, stop long, passage binary"
    passages = _packed(unique.select("id", "key", "text")).join(shared, "key").select("id", "key", "packed", "hashes").mapInArrow(around, schema)
    runs = _repeated_runs(passages).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return runs.union(copies.select("key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").alias("stop")))))


def merged(spans: list[dict] | None) -> list[list[int]]:
    """Sorted spans with those that touch or overlap joined."""
    found: list[list[int]] = []
    for span in spans or ():
        if found and span["start"] <= found[-1][1]:
            found[-1][1] = max(found[-1][1], span["stop"])
        else:
            found.append([span["start"], span["stop"]])
    return found


def without(data: bytes, spans: list[list[int]]) -> bytes:
    """``data`` without the bytes of merged ``spans``."""
    bounds = [0, *(place for span in spans for place in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def _with_spans(documents: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each row with its text packed and its repeated spans, null if it has none."""
    spans = written(repeated_spans(documents), "spans")
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key")
    return _packed(documents.select(*columns, "text", key)).join(spans.withColumnRenamed("key", "found"), F.col("key") == F.col("found"), "left")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the passages that repeat a smaller document.

    Columns and rows stay as they are; null texts stay null and texts may become empty.
    Characters of which only a part repeats go as a whole.
    """
    row = documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("row"), "doc_id", "text")
    schema = StructType([StructField("row", row.schema["row"].dataType), StructField("text", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed", SLICE):
            found = [
                None if packed is None else without(data, merged(spans)).decode(errors="ignore")
                for packed, data, spans in zip(batch["packed"].to_pylist(), _unpacked(batch["packed"]), batch["spans"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.string())], names=["row", "text"])

    cleaned = _with_spans(row, "row", "doc_id").select("row", "packed", "spans").mapInArrow(cut, schema)
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, in how many places, and a digest of the rest."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in slices(batches, "packed", SLICE):
            rows = []
            for data, spans in zip(_unpacked(batch["packed"]), map(merged, batch["spans"].to_pylist())):
                rows.append((len(data), sum(b - a for a, b in spans), len(spans), sha256(without(data, spans)).hexdigest()))
            n_bytes, removed, n_spans, digests = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digests)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    documents = _with_spans(table(spark, tables_dir, "documents"), "doc_id").select("doc_id", "packed", "spans")
    return documents.mapInArrow(measured, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
