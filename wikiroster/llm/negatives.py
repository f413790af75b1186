"""Mines hard negatives for contrastive training: unlike vectors that score close below a positive.

Candidates are extended by one component that gives them all the same norm, so high products
are short distances.  They are dealt to shards by their nearest pivot, and each shard is a cover
tree.  The covering radius of a node bounds every product inside it.  Windows of wanted scores
only travel to shards, and descend to nodes, that can hold such a score; leaves are compared
exactly.  Vectors stay where their shard is, and windows stream past them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroster.llm.common import Shared, table, written

#: Vectors in a shard, pivots that deal them (a bound on what is broadcast), and vectors in a leaf.
SHARD, PIVOTS, LEAF = 8192, 256, 128
#: Each level's covering radius is this many times smaller than the one above; a node has at most FAN covered children.
STEP, FAN = 1.3, 32
#: Windows and vectors compared at once.
BLOCK = 1024
ROW = "shard long, kind int, id long, tag long, label long, vector array<double>, low double, high double, same boolean"


@dataclass
class Windows:
    """Wanted scores of some anchors: between low and high, among equal or other labels."""

    id: np.ndarray
    tag: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: np.ndarray


def _columns(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """The columns of rows that hold a vector each, all of one length."""
    found = {name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names if name != "vector"}
    return found | {"vector": batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)}


def extended(vectors: np.ndarray, norm: float) -> np.ndarray:
    """``vectors`` with one more component, so that all have the length ``norm``."""
    return np.column_stack((vectors, np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))))


def product_range(queries: np.ndarray, centre: np.ndarray, radius: float, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product of each query with extended vectors within ``radius`` of ``centre``."""
    length = np.sqrt((queries**2).sum(axis=1))
    cosine = queries @ centre[:-1] / (np.maximum(length, 1e-300) * norm)
    # On the sphere that holds the candidates, the query's direction is this far from the centre.
    away = norm * np.sqrt(np.maximum(2 - 2 * cosine, 0))
    scale, slack = length / norm, 1e-9 * (1 + length * norm)
    greatest = scale * (norm**2 - np.maximum(away - radius, 0) ** 2 / 2)
    least = scale * (norm**2 - np.minimum(away + radius, 2 * norm) ** 2 / 2)
    return least - slack, greatest + slack


class CoverTree:
    """Nodes (centre, covering radius, rows, children) over the vectors of one shard; only leaves have rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm: float):
        self.ids, self.labels, self.vectors, self.norm = ids, labels, vectors, norm
        self.nodes: list[tuple] = []
        points = extended(vectors, norm)
        open_ = [(None, np.arange(len(ids)), points[0])]
        while open_:
            parent, rows, centre = open_.pop()
            away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
            radius, node = float(away.max()), len(self.nodes)
            self.nodes.append((centre, radius, rows, []))
            if parent is not None:
                self.nodes[parent][3].append(node)
            if len(rows) <= LEAF or radius <= 1e-9 * norm:
                continue
            # Cover the rows by balls of the next level's radius, beginning around the node's own centre.
            self.nodes[node] = (centre, radius, rows[:0], self.nodes[node][3])
            for _ in range(FAN):
                near = away <= radius / STEP
                if near.any():
                    open_.append((node, rows[near], centre))
                    rows = rows[~near]
                if not len(rows):
                    break
                centre = points[rows[0]]
                away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
            if len(rows):
                # What so many balls leave uncovered lies far apart: compare it directly.
                around = float(np.sqrt(((points[rows] - self.nodes[node][0]) ** 2).sum(axis=1)).max())
                self.nodes[node][3].append(len(self.nodes))
                self.nodes.append((self.nodes[node][0], around, rows, []))

    def search(self, asked: Windows, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, vector, score) of the k highest scores in each window, ties to smaller ids."""
        floor = asked.low.copy()
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

        def reached(node: int, rows: np.ndarray) -> tuple[float, int, np.ndarray]:
            least, greatest = product_range(asked.vector[rows], *self.nodes[node][:2], self.norm)
            inside = (greatest >= floor[rows]) & (least <= asked.high[rows])
            return -greatest[inside].max(initial=-np.inf), node, rows[inside]

        heap = [reached(0, np.arange(len(asked.id)))]
        while heap:
            _, node, rows = heapq.heappop(heap)
            _, _, rows = reached(node, rows)  # scores found since may rule it out
            if not len(rows):
                continue
            members, children = self.nodes[node][2:]
            for child in children:
                found = reached(child, rows)
                if len(found[2]):
                    heapq.heappush(heap, found)
            for start in range(0, len(members), BLOCK):
                part = members[start : start + BLOCK]
                scores = asked.vector[rows] @ self.vectors[part].T
                fits = (scores >= floor[rows, None]) & (scores <= asked.high[rows, None]) & (self.ids[part] != asked.id[rows, None])
                fits &= (self.labels[part] == asked.label[rows, None]) == asked.same[rows, None]
                row, column = np.nonzero(fits)
                best = self._leading(best, (rows[row], part[column], scores[row, column]), floor, k)
        return best

    def _leading(self, best: tuple, new: tuple, floor: np.ndarray, k: int) -> tuple:
        """Each window's k best of both; raises ``floor`` to the score of the k-th."""
        window, vector, score = (np.concatenate(pair) for pair in zip(best, new))
        order = np.lexsort((self.ids[vector], -score, window))
        window, vector, score = window[order], vector[order], score[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == k - 1
        floor[window[last]] = np.maximum(floor[window[last]], score[last])
        return window[rank < k], vector[rank < k], score[rank < k]


class Shards:
    """Vectors (id, label, vector) dealt by their nearest pivot into shards of bounded size."""

    def __init__(self, points: DataFrame, rows: int, norm: float):
        session, self.norm = points.sparkSession, norm
        wanted = min(PIVOTS, -(-rows // SHARD))
        chosen = points.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
        pivots = extended(np.array([r["vector"] for r in chosen], float).reshape(len(chosen), -1), norm)
        shared = Shared(session, pivots)

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = extended(_columns(batch)["vector"], norm)
                cell = (own @ shared.value.T).argmax(axis=1)  # all have one norm, so this is the nearest
                away = np.sqrt(((own - shared.value[cell]) ** 2).sum(axis=1))
                columns = {name: batch[name] for name in batch.schema.names}
                yield pa.RecordBatch.from_pydict(columns | {"cell": pa.array(cell.astype(np.int32)), "away": pa.array(away)})

        placed = written(points.mapInArrow(dealt, "id long, label long, vector array<double>, cell int, away double"), "placed")
        sizes = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
        self.cells = [(pivots[c], r["radius"], -(-r["n"] // SHARD), c) for c, r in sorted(sizes.items())]
        # Crowded cells, such as one of equal vectors, are split by the hash of the id.
        parts = F.element_at(F.array(*(F.lit(-(-sizes[c]["n"] // SHARD) if c in sizes else 1) for c in range(len(pivots)))), F.col("cell") + 1)
        shard = F.col("cell") * F.lit(1 << 32) + F.pmod(F.xxhash64("id"), parts)
        blank = [F.lit(None).cast(kind).alias(name) for name, kind in (("low", "double"), ("high", "double"), ("same", "boolean"))]
        self.rows = placed.select(shard.alias("shard"), F.lit(0).alias("kind"), "id", F.lit(0).cast("long").alias("tag"), "label", "vector", *blank)

    def _sent(self, windows: DataFrame, home: bool) -> DataFrame:
        """``windows`` once for each shard that may answer them: the most promising one, or all others."""
        shared, norm = Shared(windows.sparkSession, self.cells), self.norm

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = _columns(batch)
                ranges = [product_range(asked["vector"], centre, radius, norm) for centre, radius, _, _ in shared.value]
                least, greatest = (np.array(bounds) for bounds in zip(*ranges))
                first = greatest.argmax(axis=0)
                for k, (_, _, parts, cell) in enumerate(shared.value):
                    fits = (greatest[k] >= asked["low"]) & (least[k] <= asked["high"])
                    for part in range(parts):
                        own = (first == k) & (asked["id"] % parts == part)
                        rows = np.flatnonzero(own if home else fits & ~own)
                        if len(rows):
                            sent = {name: batch[name].take(pa.array(rows)) for name in batch.schema.names}
                            shard, kind = np.full(len(rows), (cell << 32) + part), np.ones(len(rows), np.int32)
                            yield pa.RecordBatch.from_pydict({"shard": pa.array(shard), "kind": pa.array(kind)} | sent)

        return windows.mapInArrow(routed, ROW)

    def _answered(self, sent: DataFrame, k: int) -> DataFrame:
        """(anchor, tag, id, score): the k best of each shard for each window sent to it."""
        norm = self.norm

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held, tree = None, [], None
            for batch in batches:
                keys, kinds = batch["shard"].to_numpy(), batch["kind"].to_numpy()
                cuts = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0) | (np.diff(kinds) != 0))))[: len(keys)]
                for low, high in zip(cuts, np.append(cuts[1:], len(keys))):
                    if keys[low] != shard:
                        shard, held, tree = keys[low], [], None
                    if kinds[low] == 0:
                        part = _columns(batch.slice(low, high - low).select(["id", "label", "vector"]))
                        held.append((part["id"], part["label"], part["vector"]))
                        continue
                    tree = tree or CoverTree(*map(np.concatenate, zip(*held)), norm)
                    for start in range(low, high, BLOCK):
                        part = _columns(batch.slice(start, min(BLOCK, high - start)).drop_columns(["shard", "kind"]))
                        window, vector, score = tree.search(Windows(**part), k)
                        found = (part["id"][window], part["tag"][window], tree.ids[vector], score)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["anchor", "tag", "id", "score"])

        dealt = self.rows.union(sent).repartition("shard").sortWithinPartitions("shard", "kind")
        return dealt.mapInArrow(searched, "anchor long, tag long, id long, score double")

    def search(self, windows: DataFrame, k: int) -> DataFrame:
        """(anchor, tag, rank, id, score): the k highest scores in each window.

        ``windows`` has (id, tag, label, vector, low, high, same), one row for each id and tag.  Each
        first asks one shard; the k-th score found there rules out most others.
        """
        windows = written(windows, "windows")
        first = written(self._answered(self._sent(windows, home=True), k), "first")
        kth = first.groupBy(F.col("anchor").alias("id"), "tag").agg(F.min("score").alias("least"), F.count("*").alias("n"))
        known = windows.join(kth.where(F.col("n") >= k), ["id", "tag"], "left").withColumn("low", F.greatest("low", "least"))
        rest = self._answered(self._sent(known.select(*windows.columns), home=False), k)
        order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "id")
        ranked = first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("anchor", "tag", "rank", "id", "score")


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of hard negatives.

    ``vectors`` has (id long, label long, vector array<double>) without nulls; scores are inner products,
    exact for whole numbers up to 2**53.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores.  Its negatives for each are the ``negatives`` rows of other labels with
    the highest scores from ``least`` to ``most`` hundredths of the positive's.  Ties go to smaller ids.
    Of rows that share an id the smallest counts; short vectors count as filled up with zeros.
    """
    single = vectors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    points = written(single, "points")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width, norm = points.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    if not rows:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
        return points.sparkSession.createDataFrame([], schema)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(width, 1)) - F.size("vector")))
    points = points.withColumn("vector", filled)
    shards = Shards(points, rows, max(1.0, norm * (1 + 1e-12)))
    anchors = points.where(is_anchor)
    span = lambda low, high, same: (low.cast("double").alias("low"), high.cast("double").alias("high"), F.lit(same).alias("same"))
    everything = span(F.lit(float("-inf")), F.lit(float("inf")), True)
    like = written(shards.search(anchors.select("id", F.lit(0).cast("long").alias("tag"), "label", "vector", *everything), positives), "positives")
    score = F.col("score").cast("decimal(20,0)")
    wanted = like.select(
        F.col("anchor").alias("id"), F.col("id").alias("tag"), *span(F.ceil(score * least / 100), F.floor(score * most / 100), False)
    ).where("low <= high")
    windows = wanted.join(anchors, "id").select("id", "tag", "label", "vector", "low", "high", "same")
    unlike = shards.search(windows, negatives).select("anchor", "tag", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = like.select("anchor", F.col("id").alias("tag"), F.col("score").alias("positive_score"))
    return pairs.join(unlike, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, on components in steps of 1/256.

    Rows without a label, a vector or with a component that is null or not finite take no part.
    Every seventh id moves to the next label, as wrongly labelled rows would.
    """
    rows = table(spark, tables_dir, "embeddings").where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = rows.where(F.coalesce(fine, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"), steps.alias("vector")
    )
    found = mine_negatives(vectors, F.col("id") % 50 == 0)
    scores = [F.col(name).cast("long").alias(name) for name in ("positive_score", "negative_score")]
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *scores)
