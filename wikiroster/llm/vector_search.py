"""Exact top-k search by inner product with ball trees, one per shard of the vectors.

A ball with centre c and radius r holds no vector whose product with a query q exceeds
q.c + |q| r.  Each tree is searched from the ball with the highest bound down, and balls
below a query's current k-th score are left out.  A query first searches the shard it
falls in; the k-th score found there goes with it to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiroster.llm.common import table, written

#: Vectors in a shard and queries in a block: the sizes that meet in one task.
SHARD, BLOCK = 32_768, 8_192
LEAF = 512


class BallTree:
    """Balls over the rows of a matrix; children halve their parent along its widest direction."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids, self.balls = vectors, ids, []
        if len(ids):
            self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        inside = self.vectors[rows]
        centre = inside.mean(axis=0)
        away = ((inside - centre) ** 2).sum(axis=1)
        ball = len(self.balls)
        self.balls.append(None)
        children = ()
        if len(rows) > LEAF and away.max() > 0:
            one = inside[away.argmax()]
            other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(inside @ (other - one), kind="stable")
            half = len(rows) // 2
            children = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        self.balls[ball] = (centre, float(np.sqrt(away.max())), rows, children)
        return ball

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query row, score, id) of each query's k best vectors but those with the id ``own``.

        ``floor`` holds scores that k other vectors are known to reach; ties go to smaller ids.
        """
        found = (np.empty(0, np.int64), np.empty(0), np.empty(0, self.ids.dtype))
        if not self.balls or not len(queries):
            return found
        floor, norms = floor.copy(), np.sqrt((queries**2).sum(axis=1))

        def bounds(ball: int, rows: np.ndarray) -> np.ndarray:
            centre, radius = self.balls[ball][:2]
            reach = queries[rows] @ centre + norms[rows] * radius
            return reach + 1e-9 * (1 + np.abs(reach))

        everyone = np.arange(len(queries))
        first = bounds(0, everyone)
        heap = [(-first.max(), 0, everyone, first)]
        while heap:
            _, ball, rows, reach = heapq.heappop(heap)
            rows = rows[reach >= floor[rows]]
            if not len(rows):
                continue
            members, children = self.balls[ball][2:]
            if children:
                for child in children:
                    reach = bounds(child, rows)
                    heapq.heappush(heap, (-reach.max(), child, rows, reach))
                continue
            for part in np.array_split(members, -(-len(members) // LEAF)):
                scores = queries[rows] @ self.vectors[part].T
                row, column = np.nonzero((scores >= floor[rows, None]) & (self.ids[part][None, :] != own[rows, None]))
                new = (rows[row], scores[row, column], self.ids[part][column])
                found, floor = _best(tuple(map(np.concatenate, zip(found, new))), floor, k)
        return found


def _best(found: tuple[np.ndarray, ...], floor: np.ndarray, k: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Keeps each query's k best results and raises ``floor`` to its k-th score."""
    query, score, ids = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    starts = np.searchsorted(query, query)
    rank = np.arange(len(query)) - starts
    last = order[rank == k - 1]
    floor[found[0][last]] = np.maximum(floor[found[0][last]], score[last])
    keep = order[rank < k]
    return (found[0][keep], score[keep], ids[keep]), floor


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    if not len(sizes):
        return np.zeros((0, 0))
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), sizes.max()))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes])] = flat
    return out


def _search(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k best vectors of the shard it is sent to, as (query_id, vec_id, score)."""

    def searched(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        base, wanted = _matrix(vectors["vector"]), _matrix(asked["vector"])
        width = max(base.shape[1], wanted.shape[1])
        base, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (base, wanted))
        own = asked["id"].to_numpy()
        tree = BallTree(base, vectors["id"].to_numpy())
        query, score, ids = tree.search(wanted, own, asked["floor"].to_numpy().copy(), k)
        return pa.table({"query_id": own[query].astype(np.int64), "vec_id": ids.astype(np.int64), "score": score})

    near = shards.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return near.applyInArrow(searched, "query_id long, vec_id long, score double")


def _leading(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the highest inner product.

    ``vectors`` has (id long, vector array<double>), without nulls and with unique ids.
    Rows for which ``is_query`` holds are searched against all rows but themselves; ties go
    to the smaller id.  Vectors of unequal length are compared as if filled up with zeros.
    """
    stored = written(vectors.select("id", "vector", is_query.alias("asked")), "vectors")
    rows, asked = stored.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, -(-rows // SHARD)), max(1, -(-asked // BLOCK))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = stored.select(home.alias("shard"), each_block, "id", "vector")
    queries = stored.where("asked").select(home.alias("shard"), block.alias("block"), "id", "vector")
    first = written(_search(dealt, queries.withColumn("floor", F.lit(float("-inf"))), k), "first")
    # The k-th score of the first search is a floor for all others.
    kth = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floor = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(float("-inf")))
    known = queries.join(kth, queries["id"] == kth["query_id"], "left").withColumn("floor", floor)
    others = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    sent = known.select(F.col("shard").alias("home"), others.alias("to"), "block", "id", "vector", "floor").where("to <> home")
    # New names keep the two sides of the search apart, as both come from one table.
    sent = sent.select(F.col("to").alias("shard"), *(F.col(c).alias(c) for c in ("block", "id", "vector", "floor")))
    rest = _search(dealt, sent, k)
    return _leading(first.union(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components in steps of 1/64."""
    rows = table(spark, tables_dir, "embeddings").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    scaled = F.transform("embedding", lambda x: x.cast("double") * 64)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.coalesce(fine, F.lit(False))).select(
        F.col("vec_id").alias("id"), F.transform(scaled, lambda x: F.floor(x).cast("double")).alias("vector")
    )
    found = top_k(vectors, F.col("id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("long"))
