"""Exact top-k search by inner product with M-trees.

The vectors are dealt into shards of bounded size, and each shard is bulk
loaded into an M-tree: nodes hold a routing vector, a covering radius and the
distance to the parent's routing vector. A query walks each tree best first.
Distances already known bound those not yet computed by the triangle
inequality, so most nodes and vectors are skipped, never at the cost of a
result. Queries travel in blocks, and each shard answers with its k best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import saved, table

SHARD = 16_384
PAGE = 128
FANOUT = 16
QUERIES = 512


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the vectors in leaf pages, the nodes and the leaves' distances to their routing vector.

    Nodes are rows: routing vector (a position in the order), covering radius,
    distance to the parent's routing vector, largest norm, first and last
    position, first and last child node. Leaves have no children.
    """
    norms = np.sqrt((vectors**2).sum(1))
    order, nodes = np.arange(len(vectors)), []
    to_pivot = np.zeros(len(vectors))

    def add(start: int, stop: int, pivot: int, distance: np.ndarray, parent: float) -> None:
        own = order[start:stop]
        nodes.append([pivot, distance.max(), parent, norms[own].max(), start, stop, 0, 0])
        to_pivot[start:stop] = distance

    def away(rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(((vectors[rows] - vectors[pivot])**2).sum(1))

    add(0, len(vectors), 0, away(order, 0), 0.0)
    at = 0
    while at < len(nodes):
        pivot, radius, _, _, start, stop, _, _ = nodes[at]
        if stop - start > PAGE and radius > 0:
            own = order[start:stop].copy()
            pivots = [int(own[to_pivot[start:stop].argmax()])]  # far from each other, one after the other
            distances = [away(own, pivots[0])]
            while len(pivots) < FANOUT and (nearest := np.min(distances, 0)).max() > 0:
                pivots.append(int(own[nearest.argmax()]))
                distances.append(away(own, pivots[-1]))
            near = np.argmin(distances, 0)
            nodes[at][6] = len(nodes)
            first = start
            for k, p in enumerate(pivots):
                group = np.flatnonzero(near == k)
                order[first:first + len(group)] = own[group]
                add(first, first + len(group), p, distances[k][group], float(away(np.array([p]), int(pivot))[0]))
                first += len(group)
            nodes[at][7] = len(nodes)
        at += 1
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    table_ = np.array(nodes, np.float64)
    table_[:, 0] = place[table_[:, 0].astype(np.int64)]
    return order, table_, to_pivot


def best_first(query: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, to_pivot: np.ndarray, ids: np.ndarray,
               skip: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id), ties to the smaller id, among the vectors in leaf order that are not skipped.

    q.x = (|q|^2 + |x|^2 - d(q,x)^2) / 2, so a lower bound on a distance and the
    largest norm bound the score of a whole node.
    """
    square = float(query @ query)
    slack = 1e-6 * (square + float(nodes[0, 3])**2) + 1e-6

    def bound(least: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (square + norm**2 - np.maximum(least, 0)**2) / 2 + slack

    def distance(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[nodes[rows, 0].astype(np.int64)] - query)**2).sum(1))

    best: list[tuple[int, int]] = []  # the worst on top: (score, -id)
    root = np.array([0])
    away = distance(root)
    queue = [(-float(bound(away - nodes[0, 1], nodes[root, 3])[0]), 0, float(away[0]))]
    while queue:
        top, node, away_here = heapq.heappop(queue)
        if len(best) == k and -top < best[0][0]:
            break
        _, _, _, norm, start, stop, first, last = nodes[node]
        if last:
            rows = np.arange(int(first), int(last))
            least = np.abs(away_here - nodes[rows, 2]) - nodes[rows, 1]  # no distance computed yet
            if len(best) == k:
                rows = rows[bound(least, nodes[rows, 3]) >= best[0][0]]
            if rows.size:
                away = distance(rows)
                for b, r, d in zip(bound(away - nodes[rows, 1], nodes[rows, 3]), rows, away):
                    if len(best) < k or b >= best[0][0]:
                        heapq.heappush(queue, (-float(b), int(r), float(d)))
            continue
        rows = np.arange(int(start), int(stop))
        if len(best) == k:
            rows = rows[bound(np.abs(away_here - to_pivot[rows]), norm) >= best[0][0]]
        scores = vectors[rows] @ query
        if len(best) == k:
            hit = scores >= best[0][0]
            rows, scores = rows[hit], scores[hit]
        elif len(rows) > k:
            hit = scores >= np.partition(scores, -k - 1)[-k - 1]  # one more, as the query's own may be among them
            rows, scores = rows[hit], scores[hit]
        for r, s in zip(rows, scores):
            if not skip[r]:
                entry = (int(s), -int(ids[r]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
    return [(s, -i) for s, i in sorted(best, reverse=True)]


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Rows (row, id, dim, v) with integer components floor(scale * x), without null or non-finite vectors."""
    x = F.col(f"`{vector}`").cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (rows.where(x.isNotNull() & ~odd & F.col(f"`{key}`").isNotNull())
            .select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").cast("bigint").alias("id"),
                    F.size(x).alias("dim"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD) -> DataFrame:
    """Each query's k best vectors by inner product: query_id, rank, vec_id, score.

    Both tables come from ``whole_vectors``; a query never meets its own ``row``.
    Only vectors of its own length are compared. Scores are exact while they
    stay under 2**53.
    """
    shards = max(1, -(-vectors.count() // shard_rows))

    def load(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(rows["v"].to_numpy()) if key[1] else np.zeros((len(rows), 0))
        order, nodes, to_pivot = build_tree(own)
        return pd.DataFrame({"shard": [key[0]], "dim": [key[1]], "n": [len(rows)],
                             "ids": [rows["id"].to_numpy(np.int64)[order].tobytes()],
                             "rows": [rows["row"].to_numpy(np.int64)[order].tobytes()],
                             "vectors": [own[order].tobytes()], "nodes": [nodes.tobytes()],
                             "to_pivot": [to_pivot.tobytes()]})

    trees = saved(vectors.withColumn("shard", F.col("row") % shards).groupBy("shard", "dim").applyInPandas(
        load, "shard bigint, dim int, n int, ids binary, rows binary, vectors binary, nodes binary, to_pivot binary"),
        "metric-trees")
    counts = queries.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("blocks"))
    blocks = (queries.join(counts, "dim").groupBy("dim", F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block"))
              .agg(F.collect_list(F.struct("row", "id", "v")).alias("queries"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, rows = (np.frombuffer(row[c], np.int64) for c in ("ids", "rows"))
                own = np.frombuffer(row["vectors"]).reshape(row["n"], -1)
                nodes, to_pivot = np.frombuffer(row["nodes"]).reshape(-1, 8), np.frombuffer(row["to_pivot"])
                found = [(q["row"], q["id"], vec, score) for q in row["queries"]
                         for score, vec in best_first(np.array(q["v"], np.float64), own, nodes, to_pivot, ids,
                                                      rows == q["row"], k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                                 [pa.array([], pa.int64())] * 4, ["row", "query_id", "vec_id", "score"])

    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (blocks.join(trees, ["shard", "dim"]).mapInArrow(search, "row long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = saved(whole_vectors(table(spark, folder, "embeddings")), "whole-vectors")
    return top_k(vectors, vectors.where(F.col("id") % 100 == 0))
