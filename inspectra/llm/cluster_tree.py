"""Approximate nearest neighbours with hierarchical k-means trees.

A tree over a bounded sample divides space into cells of similar size. The
vectors of a cell form a tree of their own. A query visits leaves best first:
a priority queue holds the branches not taken, so the next leaf is always the
one whose centre is nearest among all that remain. How many cells and leaves to
visit is widened until queries set aside for it find enough of their true
neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import saved, table

SAMPLE = 65_536  # vectors that the upper tree is fitted on
CELL = 8192  # vectors for which there is a cell, and most that share a lower tree
MOST_CELLS = 2048
LEAF = 64
FANOUT = 8
ROUNDS = 8
QUERIES = 512  # that search a tree together
TRIALS = 256  # queries that tell how far to widen
RECALL = 0.97


class Tree:
    """Nodes with a centre, first and last position in ``order``, and first and last child; leaves have none."""

    def __init__(self, centres: np.ndarray, spans: np.ndarray, order: np.ndarray | None = None):
        self.centres, self.spans, self.order = centres, spans, order
        self.squares = (centres**2).sum(1)
        self.leaf = np.cumsum(spans[:, 2] == spans[:, 3]) - 1  # numbers of the leaves

    @classmethod
    def fit(cls, x: np.ndarray, leaf_rows: int) -> Tree:
        """Split by k-means until a leaf has at most ``leaf_rows`` vectors, or only equal ones."""
        rng = np.random.default_rng(len(x))
        order, spans, centres, at = np.arange(len(x)), [[0, len(x), 0, 0]], [x.mean(0)], 0
        while at < len(spans):
            start, stop, *_ = spans[at]
            if stop - start > leaf_rows:
                own = order[start:stop]
                near, found = _k_means(x[own], min(FANOUT, -(-(stop - start) // leaf_rows)), rng)
                if len(found) > 1:
                    order[start:stop] = own[np.argsort(near, kind="stable")]
                    ends = start + np.r_[0, np.cumsum(np.bincount(near, minlength=len(found)))]
                    spans[at][2:] = len(spans), len(spans) + len(found)
                    spans += [[a, b, 0, 0] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                    centres += list(found)
            at += 1
        return cls(np.array(centres), np.array(spans, np.int64), order)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distances from every query to every centre, less the query's own square."""
        return self.squares - 2 * queries @ self.centres.T

    def visit(self, distances: np.ndarray) -> Iterator[int]:
        """The leaves, best first, for one query's distances to the centres."""
        queue, spans = [(0.0, 0)], self.spans
        while queue:
            node = heapq.heappop(queue)[1]
            first, last = spans[node, 2], spans[node, 3]
            if first == last:
                yield node
            for child in range(first, last):
                heapq.heappush(queue, (distances[child], child))

    def place(self, x: np.ndarray) -> np.ndarray:
        """The number of the leaf that each vector belongs to, from the nearest centre on every level."""
        out, open_ = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while open_:
            node, rows = open_.pop()
            first, last = self.spans[node, 2:]
            if first == last:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = np.argmin(self.squares[first:last] - 2 * x[rows] @ self.centres[first:last].T, 1)
                open_ += [(first + k, rows[near == k]) for k in range(last - first)]
        return out


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cluster and the centres; clusters that run empty are left out."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(ROUNDS):
        near = np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)
        held, near, n = np.unique(near, return_inverse=True, return_counts=True)
        member = np.zeros((len(held), len(x)))
        member[near, np.arange(len(x))] = 1
        centres = member @ x / n[:, None]
    return near, centres


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (row, id, v), without null ids and null, zero or non-finite vectors."""
    v = F.col(f"`{vector}`").cast("array<double>")
    odd = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (rows.where(F.col(f"`{key}`").isNotNull() & v.isNotNull() & ~odd & F.exists(v, lambda c: c != 0))
            .select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").cast("bigint").alias("id"),
                    v.alias("v")))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(column), dim))
    out[np.arange(dim) < sizes[:, None]] = column.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
    return out


class Index:
    """Trees over all vectors of a table from ``usable_vectors``, searched for the largest inner products.

    Vectors get one more component that makes them equally long; then the
    largest inner product is the smallest distance.
    """

    def __init__(self, vectors: DataFrame, k: int):
        self.k, spark = k, vectors.sparkSession
        # Of equal vectors, those with the smallest ids suffice for every answer, a query's own row aside.
        copies = Window.partitionBy("v").orderBy("id", "row")
        some = saved(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"),
                     "distinct-vectors")
        square = F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)
        count, dim, longest = some.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(square)).first()
        self.dim, self.longest, self.count = dim or 1, longest or 0.0, count
        self.cells = max(1, min(MOST_CELLS, -(-count // CELL)))
        fitted = some.select("v").orderBy(F.xxhash64("id", "row")).limit(SAMPLE).toArrow().column(0).combine_chunks()
        sample = self._lifted(_matrix(fitted, self.dim)) if count else np.zeros((1, self.dim + 1))
        self.upper = spark.sparkContext.broadcast(Tree.fit(sample, -(-len(sample) // self.cells)))
        self.trees = self._grown(some)

    def _lifted(self, x: np.ndarray) -> np.ndarray:
        return np.c_[x, np.sqrt(np.maximum(self.longest - (x**2).sum(1), 0))]

    def _grown(self, vectors: DataFrame) -> DataFrame:
        upper, dim, lifted = self.upper, self.dim, self._lifted

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = upper.value.place(lifted(_matrix(batch.column(2), dim)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], ["row", "id", "v", "cell"])

        def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            x = _matrix(pa.array(rows["v"], pa.list_(pa.float64())), dim)
            tree = Tree.fit(lifted(x), LEAF)
            return pd.DataFrame({
                "cell": [key[0]], "size": [len(x)], "ids": [rows["id"].to_numpy(np.int64)[tree.order].tobytes()],
                "rows": [rows["row"].to_numpy(np.int64)[tree.order].tobytes()], "vectors": [x[tree.order].tobytes()],
                "centres": [tree.centres.tobytes()], "spans": [tree.spans.tobytes()]})

        placed = saved(vectors.select("row", "id", "v").mapInArrow(
            place, "row bigint, id bigint, v array<double>, cell bigint"), "placed-vectors")
        parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("parts"))
        return saved(placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
                     .groupBy("cell", "part").applyInPandas(
                         grow, "cell bigint, size bigint, ids binary, rows binary, vectors binary, centres binary, "
                               "spans binary"), "cluster-trees")

    def search(self, queries: DataFrame, cells: int, leaves: int) -> DataFrame:
        """The best vectors found in so many cells and in so many leaves of each of their trees.

        Returns query (its row), query_id, id, score and, for the widening,
        ``cell_no`` and ``leaf_no``: when the cell and the leaf were visited.
        More is visited where fewer than ``k`` vectors have been met.
        """
        upper, dim, lifted, k = self.upper, self.dim, self._lifted, self.k
        sizes = {r["cell"]: r["size"] for r in self.trees.groupBy("cell").agg(F.sum("size").alias("size")).collect()}

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q = np.c_[_matrix(batch.column(2), dim), np.zeros(batch.num_rows)]
                chosen = []
                for i, distances in enumerate(upper.value.distances(q)):
                    met = number = 0
                    for node in upper.value.visit(distances):
                        if number >= cells and met > k:
                            break
                        cell = int(upper.value.leaf[node])
                        if cell in sizes:
                            chosen.append((i, cell, number))
                            met, number = met + sizes[cell], number + 1
                at, cell, number = np.array(chosen, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([*[c.take(pa.array(at)) for c in batch.columns], pa.array(cell),
                                                  pa.array(number)], ["query", "query_id", "q", "cell", "cell_no"])

        asked = saved(queries.select("row", "id", "v").mapInArrow(
            choose, "query bigint, query_id bigint, q array<double>, cell bigint, cell_no bigint"), "asked-cells")
        blocks = asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("blocks"))
        blocks = (asked.join(blocks, "cell").groupBy("cell", F.pmod(F.xxhash64("query"), F.col("blocks")).alias("block"))
                  .agg(F.collect_list(F.struct("query", "query_id", "q", "cell_no")).alias("queries")))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["query", "query_id", "id", "score", "cell_no", "leaf_no"]
            for batch in batches:
                for i in range(batch.num_rows):
                    asked_ = batch.column("queries").slice(i, 1).flatten()
                    query, query_id, cell_no = (asked_.field(c).to_numpy() for c in ("query", "query_id", "cell_no"))
                    q = _matrix(asked_.field("q"), dim)
                    ids, rows, x, centres, spans = (batch.column(c)[i].as_buffer() for c in
                                                    ("ids", "rows", "vectors", "centres", "spans"))
                    ids, rows = np.frombuffer(ids, np.int64), np.frombuffer(rows, np.int64)
                    x = np.frombuffer(x).reshape(-1, dim)
                    tree = Tree(np.frombuffer(centres).reshape(-1, dim + 1), np.frombuffer(spans, np.int64).reshape(-1, 4))
                    out = []
                    for j, distances in enumerate(tree.distances(np.c_[q, np.zeros(len(q))])):
                        seen, met = [], 0
                        for node in tree.visit(distances):
                            if len(seen) >= leaves and met > k:
                                break
                            seen.append(np.arange(tree.spans[node, 0], tree.spans[node, 1]))
                            met += len(seen[-1])
                        leaf = np.repeat(np.arange(len(seen)), [len(s) for s in seen])
                        at = np.concatenate(seen)
                        scores = (x[at] * q[j]).sum(1)  # the same sum for equal vectors, wherever they lie
                        good = rows[at] != query[j]
                        if good.sum() > k:
                            good &= scores >= np.partition(scores[good], -k)[-k]
                        at, leaf, scores = at[good], leaf[good], scores[good]
                        top = np.lexsort((ids[at], -scores))[:k]
                        out.append((np.full(len(top), query[j]), np.full(len(top), query_id[j]), ids[at][top], scores[top],
                                    np.full(len(top), cell_no[j]), leaf[top]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names)

        return blocks.join(self.trees, "cell").mapInArrow(
            best, "query bigint, query_id bigint, id bigint, score double, cell_no bigint, leaf_no bigint")

    def ranked(self, found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)

    def widths(self, queries: DataFrame, recall: float) -> tuple[int, int]:
        """The cheapest numbers of cells and leaves that find the share ``recall`` of true neighbours.

        Some queries visit every leaf of every cell, which is a brute-force
        search, and note when they met each neighbour.
        """
        trials = queries.orderBy(F.xxhash64("row")).limit(TRIALS)
        true = self.ranked(self.search(trials, self.cells, self.count)).select("cell_no", "leaf_no").toPandas()
        wanted, best = int(np.ceil(recall * len(true))), (self.cells, max(self.count, 1))
        for cells in range(1, self.cells + 1):
            leaf = np.sort(true["leaf_no"][true["cell_no"] < cells].to_numpy())
            if wanted and len(leaf) >= wanted and cells * (leaf[wanted - 1] + 1) < best[0] * best[1]:
                best = cells, int(leaf[wanted - 1]) + 1
        return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by largest inner product: query_id, rank, vec_id, score.

    Both tables come from ``usable_vectors``; a query never finds its own
    ``row``. At least the share ``recall`` of the true neighbours is found, as
    measured on some of the queries. Vectors shorter than the longest count as
    ending in zeros.
    """
    index = Index(vectors, k)
    found = index.ranked(index.search(queries, *index.widths(queries, recall)))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest found of every twentieth embedding."""
    vectors = saved(usable_vectors(table(spark, folder, "embeddings")), "usable-vectors")
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0))
