"""Whitening of embeddings from an incrementally updated eigendecomposition.

Every partition keeps the spectrum of what it has read: the eigenvalues and
eigenvectors of the scatter about its mean. New rows enter as centred rank-one
updates, whose eigenvalues solve a secular equation; directions that an update
leaves alone, or that share an eigenvalue, are deflated. Partitions' spectra are
joined by the same updates. A last pass over all rows refines the leading
directions by the Rayleigh-Ritz method.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import saved, table

BLOCK = 8192  # rows reduced together before they update a spectrum
GROUPS = 16  # of partitions whose spectra are joined in tasks; the driver joins the groups' own
SPARE = 8  # directions refined beside those asked for
STEPS = 64  # of bisection, enough for every bit of a root
EPS = float(np.finfo(float).eps)


def add_vector(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of a symmetric matrix after ``vector`` times itself is added."""
    values, basis = values.copy(), basis.copy()
    z = basis.T @ vector
    small = 8 * EPS * max(float(np.abs(values).max(initial=0)), float(z @ z))
    active: list[int] = []
    for i in np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > small):
        if active and values[i] - values[active[-1]] <= small:  # turn the pair until one of them has no share
            j, r = active[-1], np.hypot(z[i], z[active[-1]])
            c, s = z[i] / r, z[j] / r
            basis[:, [j, i]] = basis[:, [j, i]] @ np.array([[c, s], [-s, c]])
            z[j], z[i], active[-1] = 0.0, r, i
        else:
            active.append(i)
    if not active:
        return values, basis

    # Root i of 1 + sum(w^2 / (d - x)) lies between d[i] and d[i + 1]; it is found as a distance from the nearer one.
    d, w = values[active], z[active]
    width = np.r_[np.diff(d), w @ w]
    between = d[None, :] - d[:, None]
    right = 1 + (w**2 / (between - width[:, None] / 2)).sum(1) < 0
    right[-1] = False
    pole = np.arange(len(d)) + right
    from_pole, side = d[None, :] - d[pole][:, None], np.where(right, -1.0, 1.0)
    high = np.r_[width[:-1] / 2, width[-1]]
    low = high * 2.0**-130
    for _ in range(STEPS):
        middle = np.where(high > 4 * low, np.sqrt(low * high), (low + high) / 2)
        beyond = (1 + (w**2 / (from_pole - (side * middle)[:, None])).sum(1) < 0) == (side > 0)
        low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
    away = from_pole - (side * high)[:, None]  # d[j] - root i

    # The update that has exactly these roots gives orthogonal eigenvectors.
    ratio = -away / np.where(np.eye(len(d), dtype=bool), 1.0, between.T)
    exact = np.sqrt(np.abs(ratio.prod(0))) * np.sign(w)
    turn = exact[:, None] / away.T
    values[active] = d[pole] + side * high
    basis[:, active] = basis[:, active] @ (turn / np.sqrt((turn**2).sum(0)))
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number and sums of rows of whole numbers, and the eigendecomposition of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim, np.int64), np.zeros(dim), np.eye(dim))

    def add(self, n: int, sums: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` rows with these sums, whose scatter is the sum of each direction times itself."""
        if n and self.n:
            shift = sums / n - self.sums / self.n
            directions = np.vstack([directions, shift * np.sqrt(self.n * n / (self.n + n))])
        for vector in directions:
            self.values, self.basis = add_vector(self.values, self.basis, vector)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, x: np.ndarray) -> None:
        """Take in rows; their centred block is first reduced to as many rows as there are dimensions."""
        for at in range(0, len(x), BLOCK):
            own = x[at:at + BLOCK]
            sums = own.sum(0)
            self.add(len(own), sums, np.linalg.qr(own - sums / len(own), mode="r"))

    def join(self, other: Spectrum) -> None:
        some = other.values > 0
        self.add(other.n, other.sums, (other.basis[:, some] * np.sqrt(other.values[some])).T)

    def row(self) -> list:
        return [self.n, self.sums.tobytes(), self.values.tobytes(), self.basis.tobytes()]

    @classmethod
    def of(cls, n: int, sums: bytes, values: bytes, basis: bytes) -> Spectrum:
        size = len(values) // 8
        return cls(int(n), np.frombuffer(sums, np.int64), np.frombuffer(values),
                   np.frombuffer(basis).reshape(size, size))


FIELDS = ["n", "sums", "values", "basis"]


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def spectrum(vectors: DataFrame, dim: int) -> Spectrum:
    """The spectrum of the column ``x`` (arrays of ``dim`` whole numbers)."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(dim)
        for batch in batches:
            own.add_rows(_matrix(batch.column(0), dim))
        if own.n:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in own.row()], FIELDS)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        whole = Spectrum.empty(dim)
        for row in rows[FIELDS].itertuples(index=False):
            whole.join(Spectrum.of(*row))
        return pd.DataFrame([whole.row()], columns=FIELDS)

    schema = "n bigint, sums binary, values binary, basis binary"
    parts = (vectors.select("x").mapInArrow(fit, schema).withColumn("part", F.spark_partition_id() % GROUPS)
             .groupBy("part").applyInPandas(joined, schema)).collect()  # one row for each group
    whole = Spectrum.empty(dim)
    for row in parts:
        whole.join(Spectrum.of(*row))
    return whole


def _second_moments(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors' coordinates on ``axes``, added up over all rows."""
    dim, size = axes.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = ((n * _matrix(batch.column(0), dim) - sums) / n) @ axes
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())],
                                         ["cell", "total"])

    cells = (vectors.select("x").mapInArrow(products, "cell int, total double").groupBy("cell")
             .agg(F.sum("total").alias("total")).orderBy("cell").collect())
    return np.array([c["total"] for c in cells]).reshape(size, size) / n


def whole_numbers(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
                  shift: int = 100_000) -> DataFrame:
    """Rows (id, x) with components floor(scale * c) + shift, without null, empty or non-finite vectors."""
    c = F.col(f"`{vector}`").cast("array<double>")
    odd = F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (rows.where((F.size(c) > 0) & ~odd)
            .select(F.col(f"`{key}`").alias("id"), F.transform(c, lambda v: F.floor(v * scale) + shift).alias("x")))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each row of ``whole_numbers`` on the leading principal components, scaled to unit variance.

    Returns one row per vector and component: id, ``component`` (from 1, by
    falling variance), ``n``, ``deviation`` (the exact sum of (n * x - sums)^2,
    null if it needs more than 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most). Vectors shorter
    than the longest count as ending in zeros. A component without any variance
    has a null ``whitened``.
    """
    vectors = saved(vectors, "whole-numbers")
    dim = vectors.agg(F.max(F.size("x"))).first()[0] or 1
    padded = vectors.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dim) - F.size("x"))))
    whole = spectrum(padded, dim)
    n, sums, count = max(whole.n, 1), whole.sums, min(components, dim)
    leading = whole.basis[:, ::-1][:, :min(dim, components + SPARE)]
    variance, turn = np.linalg.eigh(_second_moments(padded, n, sums, leading))
    variance, axes = variance[::-1][:count], (leading @ turn[:, ::-1])[:, :count]
    total = float(whole.values.sum()) / n
    some = variance > total * dim * EPS
    axes = axes / np.sqrt(np.where(some, variance, np.inf))
    unit = _second_moments(padded, n, sums, axes)[np.ix_(some, some)]
    error = float(np.abs(unit - np.eye(len(unit))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch.column(1), dim) - sums
            if float(np.abs(away).max(initial=0))**2 * dim < 2**62:
                deviation = (away**2).sum(1).tolist()
            else:
                deviation = [v if v < 2**63 else None for v in (away.astype(object)**2).sum(1)]
            y = (away / n) @ axes
            y = pa.array(y.ravel(), mask=np.tile(~some, len(y)))
            ends = pa.array(np.arange(batch.num_rows + 1) * count, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()),
                                              pa.ListArray.from_arrays(ends, y)], ["id", "deviation", "y"])

    kind = vectors.schema["id"].dataType.simpleString()
    share = F.array(*[F.lit(float(v / total) if s else 0.0) for v, s in zip(variance, some)])
    return (padded.select("id", "x").mapInArrow(project, f"id {kind}, deviation bigint, y array<double>")
            .select("id", "deviation", F.posexplode("y").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components."""
    return whiten(whole_numbers(table(spark, folder, "embeddings"))).withColumnRenamed("id", "vec_id")
