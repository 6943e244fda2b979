"""Whitened embeddings: projections on the principal components, each with variance one.

Every partition keeps the eigenvalues and eigenvectors of the scatter of its vectors, and
takes in one vector at a time: the scatter changes by one centred product of the vector
with itself, whose effect on a known spectrum is told by the roots of the secular equation.
Spectra of partitions are combined the same way, one component after the other. A last
pass over all vectors (Rayleigh-Ritz) makes the result exact to double precision.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.vectors import finite, for_each_length
from factorlab.operators.pooling import pooled_sums
from factorlab.session import cut_lineage

#: Spectra that one task combines; what is left after one step is combined in the next.
FAN_IN = 16
#: How often the interval of a root is halved: to a millionth of a millionth.
HALVINGS = 40
#: Components with less than this share of all variance have none but for rounding.
LEAST_SHARE = 1e-14


def secular_update(values: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``diag(values) + change change'``, for rising ``values``.

    Deflation: a place where ``change`` is nothing keeps its eigenvalue, and of equal
    eigenvalues all but one are kept by turning their plane until ``change`` is nothing there.
    """
    n = len(values)
    turn, change = np.eye(n), change.copy()
    small = 8 * np.finfo(float).eps * max(values[-1], change @ change, np.finfo(float).tiny)
    for i in np.flatnonzero(np.diff(values) <= small):
        if length := np.hypot(change[i], change[i + 1]):
            c, s = change[i + 1] / length, change[i] / length
            turn[:, [i, i + 1]] = turn[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            change[i], change[i + 1] = 0.0, length
    live = np.flatnonzero(change * change > small * np.finfo(float).eps)
    out = values.copy()
    if len(live):
        pole, weight = values[live], change[live] ** 2
        gap = np.append(np.diff(pole), weight.sum())
        away = pole[None, :] - pole[:, None]  # from each root's pole to all poles
        # 1 + sum(weight / (pole - root)) rises from each pole to the next: halve the interval of every root at once.
        low, step, terms = np.zeros(len(live)), gap, np.empty_like(away)
        for _ in range(HALVINGS):
            step = step / 2
            np.subtract(away, (low + step)[:, None], out=terms)
            np.reciprocal(terms, out=terms)
            low += step * (terms @ weight < -1)
        root = low + step / 2
        distance = away - root[:, None]
        # The weights that have exactly these roots; with them the eigenvectors are orthogonal however close roots are.
        between = away.T + np.eye(len(live))
        ratio = -distance / np.where(np.eye(len(live), dtype=bool), 1.0, -between)
        vectors = np.sqrt(np.abs(np.prod(ratio, axis=0)))[None, :] * np.sign(change[live]) / distance
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        out[live] = pole + root
        turn[:, live] = turn[:, live] @ vectors.T
    order = np.argsort(out, kind="stable")
    return out[order], turn[:, order]


@dataclass
class Spectrum:
    """How many vectors there were, their mean, and the eigenvalues and eigenvectors of their scatter around it."""

    count: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0.0, np.zeros(length), np.zeros(length), np.eye(length))

    def _rank_one(self, change: np.ndarray) -> None:
        self.values, turn = secular_update(self.values, self.vectors.T @ change)
        self.vectors = self.vectors @ turn

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self._rank_one(away * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.mean = self.mean + away / self.count

    def combine(self, other: Spectrum) -> None:
        count, away = self.count + other.count, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._rank_one(vector * np.sqrt(value))
        self._rank_one(away * np.sqrt(self.count * other.count / count))
        self.mean, self.count = self.mean + away * other.count / count, count

    def row(self, part: int) -> pd.DataFrame:
        numbers = np.concatenate([[self.count], self.mean, self.values, self.vectors.ravel()])
        return pd.DataFrame({"part": [part], "numbers": [numbers]})

    @classmethod
    def read(cls, numbers: np.ndarray, length: int) -> Spectrum:
        mean, values, vectors = np.split(numbers[1:], [length, 2 * length])
        return cls(numbers[0], mean, values, vectors.reshape(length, length))


def fit_spectrum(rows: DataFrame, length: int, shift: np.ndarray) -> Spectrum:
    """The spectrum of the vectors ``x`` less ``shift``: one for each partition, combined ``FAN_IN`` at a time."""
    schema = "part int, numbers array<double>"

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Spectrum.empty(length)
        for batch in batches:
            for x in batch["x"]:
                own.add(x - shift)
        if own.count:
            yield own.row(TaskContext.get().partitionId())

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        first, *others = [Spectrum.read(n, length) for n in group["numbers"]]
        for other in others:
            first.combine(other)
        return first.row(int(group["part"].iloc[0]) // FAN_IN)

    spectra = cut_lineage(rows.mapInPandas(fit, schema))
    while spectra.count() > 1:
        spectra = cut_lineage(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, schema))
    return Spectrum.read(spectra.toPandas()["numbers"].iloc[0], length)


def _whiten(rows: DataFrame, length: int, components: int) -> DataFrame:
    schema = ("key long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    count, *total = rows.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(length)]).first()
    if not count:
        return rows.sparkSession.createDataFrame([], schema)
    total = np.array(total, np.int64)

    def centred(x: pd.Series) -> np.ndarray:
        """``n x - S``, whole numbers: nothing is rounded before the mean is taken off."""
        return count * np.stack(x.to_list()) - total

    start, _ = np.linalg.qr(fit_spectrum(rows, length, total / count).vectors)

    def project(batch: pd.DataFrame) -> dict[int, np.ndarray]:
        own = centred(batch["x"]) / count @ start
        return {0: (own.T @ own).ravel()}

    values, turn = np.linalg.eigh(pooled_sums(rows, project)[0].reshape(length, length) / count)
    values, axes = np.maximum(values[::-1], 0), (start @ turn)[:, ::-1]
    share = values / max(values.sum(), np.finfo(float).tiny)
    used = min(components, length)
    real = share[:used] > LEAST_SHARE
    scale = np.where(real, np.sqrt(np.where(real, values[:used], 1)), np.nan)

    def whitened(x: np.ndarray) -> np.ndarray:
        return x / count @ axes[:, :used] / scale

    def spread(batch: pd.DataFrame) -> dict[int, np.ndarray]:
        own = whitened(centred(batch["x"]))[:, real]
        return {0: np.concatenate([own.sum(axis=0), (own.T @ own).ravel()])}

    mean, square = np.split(pooled_sums(rows, spread)[0] / count, [real.sum()])
    covariance = square.reshape(len(mean), len(mean)) - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(len(mean))).max(initial=0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = centred(batch["x"])
                fits = (x.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
                deviation = pd.array((x * x).sum(axis=1), "Int64")
                deviation[~fits] = pd.NA
                yield pd.DataFrame({
                    "key": np.repeat(batch["key"].to_numpy(), used), "component": np.tile(np.arange(1, used + 1), len(x)),
                    "n": count, "deviation": deviation.repeat(used), "whitened": whitened(x).ravel(),
                    "explained": np.tile(share[:used], len(x)), "identity_error": error})

    return rows.mapInPandas(run, schema)


def whiten_vectors(vectors: DataFrame, key: str, vector: str, components: int = 32, scale: int = 64) -> DataFrame:
    """(``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``) for each vector
    and each of the first ``components`` principal components.

    Each number becomes a whole one, ``x = floor(scale * number) + 1000000``. Components go
    by falling variance; ``explained`` is their share of it. ``whitened`` is the centred
    vector's part along the component over the standard deviation there; null if there is
    no variance along it. ``n`` is the number of vectors, ``deviation`` the sum of
    ``(n x - total)^2`` over the dimensions, null if it does not fit 64 bits.
    ``identity_error`` tells how far the covariance of all that is whitened lies from the
    identity, at its worst entry.

    Vectors that are null or hold null or non-finite numbers are left out. Vectors of each
    length are whitened on their own. Repeated rows and keys count as often as they come.
    An empty table gives an empty table.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + 1_000_000)
    rows = cut_lineage(vectors.where(finite(F.col(vector))).select(F.col(key).cast("long").alias("key"), whole.alias("x")))
    return for_each_length(rows, "x", lambda own, length: _whiten(own, length, components))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` on their 32 strongest components, with variance one on each."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return whiten_vectors(vectors, "vec_id", "embedding").withColumnRenamed("key", "vec_id")
