"""Whitening of embeddings through eigendecompositions that grow vector by vector.

Each task keeps the spectrum of the vectors it has seen. A vector changes the
scatter matrix by its centred outer product, so the new eigenvalues are the
roots of a secular equation and the new eigenvectors follow from them. The
spectra of all tasks are joined in rounds, one eigenvector at a time. A last pass
over the vectors (Rayleigh-Ritz in the basis found) removes the rounding errors
of the many small steps.

A task holds one spectrum, and what reaches the Spark driver is one matrix of
dimension x dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.base import corpus_job
from ledgerlake.sources.tables import read_table

COMPONENTS = 16
#: Vectors are fitted as whole numbers, ``floor(STEPS * entry) + OFFSET``, so that sums are exact.
STEPS, OFFSET = 64, 1_000_000
#: Distinct vectors that one task adds to its spectrum.
VECTORS_PER_TASK = 10_000
#: Partial results joined at a time.
FAN_IN = 16
_EPS = np.finfo(float).eps
_PARTIAL = "piece long, count long, sums array<long>, numbers array<double>"


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root)) = 0``.

    ``poles`` rise strictly. Each root lies above its own pole and is sought from
    the nearer of its two neighbours, which keeps the small differences exact.
    """
    count, total = len(poles), weights.sum()
    above = np.append(poles[1:], poles[-1] + total)
    middle = (above - poles) / 2
    at_middle = 1 + (weights / (poles - (poles + middle)[:, None])).sum(axis=1)
    left = at_middle > 0
    left[-1] = True
    apart = poles - np.where(left, poles, above)[:, None]
    low, high = np.where(left, 0.0, -middle), np.where(left, middle, 0.0)
    high[-1] = total
    root = (low + high) / 2
    rows, upper = np.arange(count), np.arange(count)[:, None] >= np.arange(count)
    following = np.minimum(rows + 1, count - 1)
    with np.errstate(all="ignore"):
        for _ in range(100):
            gaps = apart - root[:, None]
            terms = weights / gaps
            value = 1 + terms.sum(axis=1)
            settled = np.abs(value) <= count * _EPS * (1 + np.abs(terms).sum(axis=1))
            if settled.all():
                break
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            # The sums below and above the root are each replaced by one pole with the same slope.
            slopes = terms / gaps
            below = (slopes * upper).sum(axis=1)
            beyond = slopes.sum(axis=1) - below
            here, there = gaps[rows, rows], gaps[rows, following]
            a = (here + there) * value - here * there * (below + beyond)
            b, c = here * there * value, value - here * below - there * beyond
            turn = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - turn) / (2 * c), 2 * b / (a + turn))
            step[-1] = here[-1] + here[-1] ** 2 * below[-1] / (value[-1] - here[-1] * below[-1])
            moved = root + step
            settled |= moved == root
            moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
            root = np.where(settled, root, moved)
    return apart - root[:, None]


def add_outer_product(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and the eigenvectors of ``basis diag(values) basis' + vector vector'``."""
    values, basis, part = values.copy(), basis.copy(), vector @ basis
    size = np.linalg.norm(part)
    negligible = 8 * _EPS * max(values[-1], size * size)
    # Deflation: an eigenvector that the vector hardly touches stays, and of several
    # with one eigenvalue all but one can be turned away from the vector.
    touched = np.abs(part) * size > negligible
    last = -1
    for i in np.flatnonzero(touched):
        if last >= 0 and values[i] - values[last] <= negligible:
            both = np.hypot(part[last], part[i])
            cos, sin = part[i] / both, part[last] / both
            basis[:, last], basis[:, i] = (cos * basis[:, last] - sin * basis[:, i],
                                           sin * basis[:, last] + cos * basis[:, i])
            part[last], part[i], touched[last] = 0.0, both, False
        last = i
    if not touched.any():
        return values, basis
    poles = values[touched]
    apart = _secular_roots(poles, part[touched] ** 2)
    # The weights for which these roots are exact: with them the new eigenvectors are orthogonal.
    between = np.abs(poles[:, None] - poles)
    np.fill_diagonal(between, 1.0)
    weights = np.exp((np.log(np.abs(apart)).sum(axis=0) - np.log(between).sum(axis=0)) / 2)
    turned = (np.copysign(weights, part[touched]) / apart).T
    basis[:, touched] = basis[:, touched] @ (turned / np.linalg.norm(turned, axis=0))
    values[touched] = poles - np.diagonal(apart)
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, sums and scatter matrix (as eigenvalues and eigenvectors) of whole-number vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim, dtype=np.int64), np.zeros(dim), np.eye(dim))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        if self.count:
            away = (self.count * vector - self.sums) / self.count
            self._change(away * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.sums = self.sums + vector

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        if self.count and other.count:
            near = self.sums // self.count
            away = (self.sums - self.count * near) / self.count - (other.sums - other.count * near) / other.count
            self._change(away * np.sqrt(self.count * (other.count / (self.count + other.count))))
        for value, vector in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self._change(np.sqrt(value) * vector)
        self.count += other.count
        self.sums = self.sums + other.sums

    def _change(self, vector: np.ndarray) -> None:
        if vector.any():
            self.values, self.basis = add_outer_product(self.values, self.basis, vector)


def whole_vectors(vectors: pd.Series) -> pd.Series:
    """Each vector as the bytes of its whole numbers; None if it has no usable numbers.

    Unusable are null and empty vectors and those with a null, non-finite or
    (beyond 2**62) uncountably large entry.
    """
    def whole(vector: np.ndarray | None) -> bytes | None:
        if vector is None or not len(vector):
            return None
        numbers = np.floor(STEPS * np.asarray(vector, dtype=np.float64))
        return (numbers.astype(np.int64) + OFFSET).tobytes() if (np.abs(numbers) < 2.0 ** 62).all() else None

    return vectors.map(whole, na_action=None).astype(object)


def _matrix(whole: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(whole), dtype=np.int64).reshape(len(whole), -1)


def _per_task(rows: DataFrame, work: Callable[[Iterator[np.ndarray]], tuple]) -> DataFrame:
    """One partial result ``(count, sums, numbers)`` for each task's share of the whole vectors."""

    def run(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = (_matrix(frame["whole"]) for frame in source if len(frame))
        result = work(filled)
        if result is not None:
            yield pd.DataFrame([(TaskContext.get().partitionId(), *result)], columns=["piece", "count", "sums", "numbers"])

    return rows.select("whole").mapInPandas(run, _PARTIAL)


def _fold(partials: DataFrame, pieces: int, join: Callable[[pd.DataFrame], tuple]) -> tuple:
    """Join partial results ``FAN_IN`` at a time until one is left."""

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece", ignore_index=True)
        return pd.DataFrame([(frame["piece"][0] // FAN_IN, *join(frame))], columns=list(frame.columns))

    while pieces > 1:
        partials = partials.groupBy(F.floor(F.col("piece") / FAN_IN)).applyInPandas(joined, _PARTIAL)
        pieces = -(-pieces // FAN_IN)
    row = partials.first()
    return row["count"], np.array(row["sums"], dtype=np.int64), np.array(row["numbers"])


def fit_spectrum(fit: DataFrame, dim: int, pieces: int) -> Spectrum:
    """The spectrum of all rows of ``fit`` (a column ``whole`` of equally long vectors)."""

    def unpack(count: int, sums: np.ndarray, numbers: np.ndarray) -> Spectrum:
        return Spectrum(int(count), np.array(sums, dtype=np.int64), np.array(numbers[:dim]),
                        np.array(numbers[dim:]).reshape(dim, dim))

    def pack(spectrum: Spectrum) -> tuple:
        return spectrum.count, spectrum.sums, np.append(spectrum.values, spectrum.basis)

    def grow(source: Iterator[np.ndarray]) -> tuple | None:
        spectrum = Spectrum.empty(dim)
        for vectors in source:
            for vector in vectors:
                spectrum.add(vector)
        return pack(spectrum) if spectrum.count else None

    def join(frame: pd.DataFrame) -> tuple:
        first, *others = (unpack(*row) for row in frame[["count", "sums", "numbers"]].itertuples(index=False))
        for other in others:
            first.join(other)
        return pack(first)

    return unpack(*_fold(_per_task(fit, grow), pieces, join))


def projected_covariance(fit: DataFrame, pieces: int, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``count``) of the centred rows of ``fit`` projected on the columns of ``basis``."""
    none = np.empty(0, dtype=np.int64)

    def multiply(source: Iterator[np.ndarray]) -> tuple:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for vectors in source:
            projected = (count * vectors - sums) / count @ basis
            total += projected.T @ projected
        return 0, none, total.ravel()

    def add(frame: pd.DataFrame) -> tuple:
        return 0, none, np.sum(np.stack(frame["numbers"]), axis=0)

    total = _fold(_per_task(fit, multiply), pieces, add)[2]
    return total.reshape(basis.shape[1], -1) / count


def whiten_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    Components are the eigenvectors with the largest eigenvalues of the covariance
    of the distinct vectors in whole numbers. ``n`` is how many those are,
    ``deviation`` the exact sum over dimensions of ``(n * x - sums) ** 2`` (null if
    beyond a long), ``explained`` the component's share of the variance and
    ``identity_error`` how far the covariance of all whitened vectors is from the identity.

    Rows with a null vector or with null, non-finite or uncountably large entries
    are left out, as are vectors of another length than most (of equally frequent
    lengths the largest counts). Components without variance are left out, so
    that an empty table, a single vector or equal vectors give no rows. Repeated
    rows and ids each give their own rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, " \
             "identity_error double"

    def usable(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            yield pd.DataFrame({"whole": whole_vectors(frame["vector"]).dropna()})

    distinct = rows.select("vector").mapInPandas(usable, "whole binary").distinct().checkpoint()
    lengths = distinct.groupBy(F.length("whole").alias("bytes")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("bytes")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    width, pieces = usual["bytes"], -(-usual["n"] // VECTORS_PER_TASK)
    fit = distinct.where(F.length("whole") == width).repartition(pieces, "whole").checkpoint()

    spectrum = fit_spectrum(fit, width // 8, pieces)
    count, sums = spectrum.count, spectrum.sums
    basis = np.linalg.qr(spectrum.basis)[0]
    values, turn = np.linalg.eigh(projected_covariance(fit, pieces, count, sums, basis))
    values, basis = values[::-1], (basis @ turn)[:, ::-1]
    used = int((values[:components] > len(values) * _EPS * max(values[0], 0.0)).sum())
    if not used:
        return spark.createDataFrame([], schema)
    explained = values[:used] / values.sum()
    whitener = basis[:, :used] / np.sqrt(values[:used])
    error = float(np.abs(projected_covariance(fit, pieces, count, sums, whitener) - np.eye(used)).max())

    def whiten(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            whole = whole_vectors(frame["vector"])
            whole = whole[whole.map(lambda x: x is not None and len(x) == width)]
            if not len(whole):
                continue
            away = count * _matrix(whole) - sums
            exact = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pd.array((away * away).sum(axis=1), dtype="Int64")
            deviation[~exact] = pd.NA
            yield pd.DataFrame({
                "vec_id": frame["vec_id"][whole.index].repeat(used).to_numpy(),
                "component": np.tile(np.arange(1, used + 1, dtype=np.int32), len(whole)), "n": count,
                "deviation": deviation.repeat(used), "whitened": (away / count @ whitener).ravel(),
                "explained": np.tile(explained, len(whole)), "identity_error": error})

    return rows.mapInPandas(whiten, schema)


@corpus_job
def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on its first sixteen whitened components."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings"))
