"""Whitening of embedding vectors: uncorrelated components of unit variance, largest first.

Spark reduces the vectors to their sums and one covariance matrix, whose size
depends only on their dimension. Its leading eigenvalues are then cut out of the
spectrum one by one: the signs of the pivots of an LDL' factorisation of
``V - s I`` count the eigenvalues above ``s``, so halving an interval until the
count drops by one across it isolates the next eigenvalue. Rayleigh quotient
iteration converges cubically from there, and a last pair of counts proves the
eigenvalue's number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.common import table_path
from landfall.session import ship_package, work_dir

COMPONENTS = 16
# Steps of a coordinate, and the place of 0 on the whole-number grid that vectors are put on.
GRID, ORIGIN = 64, 1_000_000
GRID_END = float(1 << 52)
# Numbers that tasks send together.
BLOCK = 64
# An eigenvalue below this share of the trace counts as 0 and has no component.
LEAST_SHARE = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factorisation.

    The largest entry left is the next pivot. Off the diagonal it makes a
    two-by-two pivot, which has one positive and one negative eigenvalue.
    """
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = np.abs(left)
        diagonal = int(size.diagonal().argmax())
        row, column = np.unravel_index(size.argmax(), size.shape)
        if size[row, column] == 0:
            break
        if size[diagonal, diagonal] >= 0.64 * size[row, column]:
            pivot = [diagonal]
            above += bool(left[diagonal, diagonal] > 0)
        else:
            pivot = [int(row), int(column)]
            above += 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
    return above


def _isolated(matrix: np.ndarray, number: int, low: float, high: float, least_width: float) -> tuple[float, float]:
    """An interval that holds eigenvalue ``number``, counted from the largest, and no other, or one of ``least_width``."""
    above_low, above_high = eigenvalues_above(matrix, low), eigenvalues_above(matrix, high)
    while high - low > least_width and above_low - above_high > 1:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Equal eigenvalues each get a vector, at right angles to the others. Raises
    ``ArithmeticError`` if the counts don't confirm an eigenvalue's number.
    """
    d, trace = len(matrix), float(np.trace(matrix))
    values, vectors = np.empty(0), np.empty((d, 0))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-9)
    fine = 1e-13 * top
    start = np.random.default_rng(0)
    for number in range(1, min(most, d) + 1):
        if trace <= 0 or eigenvalues_above(matrix, LEAST_SHARE * trace) < number:
            break
        low, high = _isolated(matrix, number, LEAST_SHARE * trace, top, fine)
        while True:
            shift, vector = (low + high) / 2, start.standard_normal(d)
            for _ in range(12):
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                moved = matrix @ vector
                if np.linalg.norm(moved - (vector @ moved) * vector) <= 1e-15 * top:
                    break
                try:
                    vector = np.linalg.solve(matrix - shift * np.eye(d), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    shift += fine
                    continue
                vector /= np.linalg.norm(vector)
                quotient = float(vector @ matrix @ vector)
                shift = quotient if low - fine <= quotient <= high + fine else (low + high) / 2
            vector -= vectors @ (vectors.T @ vector)
            vector /= np.linalg.norm(vector)
            value = float(vector @ matrix @ vector)
            if low - fine <= value <= high + fine and np.linalg.norm(matrix @ vector - value * vector) <= 1e-10 * top:
                break
            if high - low <= fine:
                raise ArithmeticError(f"eigenvalue {number} did not converge")
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        margin = 1e-10 * top
        if not eigenvalues_above(matrix, value + margin) < number <= eigenvalues_above(matrix, value - margin):
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def grid_vector(vector: Column) -> Column:
    """A vector on the whole-number grid; null if it is null, empty or holds a null or an entry that is not finite.

    An entry beyond the grid's ends counts as the end, ``GRID_END`` steps from 0.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(entries, lambda c: F.floor(F.greatest(F.lit(-GRID_END), F.least(F.lit(GRID_END), c * GRID))) + ORIGIN))


def _totals(vectors: DataFrame, measure, size: int) -> np.ndarray:
    """The sum over tasks of ``measure(x)``, ``size`` numbers for an array with a vector in each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(-(-size // BLOCK) * BLOCK)
        for batch in batches:
            if len(batch):
                total[:size] += np.ravel(measure(np.stack(batch["x"].to_numpy())))
        yield pd.DataFrame({"block": np.arange(len(total) // BLOCK), "part": total.reshape(-1, BLOCK).tolist()})

    parts = vectors.select("x").mapInPandas(run, "block int, part array<double>")
    summed = parts.groupBy("block").agg(*(F.sum(F.col("part")[k]) for k in range(BLOCK)))
    result = np.zeros(-(-size // BLOCK) * BLOCK)
    for block, *found in summed.collect():  # as many numbers as measured, however many vectors there are
        result[block * BLOCK : (block + 1) * BLOCK] = found
    return result[:size]


class Whitening:
    """What whitens a vector: the number and sums of the fit vectors, and a direction and an eigenvalue for each component.

    ``identity_error`` is the largest absolute entry of the covariance of the
    whitened fit vectors minus the identity, as measured on them.
    """

    def __init__(self, n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray, trace: float) -> None:
        self.n, self.sums, self.values, self.vectors, self.trace = n, sums, values, vectors, trace
        self.identity_error = 0.0
        self._near = [round(s / n) for s in sums] if n else []
        self._rest = np.array([s - m * n for s, m in zip(sums, self._near)], np.int64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The components of grid vectors, a row for each vector."""
        return ((x - np.array(self._near)) - self._rest / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sums over dimensions of ``(n x - S)**2``; None where one does not fit 64 bits."""
        from_near = x - np.array(self._near)
        largest = self.n * (float(np.abs(from_near).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * len(self.sums) < 2**62 else object
        found = ((self.n * from_near.astype(kind) - self._rest.astype(kind)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in found.tolist()]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of a table of vectors, each different grid vector counting once.

    Vectors that :func:`grid_vector` rejects are left out, and of vectors of
    several lengths only the most frequent length is used. None if no vector is left.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "vectors")
    vectors.select(grid_vector(F.col(vector_col)).alias("x")).where("x IS NOT NULL").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    lengths = fit.groupBy(F.size("x").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).head(1)
    if not lengths:
        return None
    d, n = lengths[0]
    fit = fit.where(F.size("x") == d)
    sums = [int(s) + n * ORIGIN for s in _totals(fit, lambda x: (x - ORIGIN).sum(axis=0), d)]
    plain = Whitening(n, sums, np.ones(d), np.eye(d), 0.0)
    covariance = _totals(fit, lambda x: (w := plain.whitened(x)).T @ w, d * d).reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    found = Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)))
    k = len(found.values)
    if k:
        measured = _totals(fit, lambda x: (w := found.whitened(x)).T @ w, k * k).reshape(k, k) / n
        found.identity_error = float(np.abs(measured - np.eye(k)).max())
    return found


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that can be whitened, with the struct ``whitening``: ``deviation`` and the array ``components``.

    A row whose vector is rejected by :func:`grid_vector`, or has another length
    than the model's vectors, is left out. Repeated rows stay repeated.
    """
    ship_package(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("deviation long, components array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.empty((0, len(known.sums)), np.int64)
            yield pd.DataFrame({"deviation": pd.array(known.deviation(x), "Int64"), "components": known.whitened(x).tolist()})

    x = grid_vector(F.col(vector_col))
    return vectors.where(x.isNotNull() & (F.size(vector_col) == len(model.sums))).withColumn("whitening", run(x))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: the 16 leading components of each embedding.

    There are fewer where the vectors span fewer dimensions, and no rows without a usable vector.
    """
    vectors = spark.read.parquet(table_path(source_dir, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None or not len(model.values):
        kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, kinds.split(", "))]
        return vectors.where("false").select("vec_id", *empty)
    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.values))
    rows = whiten(vectors, model).select("vec_id", "whitening.deviation", F.posexplode("whitening.components").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
