"""Whiten embeddings: project them on their main components and scale each to unit variance.

The components are eigenvectors of the covariance matrix, which is never built.  Spark
only multiplies it with a narrow block of vectors: every task centres its rows X and
adds up XᵀXQ.  Subspace iteration does the rest:

1. a few Lanczos steps give bounds of the spectrum;
2. a Chebyshev polynomial of the covariance damps the unwanted part of the spectrum in
   the block, one distributed product for each degree;
3. QR makes the block orthonormal again, and Rayleigh-Ritz finds the best eigenvectors in it;
4. steps 2 and 3 repeat until each eigenvector's residual is at rounding error.

Components are turned to whole numbers first, so counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: The block holds so many vectors for each wanted one; more converge in fewer products.
BLOCK_FACTOR = 4
LANCZOS_STEPS = 8
MOST_DEGREE = 12
MOST_ROUNDS = 60
#: Residuals below this share of the largest eigenvalue are rounding error.
ROUNDING = 1e-13
#: Tasks that add up the other tasks' products.
SUM_TASKS = 8

Product = Callable[[np.ndarray], np.ndarray]


class Components(NamedTuple):
    """Eigenvalues, falling, and unit eigenvectors in columns."""

    values: np.ndarray
    vectors: np.ndarray


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers ``floor(1024 * c) + 100000``.

    Null vectors and vectors with a null or non-finite entry are left out.
    """
    entries = F.transform(vector_column, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col(vector_column).isNotNull() & sound).select(
        F.col(id_column).alias("vec_id"), F.transform(entries, lambda c: F.floor(SCALE * c) + SHIFT).alias("x"))


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Vectors of an Arrow column as rows; missing last entries count as zeros of the embedding."""
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.full((len(rows), width), SHIFT, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _added_up(rows: DataFrame, task: Callable[[Iterator[np.ndarray]], np.ndarray], width: int,
              kind: str = "double") -> np.ndarray:
    """The sum of a small matrix that each task works out from its part of the vectors."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = task(_matrix(batch.column(0), width) for batch in batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))],
            names=["line", "numbers"])

    parts = rows.select("x").mapInArrow(work, f"line int, numbers array<{kind}>")
    places = F.posexplode("numbers").alias("place", "number")
    sums = parts.select("line", places).repartition(SUM_TASKS, "line", "place").groupBy("line", "place").agg(
        F.sum("number").alias("number")).toPandas().sort_values(["line", "place"])
    return sums["number"].to_numpy().reshape(int(sums["line"].max()) + 1, -1)


def covariance_product(rows: DataFrame, mean: np.ndarray, count: int) -> Product:
    """Multiplies the covariance of the stored vectors with a block, one pass over them each time."""
    def multiply(block: np.ndarray) -> np.ndarray:
        def task(matrices: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros_like(block)
            for matrix in matrices:
                centred = matrix - mean
                total += centred.T @ (centred @ block)
            return total
        return _added_up(rows, task, len(mean)) / count
    return multiply


def spectrum_bounds(multiply: Product, width: int, random: np.random.Generator) -> tuple[float, float]:
    """A lower and an upper bound of the eigenvalues, by Lanczos steps."""
    vector = random.standard_normal((width, 1))
    basis, diagonal, beside = [vector / np.linalg.norm(vector)], [], []
    while True:
        following = multiply(basis[-1])
        diagonal.append(float((basis[-1].T @ following).item()))
        known = np.hstack(basis)
        for _ in range(2):
            following = following - known @ (known.T @ following)
        rest = float(np.linalg.norm(following))
        if len(basis) == min(LANCZOS_STEPS, width) or rest <= ROUNDING * abs(diagonal[0]):
            break
        beside.append(rest)
        basis.append(following / rest)
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
    return max(0.0, ritz[0] - rest), ritz[-1] + rest


def damped(multiply: Product, block: np.ndarray, degree: int, low: float, high: float, top: float) -> np.ndarray:
    """Apply the Chebyshev polynomial that is small from ``low`` to ``high`` and one at ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    ratio = first = half / (top - centre)
    previous, current = block, (multiply(block) - centre * block) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        previous, current = current, (2 * following / half * (multiply(current) - centre * current)
                                      - ratio * following * previous)
        ratio = following
    return current


def main_components(multiply: Product, width: int, wanted: int = COMPONENTS, seed: int = 7) -> Components:
    """The ``wanted`` largest eigenvalues with their eigenvectors, to rounding error."""
    random = np.random.default_rng(seed)
    size = min(width, BLOCK_FACTOR * wanted)
    wanted = min(wanted, width)
    low, top = spectrum_bounds(multiply, width, random)
    block, best = random.standard_normal((width, size)), np.inf
    for round_ in range(MOST_ROUNDS):
        if round_:
            block = damped(multiply, block, degree, low, high, top)
        block, _ = np.linalg.qr(block)
        product = multiply(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        # Certified, or as exact as sums of so many rows can be.
        if residual <= ROUNDING * values[0] or (residual <= 1e3 * ROUNDING * values[0] and residual > best / 2):
            return Components(np.maximum(values[:wanted], 0), block[:, :wanted])
        best = min(best, residual)
        top = max(values[0], top)
        high = max(values[-1], low + 1e-6 * (top - low))
        growth = (2 * values[wanted - 1] - low - high) / max(high - low, 1e-300)
        degree = int(np.clip(np.log(residual / (ROUNDING * values[0])) / np.arccosh(max(growth, 1 + 1e-9)), 2, MOST_DEGREE))
    raise ArithmeticError(f"components are only exact to {residual / values[0]:.1e} of the largest eigenvalue")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Each vector's ``whitened`` value on each main component, numbered from 1.

    ``n`` counts the vectors, ``deviation`` is the exact squared distance of ``n`` times
    the vector from the sum of all (null where it does not fit into a long), ``explained``
    the component's share of the variance and ``identity_error`` how far the whitened
    values' covariance is from the identity.

    Null vectors and those with a null or non-finite entry are left out; shorter vectors
    are filled up with zeros.  Repeated rows count each, other columns are ignored.  A
    component without variance has null for ``whitened`` and does not count as an error.
    """
    rows = stored(whole_vectors(vectors, id_column, vector_column), "whole-vectors")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not count or not width:
        return vectors.sparkSession.createDataFrame([], schema)

    sums = _added_up(rows, lambda parts: sum((part.sum(0) for part in parts), np.zeros(width, np.int64))[None],
                     width, "long")[0].astype(np.int64)
    mean = sums / count
    variance = _added_up(rows, lambda parts: np.array([[sum(((part - mean) ** 2).sum() for part in parts)]], float),
                         width).item() / count
    found = main_components(covariance_product(rows, mean, count), width, components)
    varied = found.values > ROUNDING * max(variance, 1e-300)
    scaled = found.vectors / np.sqrt(np.where(varied, found.values, 1))

    def covariance(parts: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((len(varied), len(varied)))
        for part in parts:
            projected = (part - mean) @ scaled
            total += projected.T @ projected
        return total

    off = np.abs(_added_up(rows, covariance, width) / count - np.eye(len(varied)))[np.ix_(varied, varied)]
    error = float(off.max(initial=0))
    explained = found.values / variance if variance else np.zeros(len(varied))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _matrix(batch.column(1), width)
            # Longs wrap around, so a sum that fits into one is exact whatever its parts are.
            apart = count * part - sums
            too_far = ((count * (part - mean)) ** 2).sum(1) >= 2.0**63
            deviation = pa.array((apart * apart).sum(1), mask=too_far)
            whitened = (part - mean) @ scaled
            repeated = np.repeat(np.arange(len(part)), len(varied))
            numbers = np.tile(np.arange(len(varied)), len(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(repeated)), pa.array(numbers + 1, pa.int32()),
                 pa.array(np.full(len(numbers), count, np.int64)), deviation.take(pa.array(repeated)),
                 pa.array(whitened.ravel(), mask=~varied[numbers]), pa.array(explained[numbers]),
                 pa.array(np.full(len(numbers), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
