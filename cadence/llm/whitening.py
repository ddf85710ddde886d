"""Whitening of embeddings along their main components, found by contour integration.

One pass over the distinct vectors gives their covariance, a matrix as large as the number of dimensions
squared whatever the number of rows. Its leading eigenvalues lie in an interval whose ends are placed by
inertia counts. The integral of the shifted inverse around that interval projects random vectors onto the
wanted components (the FEAST method), a Rayleigh-Ritz step separates them, and the inertia count tells
whether one is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are compared and fitted as whole multiples of 1/STEPS.
STEPS = 256
#: Points of the quadrature on the upper half of the contour.
QUADRATURE_POINTS = 8
#: Eigenvalues below this share of the largest one are rounding errors; nothing is scaled by them.
SMALLEST_SHARE = 1e-12

MOMENTS = "n long, sums array<long>, spread array<double>"


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` learned: counts and sums of the distinct vectors, and their components.

    `components` has one unit column for each eigenvalue, largest first. `identity_error` is the largest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_steps(vector: Column) -> Column:
    """Each entry as a whole number of steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined entries."""
    infinite = F.lit(float("inf"))
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == infinite))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(False))


def merge_moments(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Joins (count, sums, centred products) of separate sets of vectors.

    Products stay centred: joining two sets adds what their means differ by, so no large squares cancel.
    """
    total = None
    for n, sums, spread in parts:
        if total is None:
            total = (n, sums, spread)
            continue
        m, before, joint = total
        if len(before) != len(sums):
            raise ValueError(f"vectors of {len(before)} and of {len(sums)} entries in one table")
        apart = sums / n - before / m
        total = (m + n, before + sums, joint + spread + np.outer(apart, apart) * (m * n / (m + n)))
    return total


def _as_row(total: tuple[int, np.ndarray, np.ndarray] | None) -> Iterator[pd.DataFrame]:
    if total is not None:
        n, sums, spread = total
        yield pd.DataFrame({"n": [n], "sums": [sums], "spread": [spread.ravel()]})


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def moments():
        for batch in batches:
            for _, same in batch.groupby(batch["x"].map(len))["x"]:
                x = np.stack(same.to_list())
                centred = x - x.mean(axis=0)
                yield len(x), x.sum(axis=0), centred.T @ centred

    yield from _as_row(merge_moments(moments()))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = ((r.n, r.sums, r.spread.reshape(len(r.sums), -1)) for batch in batches for r in batch.itertuples())
    yield from _as_row(merge_moments(rows))


def vector_moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, sums and centred products of the distinct vectors in column `x`; None without any.

    Every task sends one matrix, and these are joined in two steps, so the driver receives a single one.
    """
    parts = vectors.distinct().mapInPandas(_measure, MOMENTS)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = parts.repartition(isqrt(tasks) + 1).mapInPandas(_combine, MOMENTS)
    row = joined.repartition(1).mapInPandas(_combine, MOMENTS).first()
    if row is None:
        return None
    sums = np.array(row.sums, dtype=np.int64)
    return row.n, sums, np.array(row.spread).reshape(len(sums), -1)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`.

    By Sylvester's law they are as many as the positive pivots of the shifted matrix. A shift that meets
    an eigenvalue of a leading block gives a pivot near zero; it is then moved by a rounding error.
    """
    size = np.abs(matrix).max() or 1.0
    while True:
        rest = matrix - shift * np.eye(len(matrix))
        positive = 0
        for i in range(len(rest)):
            pivot = rest[i, i]
            if abs(pivot) < 1e-14 * size:
                break
            positive += pivot > 0
            column = rest[i + 1 :, i]
            rest[i + 1 :, i + 1 :] -= np.outer(column, column / pivot)
        else:
            return int(positive)
        shift += 1e-13 * size


def eigenvalue_edge(matrix: np.ndarray, number: int, low: float, high: float) -> float:
    """About the value of the eigenvalue with this number (1 is the largest), by halving."""
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
    return (low + high) / 2


def components_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues in an interval, largest first, with their unit vectors as columns.

    The interval's ends should not be eigenvalues.
    """
    size = len(matrix)
    wanted = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    points, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (points + 1)) * (high - low) / 2
    width = min(size, 2 * wanted + 4)
    basis = np.random.default_rng(7).standard_normal((size, width))
    inverses = [np.linalg.inv(((low + high) / 2 + turn) * np.eye(size) - matrix) for turn in turns]
    for _ in range(50):
        projected = sum(w / 2 * (turn * (inverse @ basis)).real for w, turn, inverse in zip(weights, turns, inverses))
        inside, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(inside.T @ matrix @ inside)
        basis = inside @ mixed
        kept = (values > low) & (values < high)
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)[kept]
        if kept.sum() == wanted and (errors <= 1e-13 * max(abs(low), abs(high))).all():
            break
    if kept.sum() != wanted:
        raise ArithmeticError(f"{wanted} components expected between {low} and {high}, {kept.sum()} found")
    return values[kept][::-1], basis[:, kept][:, ::-1]


def leading_components(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, largest first, and their unit vectors as columns.

    Fewer come back where the matrix has a lower rank.
    """
    top = float(np.trace(matrix))
    if not top > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    largest = eigenvalue_edge(matrix, 1, 0.0, 1.01 * top)
    floor = SMALLEST_SHARE * largest
    last = min(number, eigenvalues_above(matrix, floor))
    # Equal eigenvalues belong together: the interval ends in the first gap after the wanted ones.
    above, low = eigenvalue_edge(matrix, last, 0.0, 1.01 * top), None
    for following in range(last + 1, len(matrix) + 1):
        below = eigenvalue_edge(matrix, following, 0.0, above + 0.01 * largest)
        if above - below > 1e-6 * largest or below < floor:
            low = (above + below) / 2
            break
        above = below
    low = above / 2 if low is None else low
    values, vectors = components_between(matrix, low, largest + max(largest - low, 0.01 * largest))
    return values[:last], vectors[:, :last]


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Learns the main components of the distinct usable vectors of a column; None without any.

    Null vectors, empty ones and those with a null or non-finite entry are left out. Repeated vectors count
    once. Vectors of different lengths in one table raise an error.
    """
    vectors = rows.where(usable(F.col(column))).select(whole_steps(F.col(column)).alias("x"))
    moments = vector_moments(vectors)
    if moments is None:
        return None
    n, sums, spread = moments
    covariance = spread / n
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, vectors, values / np.trace(covariance) if len(values) else values, float(error))


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums) squared for each row of x, exact; None where it exceeds a 64-bit integer."""
    reach = float(n) * np.abs(x).max(initial=0) + np.abs(sums).max(initial=0)
    if reach * reach * len(sums) < 2.0**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [value if value < 2**63 else None for value in exact]


def whiten(rows: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Adds `deviation` and `whitened` to every row with a usable vector; other rows are left out.

    `whitened` holds the vector's place along each component, in standard deviations from the mean.
    `deviation` is the sum over all dimensions of (n * x - sums) squared, x being the vector in whole steps;
    null where it exceeds a 64-bit integer. Existing columns of these names are replaced. Repeated rows are
    kept. An empty table, or one without usable vectors, gives no rows.
    """
    result = "struct<deviation:bigint,whitened:array<double>>"
    kept = rows.where(usable(F.col(column)))
    if model is None:
        added = F.lit(None).cast(result)
        kept = kept.limit(0)
    else:
        n, sums, mean = model.n, model.sums, model.sums / model.n
        scaled = model.components / np.sqrt(model.eigenvalues)

        @F.pandas_udf(result)
        def project(vectors: pd.Series) -> pd.DataFrame:
            if vectors.empty:
                return pd.DataFrame({"deviation": [], "whitened": []})
            x = np.stack(vectors.to_list())
            deviation = pd.Series(squared_deviations(x, n, sums), dtype="Int64")
            return pd.DataFrame({"deviation": deviation, "whitened": list((x - mean) @ scaled)})

        added = project(whole_steps(F.col(column)))
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("deviation", "whitened")]
    packed = kept.select(F.struct(*others).alias("row"), added.alias("result"))
    return packed.select("row.*", "result.*")
