"""Whitens vectors: projects them on their principal components, each scaled to variance one.

The centred rows A are never gathered.  Shifted CholeskyQR factors them as A = QR from small Gram
matrices alone (Fukaya et al., "Shifted Cholesky QR for Computing the QR Factorization of
Ill-Conditioned Matrices", 2020): a pass over the rows sums QᵀQ, its Cholesky factor
orthogonalises them further by a triangular solve, and the next pass starts from there.  The
factors multiply to R, whose singular values and right vectors are those of A.

Entries are fixed-point integers, so sums are exact and do not depend on how rows are spread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.text import added
from bidlens.session import ship_package

MAX_PASSES = 6
ROWS_AT_ONCE = 4096
FLAT = 1e-12  # directions with less than this share of the widest spread cannot be scaled


@dataclass
class Whitening:
    """What whitening needs to know of the rows it was fitted on."""

    rows: int
    sums: np.ndarray  # exact sum of each entry
    components: np.ndarray  # one unit vector in each column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the total variance
    identity_error: float  # largest deviation of the whitened covariance from the identity


def is_complete(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers alone."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
                      F.lit(False))


def _matrices(batches, column: str):
    """The vectors of each batch as rows of an integer matrix, a bounded number at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, np.asarray(part.column(column).flatten()).reshape(part.num_rows, -1)


def _total(vectors: DataFrame, column: str, kind: str, product) -> np.ndarray:
    """The sum of ``product(matrix)`` over all rows (no rows of it for an empty table).

    Each task adds up its own vectors, then Spark adds the tasks' results row by row.
    """
    def partial(batches):
        total = 0
        for _, matrix in _matrices(batches, column):
            total = total + product(matrix)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": list(total)})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "sums": [sum(np.asarray(x.values) for x in rows["sums"])]})

    schema = f"row int, sums array<{kind}>"
    parts = vectors.select(column).mapInArrow(partial, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([r["sums"] for r in sorted(parts.collect(), key=lambda r: r["row"])])


def _usable(vectors: DataFrame, column: str, length: int) -> DataFrame:
    whole = F.coalesce(F.forall(column, lambda x: x.isNotNull()), F.lit(False))
    return vectors.where(whole & (F.size(column) == length))


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, column by column."""
    out = rows.copy()
    for r in factors:
        for j in range(len(r)):
            out[:, j] = (out[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """An upper triangular R with RᵀR = ``gram``, shifted where rounding leaves it without one."""
    try:
        return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
    except np.linalg.LinAlgError:
        return _factor(gram, max(10 * shift, np.finfo(float).eps * np.trace(gram)))


def _orthogonal(gram: np.ndarray) -> bool:
    """True when every direction has length one, or none at all (rows that span fewer dimensions)."""
    lengths = np.linalg.eigvalsh(gram)
    return bool(np.all((np.abs(lengths - 1) < 1e-10) | (np.abs(lengths) < 1e-10)))


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Finds the first ``components`` principal components of ``column`` (array<bigint>).

    Null vectors, those with null entries and those of another length than most take no part.
    Directions in which the vectors do not differ give no component, so equal vectors, a single
    one or an empty table give none at all.
    """
    ship_package(vectors.sparkSession)
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")) \
        .count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    rows = _usable(vectors, column, length)
    sums = _total(rows, column, "bigint", lambda m: np.vstack([m.sum(axis=0), np.full(m.shape[1], len(m))]))
    if not len(sums):
        return Whitening(0, np.zeros(length, np.int64), np.zeros((length, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums, n = sums[0], int(sums[1, 0])
    factors: list[np.ndarray] = []

    def gram_of(factors):
        def product(matrix):
            q = _solved((n * matrix - sums) / n, factors)
            return q.T @ q
        return _total(rows, column, "double", product)

    gram = gram_of([])
    total = np.trace(gram)
    while total > 0 and not _orthogonal(gram) and len(factors) < MAX_PASSES:
        shift = 0.0 if factors else 11 * (n * length + length * (length + 1)) * np.finfo(float).eps * total
        factors.append(_factor(gram, min(shift, total)))
        gram = gram_of(factors)
    # What is left of the last Gram matrix belongs to R as well.
    lengths, directions = np.linalg.eigh(gram)
    r = np.sqrt(np.maximum(lengths, 0))[:, None] * directions.T
    for factor in reversed(factors):
        r = r @ factor
    _, widths, axes = np.linalg.svd(r)
    kept = int(np.sum(widths[:components] > FLAT * widths[0])) if total > 0 else 0
    variances = widths[:kept] ** 2 / n
    model = Whitening(n, sums, axes[:kept].T, variances, widths[:kept] ** 2 / max(np.sum(widths ** 2), 1e-300), 0.0)
    if kept:
        covariance = _total(rows, column, "double", lambda m: _whitened(m, model).T @ _whitened(m, model)) / n
        model.identity_error = float(np.max(np.abs(covariance - np.eye(kept))))
    return model


def _whitened(matrix: np.ndarray, model: Whitening) -> np.ndarray:
    return (model.rows * matrix - model.sums) / model.rows @ model.components / np.sqrt(model.variances)


def _deviations(matrix: np.ndarray, model: Whitening) -> list[int | None]:
    """Sums of (n x - S)², which are exact; null where 64 bits cannot hold one."""
    apart = model.rows * matrix - model.sums
    if np.max(np.sum(apart.astype(float) ** 2, axis=1), initial=0) < 2.0 ** 62:
        return np.sum(apart * apart, axis=1).tolist()
    sums = [sum(x * x for x in row) for row in apart.tolist()]
    return [x if x < 1 << 63 else None for x in sums]


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The rows that took part in the fit, with ``whitened`` (array<double>) and ``deviation`` added.

    ``deviation`` is n² times the squared distance from the mean, an exact integer.  Columns already
    carrying these names are replaced.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, column, len(model.sums)).drop("whitened", "deviation")

    def project(batches):
        for part, matrix in _matrices(batches, column):
            values = {c: part.column(c) for c in part.schema.names}
            yield pa.RecordBatch.from_pydict(values | {
                "whitened": pa.array(list(_whitened(matrix, model)), pa.list_(pa.float64())),
                "deviation": pa.array(_deviations(matrix, model), pa.int64())})

    return rows.mapInArrow(project, added(rows, "whitened array<double>, deviation bigint"))
