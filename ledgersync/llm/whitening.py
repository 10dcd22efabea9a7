"""Whitening of embedding vectors: leading principal components by Jacobi-Davidson, without a covariance matrix."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

#: Levels per unit: an entry c becomes floor(256 * c).
LEVELS = 256
#: Larger levels are not whole numbers in double precision.
LARGEST = 2.0**52
#: Residuals this small against the largest eigenvalue are rounding errors.
TOLERANCE = 2e-14
INNER_STEPS = 4
SUBSPACE = 96
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)

Product = Callable[[np.ndarray], np.ndarray]


def leveled(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the levels of each usable vector.

    Left out are vectors that are null or empty, that hold null, non-finite or
    huge entries, and those whose length is not the most frequent one.
    """
    value = F.transform(column, lambda c: F.floor(c.cast("double") * LEVELS))
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) * LEVELS < LARGEST, F.lit(False)))
    rows = vectors.where(usable & (F.size(column) > 0)).select(F.col("vec_id").cast("long"), value.alias("x"))
    length = F.size("x").alias("length")
    usual = rows.groupBy(length).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("x") == (usual["length"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).tobytes()], pa.binary())], ["block"])


def _summed(blocks: DataFrame, size: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of an array that is computed for each block: each task sends its sum to one that adds them up."""

    def added(batches: Iterator[pa.RecordBatch], part: Callable[[pa.Buffer], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                total = part(value.as_buffer()) if total is None else total + part(value.as_buffer())
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sum"])

    kind = of_block(np.zeros((1, size), np.int64)).dtype
    parts = blocks.mapInArrow(
        lambda batches: added(batches, lambda b: of_block(np.frombuffer(b, np.int64).reshape(-1, size)).ravel()), "sum binary"
    )
    whole = parts.repartition(1).mapInArrow(lambda batches: added(batches, lambda b: np.frombuffer(b, kind)), "sum binary")
    return np.frombuffer(whole.first()["sum"], kind)


def _correction(residual: np.ndarray, locked: np.ndarray) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """MINRES for the correction of one Ritz vector; yields a vector, is sent the shifted operator times it.

    The search stays orthogonal to the columns of ``locked``.
    """
    size = np.linalg.norm(residual)
    basis = [-residual / size]
    band = np.zeros((INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        image = yield basis[step]
        image = image - locked @ (locked.T @ image)
        for _ in range(2):
            for i, known in enumerate(basis):
                share = known @ image
                band[i, step] += share
                image = image - share * known
        band[step + 1, step] = left = np.linalg.norm(image)
        if left <= 1e-14 * np.abs(band).max():
            break
        basis.append(image / left)
    steps = step + 1
    target = np.zeros(steps + 1)
    target[0] = size
    weights = np.linalg.lstsq(band[: steps + 1, :steps], target, rcond=None)[0]
    return np.column_stack(basis[:steps]) @ weights


def _corrections(product: Product, pairs: list[tuple[float, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Solve the correction equations of several (shift, residual, locked vectors) side by side, a product a step.

    Returns the solutions, then all vectors that were multiplied on the way.
    """
    solvers = [_correction(residual, locked) for _, residual, locked in pairs]
    asked = {i: next(solver) for i, solver in enumerate(solvers)}
    found: list[np.ndarray] = [np.zeros(0)] * len(pairs)
    tried: list[np.ndarray] = []
    while asked:
        tried += asked.values()
        images = product(np.column_stack(list(asked.values())))
        for column, (i, vector) in enumerate(list(asked.items())):
            try:
                asked[i] = solvers[i].send(images[:, column] - pairs[i][0] * vector)
            except StopIteration as done:
                found[i] = done.value
                del asked[i]
    return found + tried


def _extended(basis: np.ndarray, more: list[np.ndarray]) -> np.ndarray:
    """New orthonormal directions of ``more`` beside the columns of ``basis``."""
    start = basis.shape[1]
    for vector in more:
        scale = np.linalg.norm(vector)
        for _ in range(3):
            vector = vector - basis @ (basis.T @ vector)
        left = np.linalg.norm(vector)
        if basis.shape[1] < len(basis) and left > 1e-12 * scale:
            vector = vector / left
            vector = vector - basis @ (basis.T @ vector)
            basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, start:]


def leading_eigenpairs(product: Product, size: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric operator given by its products.

    Each outer step finds the best vectors of the subspace (Rayleigh-Ritz), locks
    those whose residual is down to rounding errors, and adds corrections for the
    others. A product reads the whole table whatever its number of columns, so as many
    further vectors are corrected alongside, and the subspace takes in all inner steps.
    """
    count = min(count, size)
    width = min(2 * count, size)
    basis = _extended(np.zeros((size, 0)), list(np.random.default_rng(seed).normal(size=(width, size))))
    images = product(basis)
    best = np.inf
    stalled = 0
    while True:
        small = basis.T @ images
        values, mix = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, mix = values[order], mix[:, order]
        vectors = basis @ mix[:, :width]
        residuals = images @ mix[:, :width] - vectors * values[:width]
        lengths = np.linalg.norm(residuals, axis=0)
        limit = TOLERANCE * max(abs(values[0]), np.finfo(float).tiny)
        worst = lengths[:count].max()
        stalled = stalled + 1 if worst > best / 2 else 0
        best = min(best, worst)
        if worst <= limit or basis.shape[1] == size or (stalled >= 4 and best <= 50 * limit):
            return values[:count], vectors[:, :count]
        locked = vectors[:, lengths <= limit]
        pairs = []
        for i in np.flatnonzero(lengths > limit):
            beside = np.column_stack([locked, vectors[:, i]])
            left = residuals[:, i] - beside @ (beside.T @ residuals[:, i])
            pairs.append((values[i], left, beside))
        if basis.shape[1] + width * (INNER_STEPS + 1) > max(SUBSPACE, 8 * width):
            keep = mix[:, : 2 * width]
            basis, images = basis @ keep, images @ keep
        fresh = _extended(basis, _corrections(product, pairs))
        if not fresh.shape[1]:
            fresh = _extended(basis, list(np.random.default_rng(basis.shape[1]).normal(size=(width, size))))
        basis, images = np.column_stack([basis, fresh]), np.column_stack([images, product(fresh)])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors on their leading principal components, each scaled to unit variance.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Entries are first
    rounded down to 1/256 (see ``leveled``, which also says which rows are left out).
    Mean, covariance and components come from the distinct vectors, so copies do not
    weigh more; every usable row is then projected, repeated ones too.

    Returns one row per vector and component, numbered from 1 by falling variance:
    n (distinct vectors), deviation (sum over dimensions of (n*x - sum)^2, exact; null
    where it exceeds a long), whitened, explained (share of the total variance) and
    identity_error (largest entry of the covariance of whitened minus the identity).
    Components without variance are left out, so equal vectors and empty tables give
    no rows.
    """
    spark = vectors.sparkSession
    rows = leveled(vectors)
    blocks = written(rows.select("x").distinct().mapInArrow(_blocks, "block binary"), "vectors")
    first = blocks.select(F.octet_length("block")).first()
    size = len(rows.select("x").first().x) if first else 0
    if not size:
        return spark.createDataFrame([], WHITENED)
    totals = _summed(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, n = totals[:-1], int(totals[-1])
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def of_block(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _summed(blocks, size, of_block).reshape(columns.shape) / n

    total = _summed(blocks, size, lambda x: np.square(x - mean).sum(axis=0)).sum() / n
    if not total:
        return spark.createDataFrame([], WHITENED)
    values, directions = leading_eigenpairs(product, size, components)
    varied = values > 1e-12 * total
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        squares = sum(int(s) ** 2 for s in sums)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            fits = float(np.abs(x).max()) * max(float(np.abs(sums).max()), float(np.abs(x).max())) * size < 2**62
            exact, by = (x, sums) if fits else (x.astype(object), sums.astype(object))
            own, cross = (exact * exact).sum(axis=1), (exact * by).sum(axis=1)
            apart = [n * n * int(a) - 2 * n * int(b) + squares for a, b in zip(own, cross, strict=True)]
            deviation = pa.array([a if a < 2**63 else None for a in apart], pa.int64())
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                deviation.take(each),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(values / total, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings projected on their four leading components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
