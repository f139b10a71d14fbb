"""Whitening embeddings: uncorrelated components of unit variance.

Vectors are put on an integer grid, so that their sums are exact in any order.  Tasks add
up the products of centred vectors, and only one matrix, of the vectors' dimension, reaches
the driver.  Its eigenvectors are first found in single precision.  Iterations that consist
of matrix multiplications (Ogita and Aishima) then correct them, in double and in extended
precision.  Where eigenvalues lie too close together for that, the problem is solved
again inside the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.corpus import stored, written

#: Components returned.
COMPONENTS = 8
#: Steps of the grid in one unit, and the grid's value for 0.
STEPS, ZERO = 1024, 100_000
#: Entries up to here have a grid value.
LARGEST = float(1 << 52)
#: Vectors multiplied at a time, and most corrections in one precision.
ROWS, CORRECTIONS = 4096, 10


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as whole numbers, a row for each."""
    return np.floor(_matrix(column).astype(np.float64) * STEPS).astype(np.int64) + ZERO


def _added(rows: DataFrame) -> np.ndarray:
    """The sum of the arrays ``v`` for each ``i``, in the order of ``i``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column("i").to_pylist(), _matrix(batch.column("v")) if len(batch) else [], strict=True):
                totals[i] = totals[i] + v if i in totals else v
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array(list(totals.values()))], names=["i", "v"])

    return np.array([r.v for r in sorted(rows.repartition("i").mapInArrow(add, rows.schema).collect())])


def covariance(vectors: DataFrame, read=_matrix) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance of the arrays in column ``v``, all of one length.

    ``read`` turns the Arrow column into a matrix.  Products are taken of centred vectors:
    whole numbers are centred at the whole number nearest to their mean, which keeps the
    products exact, and the rest of the mean is taken off the result.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = read(batch.column("v"))
                total = np.append(matrix.sum(axis=0), matrix.dtype.type(len(matrix)))
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total])], names=["i", "v"])

    whole = read is on_grid
    total = _added(vectors.select("v").mapInArrow(sums, f"i bigint, v array<{'bigint' if whole else 'double'}>"))
    if not len(total):
        return 0, np.zeros(0), np.zeros((0, 0))
    n, total = int(total[0, -1]), total[0, :-1]
    centre = np.rint(total / n).astype(total.dtype) if whole else total / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = np.zeros((len(centre), len(centre)))
        for batch in batches:
            matrix = (read(batch.column("v")) - centre).astype(np.float64) if len(batch) else np.zeros((0, len(centre)))
            for start in range(0, len(matrix), ROWS):
                square += matrix[start:start + ROWS].T @ matrix[start:start + ROWS]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centre))), pa.array(list(square))], names=["i", "v"])

    square = _added(vectors.select("v").mapInArrow(products, "i bigint, v array<double>"))
    rest = (total - n * centre).astype(np.longdouble) / n
    return n, total, square.astype(np.longdouble) / n - np.outer(rest, rest)


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of nearly right eigenvectors: vectors, eigenvalues, and the largest change."""
    error = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    inner = (inner + inner.T) / 2  # else rounding errors, divided by small gaps, tilt the vectors
    values = np.diag(inner) / (1 - np.diag(error))
    off = np.abs(inner - np.diag(values)).sum(axis=1).max()
    close = 2 * (off + np.abs(values).max() * np.abs(error).sum(axis=1).max())
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    step = np.where(apart, (inner + values[None, :] * error) / np.where(apart, gaps, 1), error / 2)
    vectors = vectors + vectors @ step
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(group) > 1:  # their vectors span the right space, but may be mixed
            own = vectors[:, group]
            shifted = matrix - values[group].mean() * np.eye(len(matrix), dtype=matrix.dtype)
            turn = np.linalg.eigh((own.T @ shifted @ own).astype(np.float64))[1]
            vectors[:, group] = own @ turn.astype(matrix.dtype)
    return vectors, values, float(np.abs(step).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and unit eigenvectors in its columns.

    The largest entry of each vector is positive.
    """
    scale = max(float(np.abs(matrix).max()), np.finfo(np.float64).tiny)
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    for kind in (np.float64, np.longdouble):
        vectors = vectors.astype(kind)
        for _ in range(CORRECTIONS):
            vectors, values, change = _corrected((matrix / scale).astype(kind), vectors)
            if change < 16 * np.finfo(kind).eps:
                break
    order = np.argsort(-values, kind="stable")
    vectors = (vectors / np.sqrt((vectors ** 2).sum(axis=0)))[:, order].astype(np.float64)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    return np.maximum(values[order] * scale, 0).astype(np.float64), vectors * signs


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of ``vec_id, embedding``.

    Returns a row for each vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.  ``n`` is the number of vectors and
    ``deviation`` the sum of squares of ``n`` times the centred vector, null if it exceeds a
    bigint.  ``explained`` is the component's share of all variance.  ``identity_error``
    says how far the covariance of all whitened values is from the identity.

    Vectors that are null, empty or hold null, non-finite or huge entries (from 2^52) are
    left out, and so are those of another length than most.  A component without variance
    has null in ``whitened`` and does not count in ``identity_error``.  Repeated vectors
    count each time.
    """
    spark = embeddings.sparkSession
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size("v") > 0)
    vectors = embeddings.select("vec_id", F.col("embedding").alias("v")).where(sound)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    usual = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("v") == usual["size"])
    n, total, matrix = covariance(vectors, on_grid)
    values, axes = eigenvectors(matrix)
    share = values / max(float(np.trace(matrix)), np.finfo(np.float64).tiny)
    used = np.flatnonzero(share[:components] > 1e-13)
    axes = axes[:, used] / np.sqrt(values[used])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = n * on_grid(batch.column("v")) - total
                too_much = (far.astype(np.float64) ** 2).sum(axis=1) >= 2.0 ** 63
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array((far ** 2).sum(axis=1), mask=too_much),
                     pa.array(list(far / n @ axes), pa.list_(pa.float64()))], names=["vec_id", "deviation", "v"])

    white = written(vectors.mapInArrow(project, "vec_id bigint, deviation bigint, v array<double>"), "whitened")
    error = float(np.abs(covariance(white)[2] - np.eye(len(used))).max()) if len(used) else 0.0
    parts = F.array(*[F.struct(F.lit(k + 1).alias("component"), F.get("v", F.lit(k)).alias("whitened"),
                               F.lit(float(share[k])).alias("explained")) for k in range(min(components, len(share)))])
    return white.select("vec_id", "deviation", F.inline(parts)).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def stored_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of all stored embeddings."""
    return whitened_embeddings(stored(spark, data_dir, "embeddings"))
