"""Whitens embeddings along the leading principal components of their distinct vectors.

Vectors are put on a grid of whole numbers first, so that equal ones are found and sums are
exact. The covariance matrix is never formed: its eigenvectors come from centred products, each
a pass over the vectors in which every task adds up its share (see :mod:`statvault.llm.eigen`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.eigen import leading_eigenpairs
from statvault.llm.tables import written

_BLOCK_NUMBERS = 1 << 20  # of the vectors that one row holds


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _total(blocks: DataFrame, share: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of ``share`` (an array of doubles) over all blocks; one row a task is added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = share(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = blocks.select("block").mapInArrow(run, "sums array<double>")
    return parts.select(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 4, grid: int = 256) -> DataFrame:
    """Each vector's whitened coordinates, a row for each component.

    Rows whose vector is null, empty, of another length than most, or has null or non-finite
    entries are left out. Entries ``c`` become floor(``grid`` * c); each distinct vector counts once
    in means and covariances, which divide by their number ``n``. Components are numbered from 1 by
    falling variance, at most ``components``; those without variance (all vectors equal, or on
    a line) don't exist, and a table without any gives no rows.

    Returns key, component, n, deviation (the sum over dimensions of (n * x - S)**2 for sums S,
    exact; null if it is beyond 64 bits), whitened, explained (share of the total variance) and
    identity_error (the largest difference between the covariance of the whitened vectors and
    the identity).
    """
    entry = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    placed = vectors.select(F.col(key).alias("key"), F.when(sound, entry).alias("x")).where("size(x) > 0")
    lengths = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = (f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dimensions = lengths[0]
    placed = placed.where(F.size("x") == dimensions).select(
        "key", F.transform("x", lambda c: F.floor(c * grid)).alias("x"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, _BLOCK_NUMBERS // dimensions)
        for batch in batches:
            found = _matrix(batch.column(0), dimensions)
            for i in range(0, len(found), rows):
                part = found[i:i + rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.tobytes()], pa.binary()), pa.array([len(part)]),
                     pa.array([part.sum(axis=0)], pa.list_(pa.int64()))], ["block", "n", "sums"])

    # Every product reads the blocks again, so tasks keep them; lost ones come from the files.
    blocks = written(placed.select("x").distinct().mapInArrow(
        pack, "block binary, n long, sums array<long>"), "distinct-vectors").persist()
    n = blocks.agg(F.sum("n")).first()[0]
    sums = np.zeros(dimensions, np.int64)
    for i, value in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        sums[i] = value

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return z.T @ (z @ columns)

        return _total(blocks, share, dimensions).reshape(columns.shape) / n

    values, axes = leading_eigenpairs(product, dimensions, components)
    real = values > max(values[0], 0) * dimensions * 1e-14
    values, axes = values[real], axes[:, real]
    count = len(values)
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x)
        w = z @ scaled
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0), [(z * z).sum()]])

    found = _total(blocks, moments, dimensions) / n
    blocks.unpersist()
    mean = found[count**2:-1]
    covariance = found[:count**2].reshape(count, count) - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))
    explained = values / found[-1] if count else values

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = n * _matrix(batch.column(1), dimensions) - sums
            # Whole numbers wrap around, so the sum is exact wherever it fits.
            fits = (far.astype(float)**2).sum(axis=1) < 2.0**63
            deviation = pa.array((far * far).sum(axis=1), mask=~fits)
            at = pa.array(np.repeat(np.arange(batch.num_rows), count))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, n)), deviation.take(at), pa.array((far / n @ scaled).ravel()),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.mapInArrow(place, schema)
