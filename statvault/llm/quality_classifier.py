"""A quality classifier: ridge regression on random Fourier features of document statistics.

Random Fourier features turn a linear model into one with (about) a Gaussian kernel. Each
partition sums its share of the normal equations, which are small and solved once; isotonic
regression on rows of their own turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import written
from statvault.llm.words import NON_SPACE, Block, blocks, hash_runs

# Character classes by byte; the rest (letters a-z) is class 0.
_CLASSES = [range(ord("A"), ord("Z") + 1), b"0123456789", b" ", b"\t\n\v\f\r", b".,;:?'\"-()",
            b"!", b"|", b"#*$%&<>", b"/\\@=_+{}[]~^`", range(0x80, 0x100), range(0x00, 0x09)]
_CLASS_OF = np.zeros(256, np.int64)
for _i, _values in enumerate(_CLASSES):
    _CLASS_OF[list(_values)] = _i + 1
N_STATISTICS = len(_CLASSES) + 1 + 6


def statistics(block: Block) -> np.ndarray:
    """A row of numbers for each text: shares of character classes, word lengths, repeats."""
    n, words = len(block), np.diff(block.bounds)
    ends = np.append(block.text_starts[1:], len(block.raw))
    length = ends - block.text_starts
    text = np.repeat(np.arange(n), length)
    width = len(_CLASSES) + 1
    shares = np.bincount(text * width + _CLASS_OF[block.raw], minlength=n * width).reshape(n, width)
    owner = np.repeat(np.arange(n), words)
    sizes = (block.ends - block.starts).astype(float)
    per_word = np.maximum(words, 1)
    mean = np.bincount(owner, sizes, n) / per_word
    spread = np.sqrt(np.maximum(0, np.bincount(owner, sizes**2, n) / per_word - mean**2))
    hashes = block.hashes()
    columns = [np.log1p(words), np.log1p(mean), np.log1p(spread)]
    for run in (1, 2, 3):
        runs, at = hash_runs(hashes, block.bounds, run)
        own = owner[at]
        order = np.lexsort((runs, own))
        repeats = np.flatnonzero((runs[order][1:] == runs[order][:-1])
                                 & (own[order][1:] == own[order][:-1]))
        columns.append(np.bincount(own[order][repeats], minlength=n) / per_word)
    return np.column_stack([np.sqrt(shares / np.maximum(length, 1)[:, None]), *columns])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its statistics (array of doubles) for each row of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), NON_SPACE):
                rows = np.ascontiguousarray(statistics(block))
                offsets = np.arange(len(block) + 1, dtype=np.int32) * N_STATISTICS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.first + len(block)],
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))],
                    ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Standardisation, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    fitted: np.ndarray  # fitted values at which the curve bends
    probability: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = (rows - self.mean) / self.scale @ self.frequencies + self.phases
        return np.column_stack([np.cos(angles), np.ones(len(rows))])

    def value(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.value(rows), self.fitted, self.probability)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _apply(frame: DataFrame, function, name: str) -> DataFrame:
    """``frame`` with a double column made from its statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = function(_rows(batch.column(batch.schema.get_field_index("statistics"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)],
                                             [*batch.schema.names, name])

    return frame.mapInArrow(run, frame.withColumn(name, F.lit(0.0)).schema)


def fit(labelled: DataFrame, calibrates: Column, n_features: int = 192, width: float = 4.0,
        ridge: float = 1e-3, bins: int = 500, seed: int = 7) -> QualityModel | None:
    """Learn from ``labelled``: statistics and label (0 or 1; other rows are left out).

    Rows for which ``calibrates`` holds shape the calibration curve, the others the weights.
    ``width`` is the kernel's width in standard deviations of the statistics. What reaches the
    driver is one small matrix, added up in Spark, and ``bins`` sums. None if there is nothing to learn.
    """
    labelled = labelled.where("label in (0, 1)").withColumn("calibrates", F.coalesce(calibrates, F.lit(False)))
    moments = labelled.select([F.struct(F.avg(x := F.col("statistics")[i]), F.stddev_pop(x))
                               for i in range(N_STATISTICS)]).first()
    if moments[0][0] is None or labelled.where("not calibrates").isEmpty():
        return None
    mean, scale = np.array(moments, float).T
    rng = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0),
                         rng.normal(0, 1 / width, (N_STATISTICS, n_features)),
                         rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
                         np.zeros(1), np.zeros(1))

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            x = model.features(_rows(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    parts = labelled.where("not calibrates").select("statistics", F.col("label").cast("double")).mapInArrow(
        sum_products, "sums array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray().reshape(n_features + 1, -1)
    penalty = ridge * max(1.0, total[-1, -2]) * np.eye(n_features + 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    fitted = _apply(labelled.where("calibrates").select("statistics", "label"), model.value, "fitted")
    curve = fitted.groupBy(F.round(F.col("fitted") * (bins / 2)).alias("bin")).agg(
        F.avg("fitted").alias("fitted"), F.avg(F.col("label").cast("double")).alias("label"),
        F.count("*").cast("double").alias("weight")).coalesce(1)
    curve = written(curve, "calibration")
    if curve.isEmpty():
        model.fitted, model.probability = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        isotonic = IsotonicRegression(featuresCol="fitted", weightCol="weight").fit(curve)
        model.fitted, model.probability = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def score(statistics_of: DataFrame, model: QualityModel | None) -> DataFrame:
    """Rows of :func:`document_statistics` with the probability of good quality as ``score``.

    Every text gets one, empty and null ones too; without a model it is 0.5.
    """
    if model is None:
        return statistics_of.withColumn("score", F.lit(0.5))
    return _apply(statistics_of, model.score, "score")
