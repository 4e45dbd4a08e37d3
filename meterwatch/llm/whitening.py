"""Embeddings whitened: projected on their leading components and scaled to unit variance.

Entries become whole numbers first, so sums over any number of rows are exact and don't
depend on the order in which tasks finish. Tasks add up outer products of centred vectors;
only matrices of the vectors' width reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.eigen import leading_eigenpairs

STEPS, SHIFT = 1024, 100_000
#: Entries from here on don't fit whole numbers and count as non-finite.
LARGEST = 2.0**40
#: Vectors multiplied at once.
BLOCK_ROWS = 4096
#: Components with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-12


def usable(df: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return df.where(vector.isNotNull() & finite & (F.size(vector) > 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of one length as rows of whole numbers: floor(1024 c) + 100,000."""
    flat = column.flatten().to_numpy().astype(float)
    return (np.floor(flat * STEPS).astype(np.int64) + SHIFT).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield whole_numbers(batch.column(0).slice(at, BLOCK_ROWS))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum per dimension of one partition."""
    n, sums = 0, 0
    for x in _blocks(batches):
        n, sums = n + len(x), sums + x.sum(axis=0)
    if n:
        places = pa.array(range(len(sums)), pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.array([n] * len(sums), pa.int64()), pa.array(sums)], names=["at", "n", "sum"])


def _products(transform: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Sum of the outer products of a partition's transformed vectors, one row per matrix row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _blocks(batches):
            y = transform(x)
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], names=["at", "row"])

    return run


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[at] = total.get(at, 0) + row.values.to_numpy()
    rows = pa.array(list(total.values()), pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), rows], names=["at", "row"])


def product_sum(vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of y yᵀ over all rows, y being the transformed vector. Partitions are added up in tasks."""
    schema = "at int, row array<double>"
    parts = vectors.mapInArrow(_products(transform), schema)
    rows = parts.repartition(16, "at").mapInArrow(_add_rows, schema).toArrow().sort_by("at")
    return np.array(rows["row"].to_pylist())


@dataclass
class Whitening:
    """What turns a vector of whole numbers into whitened components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // self.n  # the exact part first, so that nothing is lost to large means
        return ((x - whole) - (self.sums - whole * self.n) / self.n) @ self.components / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Per vector the sum of (n x - sums)²; null where it passes 64 bits."""
        d = self.n * x - self.sums
        fits = (d.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((d * d).sum(axis=1), mask=~fits)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Mean and leading components of all vectors; None if there are no vectors."""
    sums = vectors.mapInArrow(_sums, "at int, n long, sum long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    sums = sums.toArrow().sort_by("at")
    if not sums.num_rows:
        return None
    n, total = sums["n"][0].as_py(), sums["sum"].to_numpy()
    centre = total // n
    off = (total - centre * n) / n  # what is left after centring on whole numbers
    covariance = product_sum(vectors, lambda x: (x - centre).astype(float)) / n - np.outer(off, off)
    values, found = leading_eigenpairs(covariance, components)
    real = values > LEAST_SHARE * max(values[0], 0) if values[0] > 0 else np.zeros(len(values), bool)
    return Whitening(n, total, values[real], found[:, real], float(np.trace(covariance)))


def whiten(df: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component with variance: id, `component` (from 1), `n`, `deviation`,
    `whitened`, `explained` (the component's share of the variance) and `identity_error`.

    Left out are vectors that are null or empty or hold null or non-finite entries, and
    those whose length is not the most frequent one (the longer one on a tie). Vectors that
    are all equal have no component, so nothing is returned; so it is for an empty table.
    Repeated rows count and return as often as they occur; ids are passed on as they are.
    `identity_error` is the largest difference between the whitened vectors' covariance and
    the identity. `deviation` is null where it passes 64 bits.
    """
    ids = df.schema[id_column].dataType
    rows = usable(df, vector_column).select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"`{id_column}` {ids.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return df.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == lengths["length"])
    vectors = rows.select("vector")
    model = fit(vectors, components)
    k = len(model.values)
    if not k:
        return df.sparkSession.createDataFrame([], schema)
    error = float(np.abs(product_sum(vectors, model) / model.n - np.eye(k)).max())
    shared = df.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = whole_numbers(part.column(1))
                each = np.repeat(np.arange(len(x)), k)
                size = len(each)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(size, model.n)), model.deviations(x).take(pa.array(each)), pa.array(model(x).ravel()),
                     pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(size, error))],
                    names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, schema)
