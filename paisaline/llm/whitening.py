"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Entries are rounded down to multiples of ``1 / scale``, so that sums are exact in any order of rows. One pass gathers
counts, sums and centred products, which tasks merge; the covariance, as wide as a vector, is then taken apart on the
driver (see ``spectral``), and a second pass measures how far the whitened vectors' covariance is from the identity.
The projection, one column per component, goes to every task.

Vectors that are null or empty, hold a null or non-finite entry or one beyond 2^40, or don't have the commonest length
(of several, the longest) take no part. Repeated rows count each time and get equal results. A direction in which the
vectors don't vary has no component; without vectors there is none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paisaline.llm.spectral import leading_components

SCALE = 64
COMPONENTS = 32
LARGEST_ENTRY = 2.0**40
#: Partial results are merged in groups of tasks by these remainders, so that no task and not the driver gets all.
MERGE_GROUPS = (1024, 32)

PARTIAL = "length int, rows bigint, sums binary, products binary"


class Moments(NamedTuple):
    """Number of vectors, their sums, and the sums of products of their deviations from the mean."""

    rows: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        sums = vectors.sum(axis=0)
        centred = vectors - sums / len(vectors)
        return cls(len(vectors), sums, centred.T @ centred)

    def __or__(self, other: Moments) -> Moments:
        apart = self.sums / self.rows - other.sums / other.rows
        rows = self.rows + other.rows
        between = np.outer(apart, apart) * (self.rows / rows * other.rows)
        return Moments(rows, self.sums + other.sums, self.products + other.products + between)


class Whitening(NamedTuple):
    rows: int
    sums: np.ndarray  # of the scaled entries
    projection: np.ndarray  # one column per component
    explained: list[float]  # share of the whole variance by component
    identity_error: float | None


def fixed_point(column: pa.Array, scale: int = SCALE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of each length as whole numbers, with their places in ``column``."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        entries = entries.reshape(-1, length)
        usable = (np.abs(entries) <= LARGEST_ENTRY).all(axis=1)  # false for null and NaN
        if usable.any():
            yield places[usable], np.floor(scale * entries[usable]).astype(np.int64)


def _moments(vectors: DataFrame, read: Callable[[pa.Array], Iterator[np.ndarray]], kind: type) -> Moments | None:
    """Moments of what ``read`` makes of the only column of ``vectors``, for the commonest length."""
    def packed(found: dict[int, Moments]) -> pa.RecordBatch:
        rows = [(length, m.rows, m.sums.tobytes(), m.products.tobytes()) for length, m in found.items()]
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                          ["length", "rows", "sums", "products"])

    def merged(parts: Iterator[Moments]) -> dict[int, Moments]:
        found = {}
        for part in parts:
            length = len(part.sums)
            found[length] = found[length] | part if length in found else part
        return found

    def unpacked(rows) -> Iterator[Moments]:
        for row in rows:
            yield Moments(row["rows"], np.frombuffer(row["sums"], kind),
                          np.frombuffer(row["products"], float).reshape(row["length"], row["length"]))

    partial = vectors.mapInArrow(lambda batches: iter([packed(merged(
        Moments.of(part) for batch in batches for part in read(batch.column(0))))]), PARTIAL)
    partial = partial.withColumn("task", F.spark_partition_id())
    for groups in MERGE_GROUPS:
        partial = partial.withColumn("task", F.col("task") % groups).groupBy("length", "task").applyInArrow(
            lambda rows: pa.Table.from_batches([packed(merged(unpacked(rows.to_pylist())))]).append_column(
                "task", rows["task"].slice(0, 1)), PARTIAL + ", task int")
    found = merged(unpacked(partial.orderBy("length", "task").collect()))
    return max(found.values(), key=lambda m: (m.rows, len(m.sums)), default=None)


def _projected(whole: np.ndarray, model: Whitening) -> np.ndarray:
    return (whole - model.sums / model.rows) @ model.projection


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Learns the whitening of all vectors in ``column``; at most ``components`` are kept."""
    only = vectors.select(F.col(column))
    moments = _moments(only, lambda batch: (whole for _, whole in fixed_point(batch, scale)), np.int64)
    if moments is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), [], None)
    covariance = moments.products / moments.rows
    variances, directions = leading_components(covariance, components)
    model = Whitening(moments.rows, moments.sums, directions / np.sqrt(variances),
                      (variances / max(np.trace(covariance), np.finfo(float).tiny)).tolist(), None)
    if not len(variances):
        return model
    length = len(moments.sums)
    after = _moments(only, lambda batch: (_projected(whole, model) for _, whole in fixed_point(batch, scale)
                                          if whole.shape[1] == length), np.float64)
    error = np.abs(after.products / after.rows - np.eye(len(variances))).max()
    return model._replace(identity_error=float(error))


def _deviation(whole: np.ndarray, model: Whitening) -> pa.Array:
    """Squared distance from the mean, times the squared number of vectors; null where that exceeds a long."""
    centre = model.sums // model.rows
    apart, rest = whole - centre, model.sums - model.rows * centre
    fits = ((model.rows * apart.astype(float) - rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    exact = ((model.rows * np.where(fits[:, None], apart, 0) - rest) ** 2).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, model: Whitening, vector_id: str = "vec_id", column: str = "embedding",
           scale: int = SCALE) -> DataFrame:
    """``(id, deviation, whitened)`` for each vector that the model covers, one entry per component.

    ``deviation`` is the exact squared distance of the rounded vector from the mean, times ``rows * rows``.
    """
    named = vectors.select(F.col(vector_id).alias("id"), F.col(column).alias("vector"))
    names = ["id", "deviation", "whitened"]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, whole in fixed_point(batch.column("vector"), scale):
                if whole.shape[1] != len(model.sums):
                    continue
                values = _projected(whole, model)
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(places)), _deviation(whole, model),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], names)

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(projected, f"id {kind}, deviation bigint, whitened array<double>")
