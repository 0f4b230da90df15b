"""Document quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each text becomes a sparse vector: hashed words, weighted by the square root of their count and scaled to unit
length, plus binned structure statistics (symbols, capitals, repetition, line and word lengths) and numeric
metadata columns. The machine adds a bias, a weight per feature and, for every pair of features, the product of
their low-rank factors; the sum-of-squares identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2`` makes that linear in the features.

Fitting reads a sample of labelled rows bounded by ``max_rows``; scoring covers every row and every whole text.
Null and empty texts have no words and are scored from their structure and metadata; null metadata has a bin of
its own. Rows with a null label are never learned from. Without any label, or with one class only, the model
returns that class's smoothed share for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.words import hash_words, slices, text_buffers, text_of_words

#: Labelled rows that fitting reads at most, picked by a hash of their text.
MAX_TRAINING_ROWS = 12_000
WORD_BUCKETS = 1 << 15
BINS = 24
RANK = 8
#: Number of statistics that ``structure`` returns.
STATISTICS = 8


class Features(NamedTuple):
    """Sparse rows: row ``r`` has the features ``first[r]`` to ``first[r + 1]``."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def structure(words, first_bytes: np.ndarray) -> np.ndarray:
    """One row of statistics per text, each between 0 and 1."""
    count = np.diff(words.first)
    text = text_of_words(words)
    size = np.diff(first_bytes)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[first_bytes])
    data = words.data
    upper = per_text((data >= 65) & (data <= 90))
    lower = per_text((data >= 97) & (data <= 122))
    symbols = per_text((data > 32) & (data < 127) & ~np.isin(data, np.frombuffer(
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz.,'\"-", dtype=np.uint8)))
    digits = per_text((data >= 48) & (data <= 57))
    lines = per_text(data == 10) + 1
    same = np.zeros(len(text), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hashes, text))
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    per_words = lambda flags: np.bincount(text, weights=flags, minlength=len(count))
    return np.stack([
        _share(upper, upper + lower), np.minimum(_share(symbols, count) / 4, 1), _share(digits, size),
        _share(per_words(same), count), _share(per_words(again), count), np.minimum(_share(size, count) / 24, 1),
        np.minimum(np.log1p(_share(count, lines)) / 8, 1), np.minimum(np.log1p(count) / 12, 1),
    ], axis=1)


def features(texts: pa.Array, metadata: list[pa.Array]) -> Features:
    """Hashed words first, then one bin of each statistic and metadata column."""
    words = hash_words(texts)
    rows = len(texts)
    offsets = text_buffers(texts)[1]
    offsets = offsets - offsets[0]
    keys = text_of_words(words) * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    row, value = keys // WORD_BUCKETS, np.sqrt(counts)
    value = value / np.sqrt(np.bincount(row, weights=value**2, minlength=rows))[row]
    bins = np.ceil(structure(words, offsets) * (BINS - 2)).astype(np.int64)
    for column in metadata:
        known = np.array(column.is_valid())
        numbers = np.array(column.cast(pa.float64()).fill_null(0.0).to_pylist(), dtype=float)
        numbers = np.nan_to_num(np.log1p(np.abs(numbers)))
        bins = np.column_stack([bins, np.where(known, np.minimum(numbers.astype(np.int64), BINS - 2), BINS - 1)])
    fields = bins.shape[1]
    index = np.concatenate([keys % WORD_BUCKETS, (WORD_BUCKETS + np.arange(fields) * BINS + bins).ravel()])
    row = np.concatenate([row, np.repeat(np.arange(rows), fields)])
    value = np.concatenate([value, np.full(rows * fields, 0.5)])
    order = np.argsort(row, kind="stable")
    return Features(index[order], value[order], np.searchsorted(row[order], np.arange(rows + 1)))


def _sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges; every row has features, so no range is empty."""
    return np.add.reduceat(values, first[:-1], axis=0)


def raw_scores(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each row, and the factor sums that the gradient needs again."""
    scaled = model.factors[x.index] * x.value[:, None]
    sums = _sum_rows(scaled, x.first)
    pairs = 0.5 * (sums**2 - _sum_rows(scaled**2, x.first)).sum(axis=1)
    return model.bias + _sum_rows(model.weights[x.index] * x.value, x.first) + pairs, sums


def _take(x: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(x.first)[rows]
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(x.first[rows] - first[:-1], sizes) + np.arange(first[-1])
    return Features(x.index[at], x.value[at], first)


def fit_features(x: Features, labels: np.ndarray, size: int, epochs: int = 8, batch: int = 128,
                 rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> Model:
    """Mini-batch AdaGrad on the logistic loss."""
    random = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    weights, factors = np.zeros(size), random.normal(0, 0.01, (size, RANK))
    if len(set(labels.tolist())) < 2:
        return Model(bias, weights, np.zeros((size, RANK)))
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            part = _take(x, rows)
            score, sums = raw_scores(Model(bias, weights, factors), part)
            error = (1 / (1 + np.exp(-score)) - labels[rows]) / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff(part.first))
            scaled = error[row] * part.value
            used, where = np.unique(part.index, return_inverse=True)
            grad_w = np.bincount(where, weights=scaled) + decay * weights[used]
            each = scaled[:, None] * (sums[row] - factors[part.index] * part.value[:, None])
            grad_v = np.stack([np.bincount(where, weights=each[:, k]) for k in range(RANK)], axis=1) \
                + decay * factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += error.sum() ** 2
            weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            factors[used] -= 0.3 * rate * grad_v / np.sqrt(seen_v[used])
            bias -= rate * error.sum() / np.sqrt(seen_b)
    return Model(bias, weights, factors)


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        metadata: tuple[str, ...] = (), max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Learns the 0/1 column ``label`` of ``labels`` from the texts of ``docs`` with the same ``key``.

    About ``max_rows`` keys are learned from, spread over the whole table by a hash of the key. A key with
    several labels counts with its smallest; a key with several rows with its smallest text.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()) \
        .groupBy(key).agg(F.min(label).cast("double").alias("_label"))
    total = known.count()
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        known = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share)
    inputs = F.struct(text, *metadata).alias("_inputs")
    # At most about max_rows keys are broadcast.
    rows = docs.select(key, inputs).join(F.broadcast(known), key).groupBy(key, "_label").agg(
        F.min("_inputs").alias("_inputs")).select("_inputs.*", "_label")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                part = batch.slice(start, end - start)
                x = features(part.column(0), part.columns[1:-1])
                lists = lambda values: pa.ListArray.from_arrays(x.first.astype(np.int32), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [lists(x.index.astype(np.int32)), lists(x.value.astype(np.float32)), part.columns[-1]],
                    ["index", "value", "label"])

    found = rows.mapInArrow(prepared, "index array<int>, value array<float>, label double").toArrow()
    flat = lambda name: pa.compute.list_flatten(found[name]).to_numpy()
    sizes = pa.compute.list_value_length(found["index"]).to_numpy()
    x = Features(flat("index").astype(np.int64), flat("value").astype(float),
                 np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
    return fit_features(x, found["label"].to_numpy(), WORD_BUCKETS + (STATISTICS + len(metadata)) * BINS)


def score(model: Model, text: Column, *metadata: Column) -> Column:
    """Probability of label 1 for each whole text."""
    weights, factors = model.weights.astype(np.float32), model.factors.astype(np.float32)

    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        small = Model(model.bias, weights, factors)
        for columns in batches:
            found = [np.zeros(0)]
            for start, end in slices(columns[0]):
                part = [column.slice(start, end - start) for column in columns]
                found.append(1 / (1 + np.exp(-raw_scores(small, features(part[0], part[1:-1]))[0])))
            yield pa.array(np.concatenate(found), pa.float64())

    return scored(text, *metadata, F.lit(0))


def with_quality(docs: DataFrame, model: Model, text: str = "text", metadata: tuple[str, ...] = (),
                 output: str = "quality_score") -> DataFrame:
    """``docs`` with the model's score in ``output`` (which replaces a column of that name)."""
    return docs.withColumn(output, score(model, F.col(text), *[F.col(name) for name in metadata]))
