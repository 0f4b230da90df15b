"""Asking the whole corpus about hashes that one chunk of documents has.

Documents are put into chunks of bounded size. A chunk sends its distinct hashes, packed, to *shards* by hash; a
shard sees the same hash of all chunks and answers; answers meet the chunk's documents again. A hash costs a few
bytes instead of a row, and however often a hash occurs, a shard gets it once per chunk at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text per chunk, and distinct hashes per shard, roughly.
CHUNK_CHARS = 8_000_000
SHARD_WORDS = 3_000_000
#: Characters that a row counts as besides its text.
ROW_CHARS = 10
#: Ranges of ids per chunk whose sizes are taken before neighbours are put together.
FINE = 8

#: More groups of hashes than this that differ in their low bits only are left to a plain sort.
MAX_MIXED = 1000

PACKED = "shard bigint, chunk bigint, hashes binary, notes binary"


class Chunks(NamedTuple):
    docs: DataFrame  # chunk, id, text
    ranks: np.ndarray  # by chunk; chunks of lower rank hold smaller ids only
    shards: int


def planes(values: np.ndarray) -> bytes:
    """How many ``values`` there are, how many low bytes they need, and these bytes compressed, those of the same weight
    together."""
    parts = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    size = values.itemsize
    while size > 1 and not parts[:, size - 1].any():
        size -= 1
    return len(parts).to_bytes(8, "little") + bytes([size]) + pa.compress(parts[:, :size].tobytes("F"), "zstd", asbytes=True)


def from_planes(value: pa.Scalar, dtype) -> np.ndarray:
    data = value.as_buffer()
    count, size = int.from_bytes(data[:8], "little"), data[8]
    found = np.frombuffer(pa.decompress(data[9:], count * size, "zstd"), dtype=np.uint8).reshape(size, count)
    values = np.zeros((count, np.dtype(dtype).itemsize), dtype=np.uint8)
    values[:, :size] = found.T
    return values.view(dtype).ravel()


def hashes_of(value: pa.Scalar, dtype) -> np.ndarray:
    """Hashes of a packed row."""
    return np.cumsum(from_planes(value, dtype), dtype=dtype)


def pack(shard, chunk, hashes: np.ndarray, notes: np.ndarray | None = None) -> tuple:
    """A packed row. Hashes are kept as steps from one to the next, which are small where hashes are in order.

    Notes of several columns are kept column by column.
    """
    steps = np.diff(hashes, prepend=hashes.dtype.type(0))
    return int(shard), int(chunk), planes(steps), b"" if notes is None else planes(notes.T)


def packed_table(rows: list[tuple]) -> pa.Table:
    names = ["shard", "chunk", "hashes", "notes"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array([row[at] for row in rows], kind) for at, kind in enumerate(kinds)], names)


def _range_of(bounds: np.ndarray) -> Callable[[str], Column]:
    """Range ``r`` holds the ids above ``bounds[r - 1]`` up to ``bounds[r]``; null ids have a range after all others."""
    @F.arrow_udf("bigint")
    def range_of(ids: pa.Array) -> pa.Array:
        place = np.searchsorted(bounds, ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(bounds) + 1, place))
    return range_of


def _cut_ids(named: DataFrame, chunk_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of ranges of ids, and how many characters each range has, by their text and not by their rows.

    Ranges are cut further until each fits in a chunk or holds a single id.
    """
    bounds = np.zeros(0, dtype=np.int64)
    while True:
        placed = named.select("id", "text", _range_of(bounds)("id").alias("range"))
        found = placed.groupBy("range").agg(
            F.sum(F.coalesce(F.length("text"), F.lit(0)) + ROW_CHARS).alias("chars"), F.min("id").alias("low"),
            F.max("id").alias("high")).collect()
        large = {row["range"]: row for row in found if row["chars"] > chunk_chars and row["low"] != row["high"]
                 and row["low"] is not None}
        if not large:
            sizes = np.zeros(len(bounds) + 2, dtype=np.int64)
            for row in found:
                sizes[row["range"]] = row["chars"]
            return bounds, sizes
        count = FINE * -(-sum(row["chars"] for row in large.values()) // (chunk_chars * len(large)))
        steps = F.lit([k / count for k in range(1, count)])
        inside = placed.where(F.col("range").isin(list(large))) if len(bounds) else placed.where("id is not null")
        cuts = [cut for row in inside.groupBy("range").agg(F.percentile_approx("id", steps, 10 * count + 1000).alias(
            "cuts")).collect() for value in row["cuts"] for cut in (value - 1, value)
            if large[row["range"]]["low"] <= cut < large[row["range"]]["high"]]
        bounds = np.union1d(bounds, np.array(cuts, dtype=np.int64))


def chunk_documents(docs: DataFrame, doc_id: str, text: str, chunk_chars: int = CHUNK_CHARS,
                    **others: Column) -> Chunks:
    """``docs`` cut into ranges of ids of about ``chunk_chars``. Rows of one id, or without one, that have more text
    are a range of several chunks, dealt by text.

    ``others`` are further columns, by name, that each chunk gets.
    """
    named = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"),
                        *[column.alias(name) for name, column in others.items()])
    fine, sizes = _cut_ids(named, chunk_chars)
    ends, salts, room = [], [], 0
    for at, size in enumerate(sizes[:-1].tolist()):
        if ends and size <= room:
            ends[-1], room = at, room - size
        else:
            ends.append(at)
            salts.append(-(-size // chunk_chars) or 1)
            room = max(chunk_chars - size, 0)
    bounds = fine[ends[:-1]]
    salts = np.array([*salts, -(-int(sizes[-1]) // chunk_chars) or 1])
    starts = np.concatenate([[0], np.cumsum(salts)])
    range_of = _range_of(bounds)

    @F.arrow_udf("bigint")
    def chunk_of(place: pa.Array, keys: pa.Array) -> pa.Array:
        place = place.to_numpy(zero_copy_only=False)
        return pa.array(starts[place] + keys.to_numpy(zero_copy_only=False) % salts[place])

    chunked = named.withColumn("chunk", chunk_of(range_of("id"), F.crc32(F.coalesce("text", F.lit("")))))
    return Chunks(chunked.select("chunk", "id", "text", *others), np.repeat(np.arange(len(salts)), salts),
                  -(-int(sizes.sum()) // (5 * SHARD_WORDS)) or 1)


def ask(chunks: Chunks, question: Callable[[int, pa.Table], list[tuple]]) -> DataFrame:
    """Packed rows for the shards: what ``question`` returns for the documents of each chunk."""
    return chunks.docs.groupBy("chunk").applyInArrow(
        lambda docs: packed_table(question(docs["chunk"][0].as_py(), docs)), PACKED)


def ask_again(chunks: Chunks, answers: DataFrame, question: Callable[[int, pa.Table, pa.Table], pa.Table],
              schema: str = PACKED) -> DataFrame:
    """What ``question`` makes of each chunk's documents and the answers for it."""
    def asked(docs: pa.Table, found: pa.Table) -> pa.Table:
        return question(docs["chunk"][0].as_py() if len(docs) else -1, docs, found)
    return chunks.docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(asked, schema)


def answer(questions: DataFrame, reply: Callable[[np.ndarray, np.ndarray, pa.Table], Iterator[tuple]],
           dtype: str) -> DataFrame:
    """Packed answers: ``reply`` gets all hashes of a shard, the row that each comes from, and the rows."""
    def replied(rows: pa.Table) -> pa.Table:
        parts = [hashes_of(value, dtype) for value in rows["hashes"]]
        source = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        return packed_table(list(reply(np.concatenate(parts), source, rows)))
    return questions.groupBy("shard").applyInArrow(replied, PACKED)


def shard_order(shard: np.ndarray) -> np.ndarray:
    """An order by shard that keeps equal shards in place; narrow numbers are sorted faster."""
    return np.argsort(shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable")


def by_shard(chunk: int, shard: np.ndarray, hashes: np.ndarray, notes: np.ndarray | None = None) -> list[tuple]:
    """One packed row for each shard, in the order of ``shard_order(shard)``."""
    order = shard_order(shard)
    values, first = np.unique(shard[order], return_index=True)
    cut = lambda array: np.split(array[order], first[1:])
    extra = cut(notes) if notes is not None else [None] * len(values)
    return [pack(*row) for row in zip(values, [chunk] * len(values), cut(hashes), extra, strict=False)]


def sort_order(hashes: np.ndarray) -> np.ndarray:
    """``np.argsort(hashes, kind="stable")``, several times as fast for unsigned hashes.

    The place of each hash takes its low bits, so plain numbers are sorted; hashes that differ in those bits only,
    which are few, are put in order after that.
    """
    if len(hashes) < 2:
        return np.arange(len(hashes))
    bits = np.uint64((len(hashes) - 1).bit_length())
    unused = np.uint64(64 - max(int(hashes.max()).bit_length(), 1))
    keys = np.sort((hashes.astype(np.uint64) << unused >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    keys, found = keys >> bits, hashes[order]
    mixed = np.unique(keys[1:][(keys[1:] == keys[:-1]) & (found[1:] != found[:-1])])
    if len(mixed) > MAX_MIXED:
        return np.argsort(hashes, kind="stable")
    for low, high in zip(np.searchsorted(keys, mixed), np.searchsorted(keys, mixed, side="right"), strict=True):
        order[low:high] = order[low:high][np.argsort(found[low:high], kind="stable")]
    return order


def by_value(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts ``hashes``, the start of each value's range in it, and each place's range."""
    order = sort_order(hashes)
    found = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, the first place of each, and for each place which of them it has."""
    order, first, group = by_value(hashes)
    which = np.empty_like(group)
    which[order] = group
    return hashes[order[first]], order[first], which
