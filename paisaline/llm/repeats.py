"""Passages that repeat an earlier document, found from fixed-block anchors and removed.

A document's *reference blocks* are its non-overlapping runs of ``(window + 1) / 2`` words: any run of ``window``
words contains a whole block. Every rolling run of block length in the corpus is probed against the blocks. Hits in
several documents are extended to runs of ``window`` words; each word covered by a run that also starts in a
document with a smaller id is removed, so overlapping runs remove maximal exact repeats.

Words are separated by ASCII white space and compared unchanged; what is left is joined by single spaces. Null and
empty texts have no words. Rows with the same id never remove each other's words, and null ids count as the largest.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paisaline.llm.exchange import (
    answer,
    ask,
    ask_again,
    by_shard,
    by_value,
    chunk_documents,
    from_planes,
    hashes_of,
    pack,
    packed_table,
)
from paisaline.llm.words import covered, grams, hash_words, slices, text_of_words

WINDOW = 13
IS_BLOCK, IN_SEVERAL = 1, 2


def _runs(docs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of every run of ``length`` words of a chunk."""
    texts = docs["text"].combine_chunks()
    parts = []
    for start, end in slices(texts):
        words = hash_words(texts.slice(start, end - start), lower=False)
        hashes, at = grams(words, length)
        text = text_of_words(words)[at]
        parts.append((hashes, text + start, at - words.first[text]))
    joined = [np.concatenate([part[k] for part in parts]) for k in range(3)]
    return joined[0], joined[1], joined[2]


def _split(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each hash and 32 further bits; hits on other runs by chance are cleared up when extended."""
    return hashes % np.uint64(shards), (hashes // np.uint64(shards)).astype(np.uint32)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   **sizes: int) -> DataFrame:
    """``(id, n_words, n_removed, text)`` for each row, with ``text`` less its repeated passages."""
    block = (window + 1) // 2
    chunks = chunk_documents(docs, doc_id, text, **sizes)
    shards, ranks = chunks.shards, chunks.ranks

    def anchors(chunk: int, docs: pa.Table) -> list[tuple]:
        hashes, text, place = _runs(docs, block)
        order, first, _ = by_value(hashes)
        if not len(order):
            return []
        notes = IS_BLOCK * np.logical_or.reduceat(place[order] % block == 0, first) + IN_SEVERAL * (
            np.minimum.reduceat(text[order], first) != np.maximum.reduceat(text[order], first))
        shard, short = _split(hashes[order][first], shards)
        return by_shard(chunk, shard, short, notes.astype(np.uint8))

    def shared_blocks(hashes: np.ndarray, source: np.ndarray, rows: pa.Table):
        notes = np.concatenate([from_planes(value, np.uint8) for value in rows["notes"]])
        order, first, group = by_value(hashes)
        every = np.bitwise_or.reduceat(notes[order], first)
        several = (np.diff(np.append(first, len(order))) > 1) | (every & IN_SEVERAL > 0)
        hit = np.zeros(len(order), dtype=bool)
        hit[order] = (several & (every & IS_BLOCK > 0))[group]
        yield from _returned(hashes, source, hit, rows)

    def extended(chunk: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(docs) or not len(found):
            return packed_table([])
        known = np.sort(np.concatenate([
            hashes_of(hashes, np.uint32).astype(np.uint64) | np.uint64(shard.as_py() << 32)
            for shard, hashes in zip(found["shard"], found["hashes"], strict=True)]))
        hashes, text, place = _runs(docs, block)
        shard, short = _split(hashes, shards)
        hit = _among(short.astype(np.uint64) | shard << np.uint64(32), known)
        runs, run_text, run_place = _runs(docs, window)
        # The probes of a document follow each other, so a run's probes are a range.
        total = np.concatenate([[0], np.cumsum(hit)])
        start = np.searchsorted(text, run_text) + run_place
        runs = np.unique(runs[total[start + window - block + 1] > total[start]])
        return packed_table(by_shard(chunk, runs % np.uint64(shards), runs))

    def seen_before(hashes: np.ndarray, source: np.ndarray, rows: pa.Table):
        rank = ranks[rows["chunk"].to_numpy()][source]
        order, first, group = by_value(hashes)
        hit = np.zeros(len(order), dtype=bool)
        hit[order] = rank[order] > np.minimum.reduceat(rank[order], first)[group]
        yield from _returned(hashes, source, hit, rows)

    def cleaned(_: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *[
            hashes_of(hashes, np.uint64) for hashes in found["hashes"]]]))
        runs, text, place = _runs(docs, window)
        ids = docs["id"].fill_null(np.iinfo(np.int64).max).to_numpy()[text]
        order, first, group = by_value(runs)
        repeated = _among(runs, known)
        if len(order):
            repeated[order] |= ids[order] > np.minimum.reduceat(ids[order], first)[group]
        edges = np.searchsorted(text[repeated], np.arange(len(docs) + 1))
        starts, rows = place[repeated], []
        for at, value in enumerate(docs["text"]):
            words = (value.as_py() or "").encode().split()
            gone = covered(starts[edges[at]: edges[at + 1]], window, len(words))
            rows.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone)).decode()))
        sizes, removed, texts = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table([docs["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "text"])

    blocks = answer(ask(chunks, anchors), shared_blocks, "uint32")
    before = answer(ask_again(chunks, blocks, extended), seen_before, "uint64")
    return ask_again(chunks, before, cleaned, "id bigint, n_words bigint, n_removed bigint, text string")


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _returned(hashes: np.ndarray, source: np.ndarray, hit: np.ndarray, rows: pa.Table):
    """The hit hashes of each row, addressed to the chunk that asked."""
    edges = np.searchsorted(source[hit], np.arange(len(rows) + 1))
    for at, (shard, chunk) in enumerate(zip(rows["shard"].to_pylist(), rows["chunk"].to_pylist(), strict=True)):
        if edges[at] < edges[at + 1]:
            yield pack(shard, chunk, hashes[hit][edges[at]: edges[at + 1]])
