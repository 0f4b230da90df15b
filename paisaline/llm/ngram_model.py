"""Interpolated modified Kneser-Ney trigram model of a corpus, and the probability it gives to each text.

The model is counted over all training rows and kept as sorted hash arrays, cut into shards by hash. No worker holds
the whole model: each chunk of documents gets the entries of its own word triples, pairs and words. Of several chunks with the same triple or pair, one (the
lowest) counts it towards what is kept for shorter runs, so no run is counted twice.

``p(w | uv) = (max(c(uvw) - D, 0) + g(uv) p(w | v)) / c(uv)``. ``p(w | v)`` comes in the same way from the number of
different words before ``vw``, and ``p(w)`` from the number before ``w``; it falls back to equal shares for all known
words and one unknown one. Nothing comes before a start mark: first words have one word of context, and their pairs
count as often as they occur.

Words are separated by ASCII white space and A-Z equal a-z. Each text is a start mark, its words and an end, which
counts as a token; null and empty texts have the end only. Without training rows every text scores 0.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.exchange import (
    answer,
    ask,
    ask_again,
    by_shard,
    by_value,
    chunk_documents,
    distinct,
    from_planes,
    pack,
    packed_table,
    shard_order,
)
from paisaline.llm import words as text_words
from paisaline.llm.tables import written
from paisaline.llm.words import hash_words, mix, text_of_words

#: Marks that differ in the high bits, which are never dropped.
START, END, TOTALS = np.uint64(1 << 48), np.uint64(2 << 48), np.uint64(3 << 48)
#: What is kept for each word and each pair. As context: what follows once, twice and more, and all occurrences.
#: Answers about pairs have in place of COUNT whether the chunk counts the pair towards its words.
COUNT, BEFORE, ONCE, TWICE, MORE, FOLLOWED = range(6)
#: Kept under TOTALS for the whole corpus: tokens, distinct pairs, and pairs seen once to four times. TOTALS among the
#: pairs has the triples seen once to four times.
TOKENS, PAIRS, TIMES = 0, 1, slice(2, 6)
FIELDS = 6
#: Triples and pairs are told apart by their shard and their hash without so many low bits.
DROPPED_BITS = np.uint64(16)
SCORES = "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a chunk, the one before it, and its document."""
    texts, parts = docs["text"].combine_chunks(), []
    for start, end in text_words.slices(texts):
        words = hash_words(texts.slice(start, end - start))
        text = text_of_words(words)
        tokens = np.full(len(text) + end - start, END)
        tokens[np.arange(len(text)) + text] = words.hashes
        of = np.repeat(np.arange(end - start), np.diff(words.first) + 1)
        before = np.concatenate([[START], tokens[:-1]])
        before[words.first[:-1] + np.arange(end - start)] = START
        parts.append((tokens, before, of + start))
    tokens, before, of = (np.concatenate([part[k] for part in parts]) for k in range(3))
    return tokens, before, of


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


class Grams(NamedTuple):
    """Tokens of a chunk with its distinct triples and pairs; ``..._at`` is a token that ends each of them.

    The pairs include START, the context of first words, and TOTALS.
    """

    of: np.ndarray
    triples: np.ndarray
    triple_at: np.ndarray
    triple: np.ndarray  # by token
    pairs: np.ndarray
    pair: np.ndarray  # by token
    context: np.ndarray  # pair before each token
    start: int
    totals: int
    words: np.ndarray
    before: np.ndarray  # words of each pair
    after: np.ndarray
    word_totals: int


def _grams(docs: pa.Table) -> Grams:
    tokens, before, of = _tokens(docs)
    pair = _pair(before, tokens)
    context = np.concatenate([[START], pair[:-1]])
    context[np.append(True, of[1:] != of[:-1])] = START
    triples, triple_at, triple = distinct(_pair(context, tokens))
    pairs, pair_at, place = distinct(np.append(pair, [START, TOTALS]))
    start, totals = place[-2:]
    pair = place[:-2]
    context = np.where(context == START, start, np.concatenate([[start], pair[:-1]]))
    ends = np.append(tokens, [TOTALS, TOTALS])[pair_at]
    starts = np.append(before, [TOTALS, TOTALS])[pair_at]
    words, _, place = distinct(np.concatenate([starts, ends]))
    return Grams(of, triples, triple_at, triple, pairs, pair, context, start, totals, words, place[: len(pairs)],
                 place[len(pairs):], place[len(pairs) + totals])


def _follow(kept: np.ndarray, context: np.ndarray, counts: np.ndarray) -> list[int]:
    """Adds to each context what follows it so many times; returns how many counts are 1 to 4."""
    np.add.at(kept, (context, ONCE + np.minimum(counts, 3) - 1), 1)
    np.add.at(kept[:, FOLLOWED], context, counts)
    return [(counts == k).sum() for k in (1, 2, 3, 4)]


def _restored(found: pa.Table, kind: str, shard: np.ndarray, width: int) -> np.ndarray:
    """Answers about hashes in the order in which the hashes were before ``by_shard`` dealt them out."""
    rows = found.select(["shard", "notes"]).filter(pa.compute.equal(found["kind"], kind)).sort_by("shard")
    result, order, at = np.empty((len(shard), width), dtype=np.int64), shard_order(shard), 0
    for value in rows["notes"]:
        part = from_planes(value, np.int64).reshape(width, -1).T
        result[order[at: at + len(part)]] = part
        at += len(part)
    return result


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not times.all():
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = times[0] / (times[0] + 2 * times[1])
    off = [k - (k + 1) * share * times[k] / times[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *np.clip(off, [0.1, 0.1, 0.1], [0.95, 1.95, 2.95])])


def interpolated(counts: np.ndarray, context: np.ndarray, times: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each word after its context, from its count there and its probability in a shorter context."""
    off = discounts(times)
    spare = context[:, [ONCE, TWICE, MORE]] @ off[1:]
    followed = context[:, FOLLOWED]
    return np.where(followed > 0, (counts - off[np.minimum(counts, 3)] + spare * shorter) / np.maximum(followed, 1),
                    shorter)


def probabilities(pairs: np.ndarray, context: np.ndarray, word: np.ndarray, totals: np.ndarray,
                  words: np.ndarray) -> np.ndarray:
    """Probability of each token: the count of its pair, what is kept for both its words, and corpus totals.

    ``words`` has the number of known words, and of those with 1 to 4 different words before them.
    """
    known, times = words[0], words[1:]
    if not known:
        return np.ones(len(pairs))
    off = discounts(times)
    spare = off[1] * times[0] + off[2] * times[1] + off[3] * (known - times[0] - times[1])
    before = word[:, BEFORE]
    single = (before - off[np.minimum(before, 3)] + spare / (known + 1)) / totals[PAIRS]
    return interpolated(pairs, context, totals[TIMES], single)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                **sizes: int) -> DataFrame:
    """Log10 probability of every text by the model of the ``training`` rows, and by smoothed word frequencies."""
    chunks = chunk_documents(docs, doc_id, text, training=F.coalesce(training, F.lit(False)), **sizes)
    shards = np.uint64(chunks.shards)

    def by_gram(chunk: int, values: np.ndarray, notes: np.ndarray) -> list[tuple]:
        return by_shard(chunk, values % shards, values >> DROPPED_BITS, notes)

    def triple_counts(chunk: int, docs: pa.Table) -> list[tuple]:
        grams = _grams(docs)
        trained = np.bincount(grams.triple, weights=docs["training"].to_numpy()[grams.of])
        return by_gram(chunk, grams.triples, trained.astype(np.int64))

    def counted(hashes: np.ndarray, source: np.ndarray, rows: pa.Table):
        """The corpus count of each triple, doubled, plus 1 for the chunk that counts it towards its pairs."""
        counts = np.concatenate([from_planes(value, np.int64) for value in rows["notes"]])
        chunk = rows["chunk"].to_numpy()[source]
        order, first, group = by_value(hashes)
        result = np.empty(len(hashes), dtype=np.int64)
        result[order] = 2 * np.add.reduceat(counts[order], first)[group] + (
            chunk[order] == np.minimum.reduceat(chunk[order], first)[group])
        yield from _addressed(result.__getitem__, source, rows)

    def pair_counts(chunk: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(docs):
            return packed_table([])
        grams = _grams(docs)
        counts = _restored(found, "triple", grams.triples % shards, 1)[:, 0]
        own = np.flatnonzero((counts & 1 > 0) & (counts > 1))
        count, at = counts[own] >> 1, grams.triple_at[own]
        context, inside = grams.context[at], grams.context[at] != grams.start
        kept = np.zeros((len(grams.pairs), FIELDS), dtype=np.int64)
        np.add.at(kept[:, BEFORE], grams.pair[at], np.where(inside, 1, count))
        kept[grams.totals, TIMES] = _follow(kept, context[inside], count[inside])
        return packed_table(by_gram(chunk, grams.pairs, kept))

    def word_counts(chunk: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(docs):
            return packed_table([])
        grams = _grams(docs)
        pairs = _restored(found, "pair", grams.pairs % shards, FIELDS)
        own = np.flatnonzero((pairs[:, COUNT] > 0) & (pairs[:, BEFORE] > 0))
        kept = np.zeros((len(grams.words), FIELDS), dtype=np.int64)
        trained = np.bincount(grams.after[grams.pair], weights=docs["training"].to_numpy()[grams.of],
                              minlength=len(kept)).astype(np.int64)
        kept[:, COUNT] = trained
        np.add.at(kept[:, BEFORE], grams.after[own], 1)
        times = _follow(kept, grams.before[own], pairs[own, BEFORE])
        kept[grams.word_totals] = [trained.sum(), len(own), *times]
        return packed_table(by_shard(chunk, grams.words % shards, grams.words, kept))

    def sums_of(hashes: np.ndarray, rows: pa.Table) -> tuple[np.ndarray, ...]:
        """An order by hash, each place's range and the start of each range in it, and the sums of each range."""
        kept, at = np.empty((FIELDS, len(hashes)), dtype=np.int64), 0
        for value in rows["notes"]:
            part = from_planes(value, np.int64).reshape(FIELDS, -1)
            kept[:, at: at + part.shape[1]] = part
            at += part.shape[1]
        order, first, group = by_value(hashes)
        sums = np.empty((len(first), FIELDS), dtype=np.int64)
        for field in range(FIELDS):
            sums[:, field] = np.add.reduceat(kept[field][order], first)
        return order, first, group, sums

    def summed_pairs(hashes: np.ndarray, source: np.ndarray, rows: pa.Table):
        order, first, group, sums = sums_of(hashes, rows)
        chunk = rows["chunk"].to_numpy()[source][order]
        place, owner = np.empty_like(group), np.empty(len(group), dtype=bool)
        place[order], owner[order] = group, chunk == np.minimum.reduceat(chunk, first)[group]

        def noted(part: slice) -> np.ndarray:
            notes = sums[place[part]]
            notes[:, COUNT] = owner[part]
            return notes
        yield from _addressed(noted, source, rows)

    def summed(hashes: np.ndarray, source: np.ndarray, rows: pa.Table):
        order, first, group, sums = sums_of(hashes, rows)
        place = np.empty_like(group)
        place[order] = group
        yield from _addressed(lambda part: sums[place[part]], source, rows)
        before = sums[(hashes[order][first] != TOTALS), BEFORE]
        summary = [(before > 0).sum(), *[(before == k).sum() for k in (1, 2, 3, 4)]]
        yield pack(rows["shard"][0].as_py(), -1, np.zeros(0, dtype=np.uint64), np.array(summary, dtype=np.int64))

    def scored(_: int, docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(docs):
            return pa.table([pa.array([], kind) for kind in [pa.int64()] * 4 + [pa.float64()] * 2],
                            [field.split()[0] for field in SCORES.split(", ")])
        grams = _grams(docs)
        model = _restored(found, "word", grams.words % shards, FIELDS)
        pairs = _restored(found, "pair", grams.pairs % shards, FIELDS)
        counts = _restored(found, "triple", grams.triples % shards, 1)[:, 0] >> 1
        known = found.filter(pa.compute.equal(found["kind"], "word"))["words"][0].as_py()
        totals = model[grams.word_totals]
        shorter = probabilities(pairs[:, BEFORE], model[grams.before], model[grams.after], totals, np.array(known))
        p = interpolated(counts, pairs[grams.context[grams.triple_at]], pairs[grams.totals, TIMES],
                         shorter[grams.pair[grams.triple_at]])
        seen = model[grams.after, COUNT]
        base = (seen + 0.5) / (totals[TOKENS] + 0.5 * (known[0] + 1))
        sums = lambda values, which: np.bincount(grams.of, weights=values[which], minlength=len(docs))
        size = np.bincount(grams.of, minlength=len(docs))
        return pa.table([docs["id"], pa.array(size), pa.array(sums(seen > 0, grams.pair).astype(np.int64)),
                         pa.array(np.full(len(docs), totals[TOKENS])), pa.array(sums(np.log10(base), grams.pair)),
                         pa.array(sums(np.log10(p), grams.triple))], [field.split()[0] for field in SCORES.split(", ")])

    none = F.lit(None).cast("array<bigint>").alias("words")
    # Answers are small next to what was shuffled for them, and which can go once they are written.
    triples = written(answer(ask(chunks, triple_counts), counted, "uint64"), "triples") \
        .select("*", F.lit("triple").alias("kind"), none)
    pairs = written(answer(ask_again(chunks, triples, pair_counts), summed_pairs, "uint64"), "pairs") \
        .select("*", F.lit("pair").alias("kind"), none)
    words = answer(ask_again(chunks, pairs, word_counts), summed, "uint64")
    # One row with five sums over the shards.
    summary = words.where("chunk = -1").select("notes").mapInArrow(_numbers, "a long, b long, c long, d long, e long") \
        .agg(F.array(*[F.sum(name) for name in "abcde"]).alias("words"))
    words = words.where("chunk >= 0").withColumn("kind", F.lit("word")).crossJoin(F.broadcast(summary))
    return ask_again(chunks, triples.union(pairs).union(words), scored, SCORES)


def _numbers(batches):
    for batch in batches:
        rows = np.array([from_planes(value, np.int64) for value in batch.column(0)], dtype=np.int64).reshape(-1, 5)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(5)], list("abcde"))


def _addressed(result: Callable[[slice], np.ndarray], source: np.ndarray, rows: pa.Table):
    """The results for each row's hashes, in their order, addressed to the chunk that asked."""
    edges = np.searchsorted(source, np.arange(len(rows) + 1))
    for at, (shard, chunk) in enumerate(zip(rows["shard"].to_pylist(), rows["chunk"].to_pylist(), strict=True)):
        yield pack(shard, chunk, np.zeros(0, dtype=np.uint64), result(slice(edges[at], edges[at + 1])))
