"""Benchmark decontamination with suffix arrays over the training texts.

The training corpus is cut into shards that fit in a task's memory. Each shard gets a suffix array over its words,
in which every suffix of every benchmark item is found by binary search. That gives the longest verbatim match
of each suffix and all its locations. Words inside an occurrence of a whole window (``window`` consecutive item
words, or a whole item that is shorter) count as hit; texts with enough hit words are contaminated.

Only ASCII letters and digits and characters beyond ASCII make words; A-Z equal a-z. Null texts and items have no
words and match nothing. Repeated rows are judged alike, items with equal texts are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paisaline.llm.words import ALPHANUMERIC, Words, covered, hash_words, slices, text_of_words

WINDOW = 13
#: A text is contaminated when at least this share of its words is hit.
MIN_SHARE = 0.05
#: Characters of benchmark text that are sent to the workers at once; more are handled in further passes.
BLOCK_CHARS = 8_000_000
PAIR_SLOTS = 1 << 20

MATCHES = "struct<n_words:bigint, n_hit:bigint, longest:bigint, items:array<string>, " \
          "passages:array<struct<start:int,length:int>>>"


class Suffixes(NamedTuple):
    """Item words as vocabulary numbers; suffix ``i`` starts at word ``i`` and has ``left[i]`` words."""

    vocabulary: np.ndarray
    words: np.ndarray
    left: np.ndarray
    item: np.ndarray
    item_ids: np.ndarray
    window: np.ndarray  # length of the window that starts here, 0 where none does


def item_suffixes(item_ids: list[str], texts: list[str | None], window: int) -> Suffixes:
    found = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, words = np.unique(found.hashes, return_inverse=True)
    item = text_of_words(found)
    left = found.first[item + 1] - np.arange(len(item))
    size = np.diff(found.first)[item]
    lengths = np.where(size < window, np.where(left == size, size, 0), np.where(left >= window, window, 0))
    return Suffixes(vocabulary, words + 1, left, item, np.array(item_ids, dtype=object), lengths)


def _pair_slots(words: np.ndarray) -> np.ndarray:
    """A slot of a fixed-size table for each word and its successor."""
    return (words[:-1] * 0x9E3779B1 + words[1:]) & (PAIR_SLOTS - 1)


def shared_positions(words: np.ndarray, items: Suffixes) -> np.ndarray:
    """Positions that can belong to a match: together with a neighbour they form a word pair that items have.

    If an item is one word long, every place of an item word counts.
    """
    if (items.window == 1).any():
        return np.flatnonzero(words)
    pairs = np.zeros(PAIR_SLOTS, dtype=bool)
    pairs[_pair_slots(items.words)] = True
    found = pairs[_pair_slots(words)] & (words[:-1] > 0) & (words[1:] > 0)
    return np.flatnonzero(np.append(found, False) | np.insert(found, 0, False))


def suffix_array(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The positions ``at`` of all words but zeros, ordered by the words from there on, by ``depth`` words at least.

    Zeros end a suffix: they stand for words that no benchmark item has and for the ends of texts. Ranks by the
    first ``d`` words give ranks by the first ``2 d`` until all suffixes differ.
    """
    bits = max(int(words.max(initial=0)).bit_length(), 1)
    known = min(62 // bits, depth)
    rank = np.zeros(len(words) + 2 * depth + 64, dtype=np.int64)
    for k in range(known):
        rank[at] = (rank[at] << bits) | _ahead(words, at, k)
    while True:
        keys = rank[at]
        order = np.argsort(keys)
        keys = keys[order]
        new = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]])) if len(keys) else keys
        if known >= depth or not len(keys) or new[-1] == len(at):
            return at[order]
        rank[:] = 0
        rank[at[order]] = new
        rank[at] = rank[at] * (len(at) + 1) + rank[at + known]
        known *= 2


def _ahead(words: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    inside = at + k < len(words)
    return np.where(inside, words[np.minimum(at + k, len(words) - 1)], 0)


def _bound(words: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, target: np.ndarray,
           right: bool) -> np.ndarray:
    """First suffix in each range whose word ``k`` is not below (``right``: is above) ``target``."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        word = _ahead(words, suffixes[middle], k)
        below = word <= target[open_] if right else word < target[open_]
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
    return low


def search(words: np.ndarray, suffixes: np.ndarray, items: Suffixes) -> tuple[np.ndarray, ...]:
    """Binary search of every item suffix: the length of its longest match, the range of suffixes that share it,
    and the range of those that share the window that starts there."""
    count = len(items.words)
    low, high = np.zeros(count, dtype=np.int64), np.full(count, len(suffixes))
    longest, window = np.zeros(count, dtype=np.int64), np.zeros((2, count), dtype=np.int64)
    active, k = np.arange(count), 0
    while (active := active[items.left[active] > k]).size:
        target = items.words[active + k]
        first = _bound(words, suffixes, low[active], high[active], k, target, False)
        last = _bound(words, suffixes, first, high[active], k, target, True)
        found = first < last
        active, first, last = active[found], first[found], last[found]
        k += 1
        low[active], high[active], longest[active] = first, last, k
        full = items.window[active] == k
        window[:, active[full]] = first[full], last[full]
    return longest, low, high, window


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range, and the range that it comes from."""
    sizes = last - first
    source = np.repeat(np.arange(len(first)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[source], source


def match_shard(found: Words, items: Suffixes) -> list[dict]:
    """What the items' suffixes match in each text of one shard."""
    texts = len(found.first) - 1
    text = text_of_words(found)
    numbers = np.searchsorted(items.vocabulary, found.hashes)
    numbers[numbers == len(items.vocabulary)] = 0
    known = items.vocabulary[numbers] == found.hashes if len(items.vocabulary) else np.zeros(len(numbers), dtype=bool)
    words = np.zeros(len(numbers) + texts, dtype=np.int64)  # a zero after each text
    place = np.arange(len(numbers)) + text
    words[place] = np.where(known, numbers + 1, 0)
    # No match of two or more words reaches a word that is left out, so it ends suffixes in the order and the search.
    shared = np.zeros(len(words), dtype=bool)
    shared[shared_positions(words, items)] = True
    words[~shared] = 0
    suffixes = suffix_array(words, np.flatnonzero(words), int(items.left.max(initial=1)))
    longest, low, high, window = search(words, suffixes, items)

    source_text = np.repeat(np.arange(texts), np.diff(found.first) + 1)
    hit = np.zeros(len(words), dtype=bool)
    best, pairs = np.zeros(texts, dtype=np.int64), set()
    # Items may share a window; each is marked once, but all its items are reported.
    for length in np.unique(items.window[items.window > 0]):
        started = np.flatnonzero((items.window == length) & (window[0] < window[1]))
        ranges, which = np.unique(window[:, started], axis=1, return_inverse=True)
        places, source = _spread(*ranges)
        hit |= covered(suffixes[places], int(length), len(words))
        in_text = np.unique(np.stack([source, source_text[suffixes[places]]]), axis=1)
        where = np.searchsorted(in_text[0], np.arange(ranges.shape[1] + 1))
        rows, start = _spread(where[which], where[which + 1])
        pairs.update(zip(in_text[1][rows].tolist(), items.item[started][start].tolist(), strict=True))
    full = np.flatnonzero((window[0] < window[1]))
    places, source = _spread(low[full], high[full])
    np.maximum.at(best, source_text[suffixes[places]], longest[full][source])

    hit = hit[place]
    edge = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    starts = np.flatnonzero(hit & ((edge[:-1] == 1) | np.isin(np.arange(len(hit)), found.first)))
    ends = np.flatnonzero(hit & ((edge[1:] == -1) | np.isin(np.arange(1, len(hit) + 1), found.first))) + 1
    rows = [{"n_words": int(size), "n_hit": 0, "longest": int(most), "items": [], "passages": []}
            for size, most in zip(np.diff(found.first), best, strict=True)]
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        row = rows[text[start]]
        row["n_hit"] += end - start
        row["passages"].append({"start": start - int(found.first[text[start]]), "length": end - start})
    for at, item in pairs:
        rows[at]["items"].append(items.item_ids[item])
    return rows


def matches(text: Column, items: Suffixes) -> Column:
    """Per text: words, hit words, longest match with a matched item, those items and the hit passages."""

    @F.arrow_udf(MATCHES)
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
                          ("items", pa.list_(pa.string())),
                          ("passages", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))])
        for texts in batches:
            yield pa.array([row for start, end in slices(texts)
                            for row in match_shard(hash_words(texts.slice(start, end - start), ALPHANUMERIC), items)],
                           kind)

    return matched(text)


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list]:
    """The benchmark in blocks of about ``block_chars``, so that what each pass broadcasts is bounded."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), F.col(text))
    size = items.agg(F.sum(F.length(text))).first()[0] or 0
    count = -(-size // block_chars) or 1
    for block in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64(*items.columns), F.lit(count)) == block)
        yield part.collect()


def _merged(one: Column, other: Column) -> Column:
    """Matches of the same text with two blocks of items; hit words that both share count once."""
    ends = lambda part: F.transform(part["passages"], lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    words = F.array_sort(F.array_union(F.flatten(ends(one)), F.flatten(ends(other))))
    return F.struct(one["n_words"].alias("n_words"), F.size(words).cast("bigint").alias("n_hit"),
                    F.greatest(one["longest"], other["longest"]).alias("longest"),
                    F.array_union(one["items"], other["items"]).alias("items"),
                    F.transform(words, lambda w: F.struct(w.alias("start"), F.lit(1).alias("length"))).alias("passages"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, output: str = "benchmark_matches",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the struct column ``output`` (see ``matches``), which replaces a column of that name."""
    found = [matches(F.col(text), item_suffixes([row[0] for row in block], [row[1] for row in block], window))
             for block in _blocks(benchmark, item_id, item_text, block_chars)]
    return docs.withColumn(output, reduce(_merged, found))


def is_contaminated(found: Column, min_share: float = MIN_SHARE) -> Column:
    return (found["n_hit"] > 0) & (found["n_hit"] >= F.lit(min_share) * found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without its contaminated rows."""
    columns = docs.columns
    found = find_contamination(docs, benchmark, text, output="_benchmark_matches", **options)
    return found.where(~is_contaminated(found["_benchmark_matches"])).select(*columns)
