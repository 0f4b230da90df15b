"""Periodic runs in texts: stretches of words that repeat themselves at least four times in a row, and their removal.

A run is a stretch of consecutive words whose smallest period ``q`` (words ``q`` apart are identical) fits in it at
least ``MIN_REPEATS`` times, of ``MIN_WORDS`` words or more, that can't be extended with the same period. Each of its
words occurs in it ``MIN_REPEATS`` times at least. A text is therefore split at the words that are rarer than that,
and the pieces again by what is rare within them, until nothing changes. Few pieces survive. In those, every period is
tried at multiples of itself only: a run covers three equal blocks that start there.

Words are separated by ASCII white space and compared unchanged. Null, empty and blank texts have no words and no runs.
Each row is judged by itself, so repeated rows get equal results.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paisaline.llm.words import Words, hash_words, slices, text_of_words

MIN_REPEATS = 4
MIN_WORDS = 6
#: Places that are compared at once.
PLACES = 1_000_000

RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>"


class Blocks:
    """Compares stretches of a number sequence by polynomial sums modulo two primes."""

    PRIMES = (2**31 - 1, 2**31 - 19)
    BASES = (1_103_515_245, 1_597_334_677)

    def __init__(self, numbers: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(self.PRIMES, self.BASES, strict=True):
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= len(numbers):
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
            terms = (numbers + 1).astype(np.uint64) * powers[: len(numbers)] % np.uint64(prime)
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))

    def equal(self, start: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` numbers from ``start`` are those that come ``lag`` later."""
        same = np.ones(len(start), dtype=bool)
        for prime, powers, sums in zip(self.PRIMES, self.powers, self.sums, strict=True):
            first, later = ((sums[at + size] - sums[at]) % np.uint64(prime) for at in (start, start + lag))
            same &= first * powers[lag] % np.uint64(prime) == later
        return same

    def reach(self, start: np.ndarray, lag: np.ndarray, room: np.ndarray, backwards: bool = False) -> np.ndarray:
        """The most numbers, up to ``room``, from ``start`` on (or before it) that equal those ``lag`` later."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(start - middle if backwards else start, lag, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def frequent_segments(numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches within a text in which every word occurs ``MIN_REPEATS`` times or more."""
    place, segment, starts, ends = np.arange(len(numbers)), text, [], []
    distinct = int(numbers.max(initial=0)) + 1
    while len(place):
        _, word, counts = np.unique(segment * distinct + numbers[place], return_inverse=True, return_counts=True)
        rare = counts[word] < MIN_REPEATS
        unstable = np.bincount(segment, rare) > 0
        stable = np.flatnonzero(~unstable[segment])
        starts.append(place[stable[np.flatnonzero(np.diff(segment[stable], prepend=-1))]])
        ends.append(place[stable[np.flatnonzero(np.diff(segment[stable], append=-1))]] + 1)
        left = unstable[segment] & ~rare
        place, segment = place[left], segment[left]
        new = (np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        segment = np.cumsum(new) - 1
        long_enough = (np.bincount(segment) >= MIN_WORDS)[segment] if len(segment) else segment.astype(bool)
        place, segment = place[long_enough], segment[long_enough]
    return np.concatenate([np.zeros(0, int), *starts]), np.concatenate([np.zeros(0, int), *ends])


def lag_scan(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run within the given segments, by start and period."""
    blocks = Blocks(numbers)
    lags = (ends - starts) // MIN_REPEATS
    segment = np.repeat(np.arange(len(starts)), lags)
    lag = np.arange(len(segment)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    tries = (ends - starts)[segment] // lag - 2
    before = np.concatenate([[0], np.cumsum(tries)])
    found = [np.zeros((3, 0), dtype=np.int64)]
    for low in range(0, int(before[-1]), PLACES):
        at = np.arange(low, min(low + PLACES, int(before[-1])))
        pair = np.searchsorted(before, at, side="right") - 1
        q = lag[pair]
        start = starts[segment[pair]] + (at - before[pair]) * q
        hit = np.flatnonzero((numbers[start] == numbers[start + q]) & (numbers[start] == numbers[start + 2 * q]))
        hit = hit[blocks.equal(start[hit], q[hit], 2 * q[hit])]
        # Hits that follow each other lie in one run.
        hit = hit[(np.diff(hit, prepend=-2) != 1) | (np.diff(pair[hit], prepend=-1) != 0)]
        start, q, within = start[hit], q[hit], segment[pair[hit]]
        end = start + q + blocks.reach(start, q, ends[within] - start - q)
        start = start - blocks.reach(start, q, start - starts[within], backwards=True)
        enough = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * q)
        found.append(np.stack([start, end, q])[:, enough])
    start, end, q = np.concatenate(found, axis=1)
    order = np.lexsort((q, end, start))
    start, end, q = start[order], end[order], q[order]
    # Multiples of a run's period find the same stretch.
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, q = start[first], end[first], q[first]
    order = np.lexsort((q, start))
    return start[order], end[order], q[order]


def _judged(words: Words, texts: pa.Array) -> pa.StructArray:
    """``RESULT`` for each text."""
    text = text_of_words(words)
    numbers = np.unique(words.hashes, return_inverse=True)[1]
    start, end, period = lag_scan(numbers, *frequent_segments(numbers, text))
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    kept = np.cumsum(edges[:-1]) == 0
    rest = []
    for at, value in enumerate(texts):
        found = (value.as_py() or "").encode().split()
        rest.append(b" ".join(compress(found, kept[words.first[at]: words.first[at + 1]].tolist())))
    first = words.first.astype(np.int64)
    runs = pa.StructArray.from_arrays(
        [pa.array(start - first[text[start]]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(start, first).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), runs),
         pa.array(rest, pa.binary()).cast(pa.string())], ["n_words", "runs", "text"])


def periodic_runs(text: str | Column) -> Column:
    """Number of words of a text, its runs by start and period, and the text without what each run repeats.

    Of every run the first period stays. A run's ``start`` is a word's number, from 0. The words that are left are
    joined by single spaces.
    """
    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in slices(texts):
            part = texts.slice(start, end - start)
            parts.append(_judged(hash_words(part, lower=False), part))
        return pa.concat_arrays(parts)
    return judge(F.col(text) if isinstance(text, str) else text)
