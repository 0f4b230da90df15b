"""Word and n-gram hashing of whole Arrow string columns with numpy.

Words are read straight from the UTF-8 buffer of a column: a table over the 256 byte values says which bytes
belong to words (every byte of a non-ASCII character does), and a polynomial prefix sum turns each word into a
64-bit hash without creating Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text is processed in slices of about this many bytes, which bounds a task's memory whatever the batch size.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def _byte_table(is_word) -> np.ndarray:
    return np.array([byte >= 128 or bool(is_word(byte)) for byte in range(256)])


#: Anything but white space: space and the control characters from tab to carriage return.
NON_SPACE = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII digits and letters, and every character beyond ASCII.
ALPHANUMERIC = _byte_table(lambda b: chr(b).isalnum())


class Words(NamedTuple):
    """Words of several texts in order; text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    data: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] if offsets else \
        np.zeros(1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` together; one long text makes a range of its own."""
    offsets = text_buffers(texts)[1]
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield at, end
        at = end
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: pa.Array, table: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Hashes of every word of ``texts``; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_buffers(texts)
    data = data[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = table[data]
    starts_text = np.zeros(size + 1, dtype=bool)
    starts_text[offsets] = True
    changed = inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside[1:] & (changed | starts_text))
    ends = np.flatnonzero(inside[:-1] & (changed | starts_text))
    values = _BYTE_VALUES.copy()
    if lower:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    powers = np.full(size + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:-1], out=sums[1:])
    inverse = np.full(size + 1, _BASE_INVERSE)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def text_of_words(words: Words) -> np.ndarray:
    """For each word, the number of the text that holds it."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def grams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the index of each run's first word."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    text = text_of_words(words)
    at = np.flatnonzero(text[:count] == text[length - 1:])
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        hashes = hashes * _GRAM_BASE + words.hashes[k: k + count]
    return mix(hashes[at]), at


def run_hash(hashes: np.ndarray) -> np.uint64:
    """The hash that ``grams`` gives to the run of exactly these words."""
    total = np.zeros(1, dtype=np.uint64)
    for value in hashes:
        total = total * _GRAM_BASE + value
    return mix(total)[0]


def covered(at: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``length`` words that starts at one of ``at``."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, np.minimum(at + length, size), -1)
    return np.cumsum(edges[:-1]) > 0
