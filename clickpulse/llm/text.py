"""Words and word n-grams of many texts at once, as 64-bit hashes.

A batch of texts is one run of UTF-8 bytes with offsets, as Arrow stores it.
Everything here works on that run with whole-array operations, so no Python
code runs per word or per character.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes depend only on the bytes, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one step works on; keeps its arrays within a CPU's cache.
STEP_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values for a seed."""
    start = np.uint64((seed * BASE + 1) % (1 << 64))
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE) + start)


BYTE_CODES = constants(256, seed=1)


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def table_size(n: int) -> int:
    """The least power of two above ``n``, so that few power tables are made."""
    return max(2 * STEP_BYTES, 1 << int(n).bit_length())


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into slices whose texts take about ``limit`` bytes.

    A longer text gets a slice of its own, whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; a run never crosses a text's edge."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[filled] = inside[filled]
    ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span lies."""
    size = table_size(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, size)[starts])


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin and end.

    With ``lower``, A to Z count as a to z; other letters keep their case.
    """
    data, offsets = utf8(texts)
    starts, ends = runs(~IS_SPACE[data], offsets)
    return span_hashes(LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted, with offsets.

    A text with fewer words, but some, has its whole sequence as its only run.
    """
    counts = np.diff(offsets)
    codes = constants(2 * size, seed=2)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        grams += words[i : i + len(grams)] * (codes[i] | np.uint64(1))
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(out_offsets[-1]) - out_offsets[text_of] + offsets[text_of]
    short = (counts < size)[text_of]
    out = np.empty(len(at), np.uint64)
    out[~short] = mix(grams[at[~short]])
    for n in range(1, size):
        own = short & (counts[text_of] == n)
        total = np.full(int(own.sum()), codes[size + n], np.uint64)
        for i in range(n):
            total += words[at[own] + i] * (codes[i] | np.uint64(1))
        out[own] = mix(total)
    for a, b in zip(out_offsets[:-1], out_offsets[1:], strict=True):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (text_of[1:] != text_of[:-1])
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[out_offsets]


def per_text(reduce: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: int | float) -> np.ndarray:
    """Reduces each text's stretch of ``values``; a text without any gets ``empty``."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(filled):
        out[filled] = reduce.reduceat(values, offsets[filled])
    return out
