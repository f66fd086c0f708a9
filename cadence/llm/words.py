"""Words of a text, as Spark columns and as numpy arrays over Arrow batches.

A word is a run of characters other than the space and the ASCII controls tab to carriage
return. The numpy side works on the UTF-8 bytes of many texts at once: word boundaries come
from byte comparisons and word hashes from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

# An odd multiplier, its inverse modulo 2**64, and one random number per byte value.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null, empty or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    """The number of words of ``text`` (0 for null) as a long."""
    return F.size(words(text)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array, most_bytes: int, most_texts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow string array into runs of whole texts of about ``most_bytes``.

    Yields the index of the first text, the run's bytes, and the texts' offsets in them
    (one more than there are texts). Null texts are empty. A longer text is a run alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + most_texts, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (A-Z lower-cased) in a run of texts, and the index of the
    text that each word belongs to."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[0] = inside[-1] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LOWER_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text, as ascending 64-bit hashes, and the
    index of the text of each. A text with fewer words has its whole sequence as one; a text
    without words has none. At most 256 texts: the hashes keep 56 bits beside the index."""
    hashes, owner = word_hashes(data, offsets)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    whole = count >= size
    heads = np.arange(len(hashes))
    heads = heads[heads + size <= (first + count)[owner]] if len(heads) else heads
    total = np.zeros(len(heads), np.uint64)
    for k in range(size):
        total = total * BASE + hashes[heads + k]
    short = np.flatnonzero((count > 0) & ~whole)
    few = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = count[short] > k
        few[there] = few[there] * BASE + hashes[first[short[there]] + k]
    few = few + count[short].astype(np.uint64)
    both = mix(np.concatenate([total, few])) >> np.uint64(8)
    texts = np.concatenate([owner[heads], short]).astype(np.uint64)
    both = np.sort(both | (texts << np.uint64(56)))
    if len(both):
        both = both[np.concatenate([[True], both[1:] != both[:-1]])]
    return both & np.uint64(2**56 - 1), (both >> np.uint64(56)).astype(np.int64)
