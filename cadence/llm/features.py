"""Counts of hashed three-byte grams, over whole texts, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.words import text_slices

# Letters in lower case, everything else in ASCII as a space; bytes of other letters stay.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
# The kind of each byte: small, capital, digit, space, part of another letter; signs stay.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[97:123], SHAPES[65:91], SHAPES[48:58], SHAPES[9:14], SHAPES[128:] = 97, 65, 48, 32, 97


def gram_counts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` counts for each text; ``table`` says what each byte is taken for, and
    ``size`` is a power of two. Grams lie within one text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, size), np.float32)
    x = table[data].astype(np.uint32)
    code = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - size.bit_length() + 1)
    owner = np.repeat(np.arange(n, dtype=np.int64) * size, np.diff(offsets))[:-2]
    inside = np.ones(len(code), bool)
    ends = offsets[1:-1]
    for back in (1, 2):
        at = ends - back
        inside[at[(at >= 0) & (at < len(code))]] = False
    return np.bincount((owner + code)[inside], minlength=n * size).reshape(n, size).astype(np.float32)


def feature_rows(docs: DataFrame, features, *more: str) -> DataFrame:
    """``features(data, offsets)`` of each whole text as float32 bytes, beside columns ``more``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0), 1 << 20, 256):
                rows = features(data, offsets).astype("<f4")
                kept = [c.slice(first, len(rows)) for c in batch.columns[1:]]
                yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), *kept], ["features", *more])

    chosen = docs.select(F.col("text").cast("string").alias("text"), *more)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[1:])
    return chosen.mapInArrow(run, f"features binary, {fields}")
