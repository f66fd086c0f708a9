"""Remove passages that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes.

A passage is repeated when ``length`` bytes starting at one place also start at another.
Sorting all suffixes by their first ``length`` bytes would put such places side by side. The
sort runs most significant digit first, and only groups that still hold several suffixes go on
to the next digit, so text that is unique leaves early.

The first digit needs one suffix in about a hundred: every window of ``length`` bytes elects
the eight-byte gram with the smallest hash in its first half as its anchor. Equal windows elect
the same anchor at the same offset, and at least half a window follows it. The digits are

1. the half window after the anchor;
2. the whole stretch of text that the windows with this anchor cover: where it is equal, all
   these windows are equal, without looking at any one;
3. the text shared by each run of neighbouring windows, only for anchors whose stretches differ
   within a group, which lie near the ends of a repeated passage; a single stretch stands for
   all equal ones;
4. each single window, only in runs whose shared text repeats.

Strings are compared by 64-bit hashes, each digit within the groups of the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.words import BASE, BYTE_VALUES, INVERSE, mix, powers, text_slices
from cadence.sinks.files import intermediates_removed, materialize

GRAM = 8
# Windows of one text that are hashed at a time.
CHUNK = 1 << 19
# Neighbouring windows that the third digit takes together.
RUN = 16


class Hashes:
    """Hashes of any substring of some bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def sliding_argmin(x: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` neighbours of ``x``, the first if equal.

    The low bits of the values make way for the place within two widths."""
    n = len(x) - width + 1
    bits = np.uint64(int(2 * width).bit_length())
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x >> bits << bits
    blocks = padded.reshape(-1, width)
    within = np.arange(width, dtype=np.uint64)
    # Forward minima prefer the earlier place; those of the next block come after this one's.
    ahead = np.minimum.accumulate(blocks | (within + np.uint64(width)), axis=1).reshape(-1)
    behind = np.minimum.accumulate((blocks | within)[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    start = np.arange(n)
    left, right = behind[:n], ahead[width - 1 : width - 1 + n]
    best = np.minimum(left, right)
    place = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    at_left = start // width * width + place
    at_right = (start + width - 1) // width * width + place - width
    return np.where(left <= right, at_left, at_right)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor of a text: its first window, the number of windows, the anchor's offset
    in the first, and two digits."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    half = length // 2
    hashes = Hashes(data)
    grams = np.arange(len(data) - length + half - GRAM + 1)
    elected = sliding_argmin(hashes.of(grams, grams + GRAM), half - GRAM + 1)[: len(data) - length + 1]
    first = np.flatnonzero(np.concatenate([[True], elected[1:] != elected[:-1]]))
    anchor, count = elected[first], np.diff(np.append(first, len(elected)))
    head, stretch = hashes.of(anchor, anchor + length - half), hashes.of(first, first + count - 1 + length)
    return first, count, anchor - first, head, stretch


def _texts(batch: pa.RecordBatch, column: int, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, offset and bytes of each text, long ones in chunks that share no window."""
    for row, data, offsets in text_slices(batch.column(column), CHUNK, 1 << 20):
        for k in range(len(offsets) - 1):
            text = data[offsets[k] : offsets[k + 1]]
            for at in range(0, max(len(text) - length + 1, 0), CHUNK):
                yield row + k, at, text[at : at + CHUNK + length - 1]


def suffix_heads(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of all texts: doc_id, first window, number of windows, the anchor's offset, two digits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [(row, at, *anchors(data, length)) for row, at, data in _texts(batch, 1, length)]
            if found:
                owner = np.repeat([ids[f[0]] for f in found], [len(f[2]) for f in found])
                start = np.concatenate([f[2] + f[1] for f in found])
                rest = [np.concatenate([f[k] for f in found]).astype(np.int64) for k in (3, 4, 5, 6)]
                columns = [owner, start, *[c.astype(np.int32) for c in rest[:2]], *rest[2:]]
                names = ["doc_id", "start", "windows", "anchor", "head", "stretch"]
                yield pa.record_batch([pa.array(c) for c in columns], names)

    return docs.mapInArrow(run, "doc_id long, start long, windows int, anchor int, head long, stretch long")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, ``start`` and ``end`` of stretches made of repeated windows; they may overlap.

    ``docs`` has doc_id and text, without null or repeated ids.
    """
    with intermediates_removed():
        heads = materialize(suffix_heads(docs, length), "suffix-heads")
        several = heads.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
        # Stored first, so that the join below has no aggregate on a side and Spark can split a
        # head with very many suffixes over tasks.
        several = materialize(several, "several-heads")
        members = materialize(heads.join(several, "head"), "repeated-heads", keep=True)

    stretches = members.groupBy("head", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "anchor")).alias("one")
    )
    stretches = materialize(stretches, "stretches")
    whole = members.join(stretches.where("copies > 1").select("head", "stretch"), ["head", "stretch"])
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    unequal = stretches.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
    single = stretches.join(materialize(unequal, "unequal-heads"), "head").select("one.*", "head", (F.col("copies") == 1).alias("open"))
    runs = materialize(window_digits(docs, single, length, RUN), "window-runs")
    windows = window_digits(docs, runs.join(repeated(runs), ["head", "digit"]), length, 1)
    parts = windows.where("open").join(repeated(windows), ["head", "digit"])
    return whole.union(parts.select("doc_id", "start", (F.col("start") + length).alias("end")))


def repeated(digits: DataFrame) -> DataFrame:
    """The digits that several suffixes of a head have, stored so that Spark can split the join
    to a digit that very many have."""
    several = digits.groupBy("head", "digit").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(several.select("head", "digit"), "repeated-digits")


def window_digits(docs: DataFrame, chosen: DataFrame, length: int, size: int) -> DataFrame:
    """The windows of the ``chosen`` stretches in runs of up to ``size``, each with a hash of
    the text that all windows of a full run share.

    Runs are counted from the anchor, so equal windows lie in runs with an equal digit."""
    fields = ["start", "windows", "anchor", "head", "open"]
    per_doc = chosen.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("chosen"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = [np.asarray(c) for c in batch.column(2)[i].values.flatten()]
                text = np.frombuffer(batch.column(1)[i].as_buffer(), np.uint8)
                order = np.argsort(columns[0])
                start, count, anchor, head, open_ = (c[order].astype(np.int64) for c in columns)
                # Runs by their distance before the anchor, from the farthest window to the nearest.
                far, near = anchor // size, (anchor - count + 1) // size
                for part in np.array_split(np.arange(len(start)), -(-int(count.sum()) // CHUNK)):
                    n = (far - near + 1)[part]
                    own = np.repeat(part, n)
                    k = far[own] - (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                    place = start[own] + anchor[own]
                    first, last = place - k * size - size + 1, place - k * size
                    low, high = max(int(first.min()), 0), int(first.max()) + length
                    digit = Hashes(text[low:high]).of(last - low, first - low + length)
                    begin = np.maximum(first, start[own])
                    windows = np.minimum(last, start[own] + count[own] - 1) - begin + 1
                    found = [np.full(len(k), batch.column(0)[i].as_py()), begin, windows.astype(np.int32)]
                    found += [(place - begin).astype(np.int32), head[own], digit.astype(np.int64), open_[own] == 1]
                    yield pa.record_batch([pa.array(c) for c in found], ["doc_id", *fields[:4], "digit", "open"])

    joined = docs.join(per_doc, "doc_id").select("doc_id", F.col("text").cast("binary"), "chosen")
    return joined.mapInArrow(run, "doc_id long, start long, windows int, anchor int, head long, digit long, open boolean")


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a repeated window out of the documents' UTF-8 texts.

    Returns doc_id, ``kept`` (the remaining bytes, joined), ``n_bytes`` (before), ``n_removed``
    and ``spans`` (array of start and end of the removed runs, in bytes, each as long as it can
    be). Windows are judged on the input and lie within one document; they may overlap, so a
    long run of one character repeats itself. Texts shorter than ``length`` and null texts stay
    as they are (null: empty). Rows that repeat a doc_id are one
    document, with the text that sorts first; rows without an id are left out. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.where("doc_id IS NOT NULL")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = materialize(docs.groupBy("doc_id").agg(F.min("text").alias("text")), "single-documents")
    spans = repeated_spans(docs, length)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_buffer()
                sizes.append(len(text))
                merged: list[list[int]] = []
                if batch.column(2)[i].is_valid:
                    start, end = (np.asarray(c) for c in batch.column(2)[i].values.flatten())
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    merged = np.stack([start[new], end[np.append(new[1:], len(end)) - 1]], axis=1).tolist()
                edges = [0, *[e for run in merged for e in run], len(text)]
                kept.append(b"".join(text[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                runs.append([{"start": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, kind)]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    joined = docs.join(spans, "doc_id", "left").select("doc_id", F.col("text").cast("binary"), "spans")
    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>")
