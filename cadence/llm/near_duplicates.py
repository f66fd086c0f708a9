"""Near-duplicate documents by SetSketch registers.

A sketch holds ``registers`` truncated minima on an exponential scale. Every shingle of a
document sends arrivals at random times to random registers; a register keeps the exponent of
its first arrival. Two documents agree in a register about as often as their shingle sets
overlap, and the sketch of a union is the element-wise maximum of the sketches.

Candidates share a band of registers. A maximum-likelihood estimate over all registers of both
sketches drops the unlikely ones; the rest are confirmed on their full shingle sets.

Equal shingle sets are first reduced to one representative. Within a band, members are
compared with a few pivots instead of each other, and members that a pivot has joined need no
further comparison; whoever is still apart is then compared with every member that is not
in its component yet. Groups of thousands of copies thus cost a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.words import mix, shingles, text_slices
from cadence.sinks.files import materialize


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of both.

    With ``bands`` * ``band_size`` registers a pair of similarity s is missed with
    probability (1 - s ** band_size) ** bands: under 1 in a million at 0.85, 1 in 9,000 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    band_size: int = 6
    base: float = 1.02
    pivots: int = 4
    block: int = 256
    block_shingles: int = 1 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_likely(self) -> float:
        """Estimates below this are over four standard errors from a pair worth linking."""
        s = self.percent / 100
        return s - 4 * (s * (1 - s) / self.registers) ** 0.5 - 0.01


def sketch(hashes: np.ndarray, owner: np.ndarray, n: int, how: Similarity) -> np.ndarray:
    """The registers of ``n`` sets, a row each, given the elements' hashes and sets.

    An element's arrivals are a Poisson process, so only the few before the time at which all
    registers are filled are drawn; a set with a register left empty is drawn for longer.
    """
    m = how.registers
    first = np.full((n, m), np.inf)
    size = np.bincount(owner, minlength=n)
    open_ = size > 0
    until = np.where(open_, (np.log(m) + 3) / np.maximum(size, 1), 0.0)
    while open_.any():
        live = open_[owner]
        state, own, at = hashes[live], owner[live], np.zeros(int(live.sum()))
        while len(state):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            at = at - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / m
            early = at < until[own]
            state, own, at = state[early], own[early], at[early]
            register = (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(m)).astype(np.int64)
            np.minimum.at(first.reshape(-1), own * m + register, at)
        open_ = open_ & np.isinf(first).any(axis=1)
        until = np.where(open_, until * 2, until)
        first[open_] = np.inf
    exponent = np.floor(-np.log(np.where(np.isinf(first), 1.0, first)) / np.log(how.base)) + 2**14
    return np.clip(exponent, 0, 2**15 - 1).astype("<i2")


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, base: float) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sketches of sets of known sizes,
    from how many registers are larger, smaller and equal; on a grid of hundredths."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.minimum(np.arange(0, 1, 0.01)[None, :], np.minimum(u / v, v / u))

    def p(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / np.log(base)

    more, less = p(u - v * j), p(v - u * j)
    tiny = 1e-12
    score = above * np.log(more + tiny) + below * np.log(less + tiny) + equal * np.log(np.maximum(1 - more - less, tiny))
    return j[np.arange(len(j)), score.argmax(axis=1)]


def document_sketches(docs: DataFrame, how: Similarity) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole shingle set, and a hash of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), 1 << 20, 256):
                n = len(offsets) - 1
                hashes, owner = shingles(data, offsets, how.shingle_words)
                rows = sketch(hashes, owner, n, how)
                sets = np.zeros((2, n), np.uint64)
                np.add.at(sets[0], owner, mix(hashes + np.uint64(1)))
                np.add.at(sets[1], owner, mix(hashes ^ np.uint64(0xD6E8FEB86659FD93)))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.bincount(owner, minlength=n).astype(np.int64)),
                        pa.array(sets[0].astype(np.int64)),
                        pa.array(sets[1].astype(np.int64)),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, how: Similarity | None = None) -> DataFrame:
    """Group documents by word-shingle similarity.

    Returns a row for each row of ``docs`` (doc_id, text): doc_id, ``n_shingles`` (distinct
    shingles; a text with fewer words is one shingle), ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept`` (whether that is its own).

    Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat
    a doc_id with the same text are the same document. Letters A-Z are compared in lower case.
    An empty table gives no rows.
    """
    how = how or Similarity()
    sketches = materialize(document_sketches(docs, how), "sketches")
    filled = sketches.where("n_shingles > 0")
    same = filled.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min_by("registers", "doc_id").alias("registers")
    )
    distinct = materialize(same, "distinct-sets")
    copies = filled.join(distinct.where("copies > 1").select("set_a", "set_b", "n_shingles", F.col("doc_id").alias("b")), ["set_a", "set_b", "n_shingles"])
    links = copies.select(F.col("doc_id").alias("a"), "b")
    links = links.union(similar_sets(docs, distinct, how))
    found = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )


def similar_sets(docs: DataFrame, distinct: DataFrame, how: Similarity) -> DataFrame:
    """Confirmed links (a, b) that join all similar sets of ``distinct`` into components."""
    step = 4 * how.band_size
    in_hex = F.hex("registers")
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring(in_hex, i * step + 1, step)) for i in range(how.bands)])
    # What is found per band is stored before it is joined to the members, so that Spark can
    # split a band with very many of them over tasks.
    banded = distinct.select("doc_id", "n_shingles", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = materialize(banded.join(materialize(shared, "shared-bands"), "band"), "bands")

    # The full sets of all documents with a candidate, once.
    wanted = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = full_sets(texts.join(wanted, "doc_id", "left_semi"), how)
    sets = materialize(sets.dropDuplicates(["doc_id"]), "full-sets")
    sketches = distinct.select("doc_id", "n_shingles", "registers")

    # Draws that don't depend on the band make the same few documents pivots of most of a
    # group's bands. First every member with the band's pivots, then what is still apart with all the others.
    draws = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(how.pivots)]
    pivots = members.groupBy("band").agg(F.array_distinct(F.array(*draws)).alias("others"))
    pairs = members.join(materialize(pivots, "pivots"), "band").select("doc_id", F.explode("others").alias("other"))
    near = materialize(confirmed(_ordered(pairs), sketches, sets, how), "pivot-links")

    found = connected_components(near).withColumnRenamed("node", "doc_id")
    placed = members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.mode("component", deterministic=True).alias("main"),
        F.count("*").alias("n"),
        F.ceil(F.greatest(F.count("*") / how.block, F.sum("n_shingles") / how.block_shingles)).alias("blocks"),
    )
    mixed = mixed.where((F.col("low") < F.col("high")) & (F.col("n") > 2)).select("band", "main", "blocks")
    apart = placed.drop("n_shingles").join(materialize(mixed, "mixed-bands"), "band")
    return near.union(between_components(apart, sketches.join(sets, "doc_id"), how))


def between_components(placed: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """Confirmed links between members of a band that pivots left in different components.

    Members outside the band's main component are compared with all others. Both sides travel
    in blocks of about ``how.block`` documents, or ``how.block_shingles`` where they are long, so a band of any size is spread over tasks and
    no row is made for a pair: a document gives at most one link to each component of a block.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    item = F.struct("doc_id", "component", "n_shingles", "registers", "shingles")
    full = placed.join(sets, "doc_id").withColumn("block", block)
    every = full.groupBy("band", "block").agg(F.collect_list(item).alias("every"))
    apart = full.where("component <> main").groupBy("band", "block").agg(F.collect_list(item).alias("apart")).drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = how.least_likely
        for batch in batches:
            links = set()
            for i in range(batch.num_rows):
                left, right = (batch.column(k)[i].values.flatten() for k in (0, 1))
                ids, parts, sizes = ([np.asarray(side[k]) for side in (left, right)] for k in (0, 1, 2))
                registers = [np.frombuffer(b"".join(side[3].to_pylist()), "<i2").reshape(len(side[0]), -1) for side in (left, right)]
                ends = np.cumsum(sizes[1])
                pool = np.frombuffer(b"".join(right[4].to_pylist()), np.uint64)
                for j, own in enumerate(left[4]):
                    close = np.minimum(sizes[1], sizes[0][j]) * 100 >= np.maximum(sizes[1], sizes[0][j]) * how.percent
                    equal = (registers[0][j] == registers[1]).sum(axis=1) >= least * how.registers
                    at = np.flatnonzero(close & equal & (parts[1] != parts[0][j]))
                    if not len(at):
                        continue
                    one = np.broadcast_to(registers[0][j], (len(at), how.registers))
                    near = likely_similarity(one, registers[1][at], np.full(len(at), sizes[0][j]), sizes[1][at], how.base)
                    own = np.frombuffer(own.as_buffer(), np.uint64)
                    done = set()
                    for k in at[near >= least]:
                        if parts[1][k] in done:
                            continue
                        if similar(own, pool[ends[k] - sizes[1][k] : ends[k]], how.percent):
                            done.add(parts[1][k])
                            links.add((min(ids[0][j], ids[1][k]), max(ids[0][j], ids[1][k])))
            a, b = zip(*sorted(links), strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return apart.join(every, "band").select("apart", "every").mapInArrow(run, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two ascending arrays share at least ``percent`` of the elements of both."""
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    both = int((y[at] == x).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs, the smaller id first."""
    pairs = pairs.where("doc_id <> other")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def full_sets(texts: DataFrame, how: Similarity) -> DataFrame:
    """doc_id and the document's whole shingle set, as ascending 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), 1 << 20, 256):
                n = len(offsets) - 1
                hashes, owner = shingles(data, offsets, how.shingle_words)
                ends = np.cumsum(np.bincount(owner, minlength=n))
                parts = [x.tobytes() for x in np.split(hashes, ends[:-1])]
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(parts, pa.binary())], ["doc_id", "shingles"])

    return texts.mapInArrow(run, "doc_id long, shingles binary")


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, after a test by likelihood."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<i2").reshape(batch.num_rows, -1) for k in (2, 3))
                keep = likely_similarity(a, b, batch.column(4).to_numpy(), batch.column(5).to_numpy(), how.base) >= how.least_likely
                yield batch.select([0, 1]).filter(pa.array(keep))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                keep.append(similar(*(np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y)), how.percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(of: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return of.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    few = ["registers", "n_shingles"]
    close = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * how.percent
    pairs = pairs.join(side(sketches, "a", few), "a").join(side(sketches, "b", few), "b").where(close)
    pairs = pairs.select("a", "b", "registers_a", "registers_b", "n_shingles_a", "n_shingles_b").mapInArrow(likely, "a long, b long")
    pairs = pairs.join(side(sets, "a", ["shingles"]), "a").join(side(sets, "b", ["shingles"]), "b")
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(exact, "a long, b long")
