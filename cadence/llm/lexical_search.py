"""Ranked lexical search: the best documents of a whole corpus for each of many queries.

The texts are read once into an index of the queries' terms: a row per document with its terms
and their counts. The index is searched in segments of many documents. For each query, the
scores of terms that are rare in the segment are summed first, a list at a time, into one
accumulator per document. The accumulators then act as one more list with known bounds beside
the lists of the frequent terms, and all are walked together in the order of the documents: a
run of documents is visited only if the bounds of the lists there reach the score of the worst
document still held. What is left out is never read, yet could not have entered the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.words import BASE, INVERSE, LOWER_VALUES, mix, powers, text_slices
from cadence.sinks.files import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
IN_TERM = np.ones(256, bool)
IN_TERM[:128] = [chr(b).isalnum() for b in range(128)]
# Stands for a missing doc_id inside the search; it sorts first, as nulls do.
NO_ID = -(2**63)


@dataclass(frozen=True)
class Search:
    """``best`` documents per query. A list is short if it holds at most one document in
    ``short`` of its segment. Queries are taken in blocks of about ``block_chars`` characters
    of text, each of which reads the corpus once."""

    best: int = 10
    segment: int = 1 << 16
    run: int = 1 << 10
    short: int = 64
    block_chars: int = 1 << 23


def terms(text: Column) -> Column:
    """The distinct terms of ``text``: runs of digits, letters and characters beyond ASCII."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(TERM), F.lit(0)))


def term_hashes(words: list[str]) -> np.ndarray:
    """The 64-bit hash of each lower-case term, as :func:`matches` computes it."""
    coded = [np.frombuffer(w.encode(), np.uint8) for w in words]
    return mix(np.array([(LOWER_VALUES[c] * powers(BASE, len(c))).sum(dtype=np.uint64) for c in coded], np.uint64))


def pieces(data: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Start and end of parts of about ``size`` bytes that split no term."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and IN_TERM[data[end]]:
            end += 1
        yield start, end
        start = end


def matches(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text, and the text, term and count of each vocabulary term
    found, by text and term. ``vocabulary`` holds ascending hashes."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    lengths, found = np.zeros(len(offsets) - 1, np.int64), [np.zeros(0, np.int64)]
    for a, b in pieces(data):
        inside = np.zeros(b - a + 2, bool)
        inside[1:-1] = IN_TERM[data[a:b]]
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[a:b]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[a + 1 : b + 1])) + 1
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(LOWER_VALUES[data[a:b]] * powers(BASE, b - a), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, b - a)[starts])
        owner = np.searchsorted(offsets, starts + a, "right") - 1
        lengths += np.bincount(owner, minlength=len(lengths))
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = vocabulary[at] == hashes
        found.append(owner[hit] * len(vocabulary) + at[hit])
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return lengths, keys // len(vocabulary), keys % len(vocabulary), counts


def index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """A row for each document: doc_id, its number of terms ``n``, and the positions in
    ``vocabulary`` and ``counts`` of the terms it shares with that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), 1 << 22, 1 << 14):
                lengths, owner, term, counts = matches(data, offsets, vocabulary)
                lists = pa.array(np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32))
                columns = [pa.ListArray.from_arrays(lists, pa.array(v)) for v in (term.astype(np.int32), counts.astype(np.int64))]
                ids = batch.column(0).slice(first, len(lengths))
                yield pa.record_batch([ids, pa.array(lengths), *columns], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Segment:
    """The lists of one run of documents: for each term, its documents and their scores."""

    def __init__(self, ids: np.ndarray, norm: np.ndarray, sizes: np.ndarray, term: np.ndarray, counts: np.ndarray, weights: np.ndarray, how: Search):
        self.ids, self.how = ids, how
        self.runs = -(-len(ids) // how.run)
        doc = np.repeat(np.arange(len(ids)), sizes)
        score = weights[term] * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.score, term = doc[order], score[order], term[order]
        self.start = np.searchsorted(term, np.arange(len(weights) + 1))
        held = np.diff(self.start)
        # Of each frequent term: where its list enters each run, and its highest score there.
        self.row = np.full(len(weights), -1)
        frequent = np.flatnonzero(held * how.short > len(ids))
        self.row[frequent] = np.arange(len(frequent))
        self.enter = np.empty((len(frequent), self.runs + 1), np.int64)
        self.bound = np.zeros((len(frequent), self.runs), np.int64)
        for row, t in enumerate(frequent):
            a, b = self.start[t], self.start[t + 1]
            self.enter[row] = a + np.searchsorted(self.doc[a:b], np.arange(self.runs + 1) * how.run)
            there = np.flatnonzero(np.diff(self.enter[row]))
            self.bound[row, there] = np.maximum.reduceat(self.score[a:b], self.enter[row, there] - a)

    def search(self, query: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best of the scores and ids ``held`` and those that ``query`` gives the segment."""
        how, rows = self.how, self.row[query]
        sums = np.zeros(self.runs * how.run, np.int64)
        for t in query[rows < 0]:
            a, b = self.start[t], self.start[t + 1]
            sums[self.doc[a:b]] += self.score[a:b]
        sums, rows = sums.reshape(self.runs, how.run), rows[rows >= 0]
        bounds = sums.max(axis=1) + self.bound[rows].sum(axis=0)
        for r in range(self.runs):
            least = max(1, held[0][-1] if len(held[0]) == how.best else 1)
            if bounds[r] < least:
                continue
            scores, rest = sums[r], self.bound[rows, r].sum()
            for row in rows[np.argsort(-self.bound[rows, r])]:
                if scores.max() + rest < least:
                    break
                a, b = self.enter[row, r], self.enter[row, r + 1]
                scores[self.doc[a:b] - r * how.run] += self.score[a:b]
                rest -= self.bound[row, r]
            else:
                held = best_of(held, scores, self.ids[r * how.run : (r + 1) * how.run], least, how.best)
        return held


def best_of(held: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, least: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` highest of the held and the new scores, equal ones by ascending id."""
    scores = scores[: len(ids)]
    if len(scores) > best:
        least = max(least, np.partition(scores, -best)[-best])
    new = np.flatnonzero(scores >= least)
    if not len(new):
        return held
    scores, ids = np.concatenate([held[0], scores[new]]), np.concatenate([held[1], ids[new]])
    order = np.lexsort((ids, -scores))[:best]
    return scores[order], ids[order]


def best_per_task(indexed: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray, documents: int, length: int, how: Search) -> DataFrame:
    """The best documents of each task's share of the index for each item: item_id, doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for part in segments(batches, how.segment):
            ids, n, lists, counts = part.columns
            norm = 10 + (90 * n.to_numpy() * documents) // length
            sizes = np.diff(lists.offsets.to_numpy())
            segment = Segment(ids.to_numpy(), norm, sizes, lists.flatten().to_numpy(), counts.flatten().to_numpy(), weights, how)
            held = [segment.search(query, h) for (_, query), h in zip(items, held, strict=True)]
        names = [i for (i, _), h in zip(items, held, strict=True) for _ in h[0]]
        ends = [np.concatenate([h[k] for h in held]) for k in (1, 0)]
        yield pa.record_batch([pa.array(names, pa.int64()), *map(pa.array, ends)], ["item_id", "doc_id", "score"])

    return indexed.mapInArrow(run, "item_id long, doc_id long, score long")


def segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches joined until they hold ``size`` rows or more."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= size:
            yield pa.concat_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.concat_batches(waiting)


def search(docs: DataFrame, queries: DataFrame, how: Search = Search()) -> DataFrame:
    """The best documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, ``rank`` from 1, doc_id and ``score`` (above 0), a row for each of up to
    ``how.best`` documents. Rare terms weigh more, repeats of a term ever less, and long
    documents less than short ones. Rows that share an item_id are one query. Null and empty
    texts have no terms; such a query gets no rows. Rows that repeat a doc_id are documents of
    their own; equal scores are ranked by doc_id, a missing one first. Terms are compared by
    64-bit hashes.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), terms(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("terms"))
    asked = materialize(asked.where(F.size("terms") > 0), "queries")
    chars = asked.agg(F.sum(F.length(F.array_join("terms", " ")))).first()[0] or 0
    blocks = 1 + chars // how.block_chars
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            best = search_block(docs, rows, how)
            found = best if found is None else found.union(best)
    if found is None:
        return asked.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", place).where(F.col("rank") <= how.best)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_block(docs: DataFrame, rows: list, how: Search) -> DataFrame:
    """:func:`best_per_task` for one block of queries, with the statistics of all of ``docs``."""
    own: dict[int | None, set[str]] = {}
    for row in rows:
        own.setdefault(row.item_id, set()).update(row.terms)
    words = sorted(set().union(*own.values()))
    hashes = term_hashes(words)
    order = np.argsort(hashes)
    position = {words[w]: at for at, w in enumerate(order)}
    items = [(item, np.array(sorted(map(position.get, own[item])))) for item in own]

    indexed = materialize(index(docs, hashes[order]), "term-index")
    documents, length = indexed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(words), np.int64)
    for term, n in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    return best_per_task(indexed.where(F.size("terms") > 0), items, weights, documents, length, how)
