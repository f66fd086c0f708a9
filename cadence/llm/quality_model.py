"""Text quality by a vote of the nearest labelled documents.

Documents are points in a latent space: hashed grams of letters and of character kinds,
and words said twice in a row, weighted by rarity and reduced by a singular value decomposition. The labelled points are few
and go to every task; each document is compared with all of them, and the nearest vote with
their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.features import LETTERS, SHAPES, feature_rows, gram_counts
from cadence.llm.words import text_slices, word_hashes

LETTER_GRAMS, SHAPE_GRAMS = 1024, 1024


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of letter grams, of shape grams and of repeated words."""
    both = []
    for table, size in ((LETTERS, LETTER_GRAMS), (SHAPES, SHAPE_GRAMS)):
        counts = gram_counts(data, offsets, table, size)
        both.append(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)))
    hashes, owner = word_hashes(data, offsets)
    again = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
    n = len(offsets) - 1
    share = np.bincount(again, minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)
    return np.concatenate([*both, np.sqrt(share)[:, None]], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Labelled points of length 1 and the way there from grams. ``usual`` is the share of good
    documents, given to texts that resemble no labelled one."""

    to_space: np.ndarray
    centre: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    usual: float
    neighbours: int

    def place(self, grams: np.ndarray) -> np.ndarray:
        x = (grams - self.centre) @ self.to_space
        return x / np.maximum(np.sqrt((x**2).sum(axis=1, keepdims=True)), 1e-9)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good ones among the nearest labelled points."""
        if not len(self.points):
            return np.full(len(grams), self.usual)
        cosine = self.place(grams) @ self.points.T
        k = min(self.neighbours, len(self.points))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 2
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), self.usual).clip(0, 1)


def fit_quality(labelled: DataFrame, sample_rows: int = 4096, dimensions: int = 64, neighbours: int = 15) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, quality of 0 or 1); null labels are left out.

    About ``sample_rows`` whole texts, chosen by a hash of doc_id, become labelled points.
    """
    labelled = labelled.where("quality IS NOT NULL").select("doc_id", "text", F.col("quality").cast("double").alias("quality"))
    n, usual = labelled.agg(F.count("*"), F.avg("quality")).first()
    width = LETTER_GRAMS + SHAPE_GRAMS + 1
    if not n:
        return QualityModel(np.zeros((width, 1)), np.zeros(width), np.zeros((0, 1)), np.zeros(0), 0.5, neighbours)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < int(min(1.0, sample_rows / n) * (1 << 20))
    rows = feature_rows(labelled.where(drawn).limit(2 * sample_rows), _grams, "quality").toArrow().combine_chunks()
    x = np.frombuffer(b"".join(rows.column(0).to_pylist()), "<f4").reshape(-1, width)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 0.1
    centre = x.mean(axis=0) if len(x) else np.zeros(width)
    scaled = (x - centre) * rarity
    _, axes = np.linalg.eigh(scaled.T @ scaled)
    to_space = (rarity[:, None] * axes[:, ::-1][:, :dimensions]).astype(np.float32)
    model = QualityModel(to_space, centre.astype(np.float32), np.zeros((0, 1)), np.zeros(0), float(usual), neighbours)
    labels = rows.column(1).to_numpy()
    return QualityModel(to_space, model.centre, model.place(x).astype(np.float32), labels, float(usual), neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher for better) of each whole text of ``docs``.

    Null texts count as empty; these and texts under three bytes have no grams and are placed
    where a text without any would be. Repeated rows score alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), 1 << 20, 256):
                score = shared.value.score(_grams(data, offsets)).astype(np.float64)
                yield pa.record_batch([batch.column(0).slice(first, len(score)), pa.array(score)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double")
