"""Language identification by error-correcting output codes.

Every language has a codeword of bits. A binary classifier over character grams predicts each
bit, so a wrong bit or two is corrected by the others. Decoding sums the losses of the bits
against each codeword, weighted by how reliable each classifier is, and takes the least.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.features import LETTERS, feature_rows, gram_counts
from cadence.llm.words import text_slices

GRAMS = 2048
UNDETERMINED = "und"


def codewords(languages: int, bits: int) -> np.ndarray:
    """A row of -1 and 1 for each language: of many draws, that whose rows differ the most."""
    draw = np.random.default_rng(7)
    best, least = np.ones((languages, bits)), -1
    for _ in range(200 if languages > 1 else 0):
        code = draw.permuted(np.where(np.arange(languages) % 2, 1.0, -1.0)[:, None].repeat(bits, axis=1), axis=0)
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if apart.min() > least:
            best, least = code, apart.min()
    return best


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each gram: rows of length 1, or 0 for short texts."""
    counts = gram_counts(data, offsets, LETTERS, GRAMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    trust: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """For each row of grams and each language, the weighted mean loss of the bits."""
        margins = x @ self.weights + self.offset
        return np.stack([np.exp(-np.clip(margins * word, -4, 4)) @ self.trust for word in self.code], axis=1)


def fit_languages(labelled: DataFrame, sample_rows: int = 4000, bits: int = 15, ridge: float = 1.0) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null lang are left out.

    About ``sample_rows`` whole texts are used, as many of each language if there are enough,
    chosen by a hash of doc_id.
    """
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((GRAMS, 1)), np.zeros(1), np.ones(1))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, sample_rows / len(counts) / n).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))
    rows = feature_rows(chosen.limit(2 * sample_rows), _grams, "lang").toArrow().combine_chunks()
    x = np.frombuffer(b"".join(rows.column(0).to_pylist()), "<f4").reshape(-1, GRAMS)
    lang = rows.column(1).to_pylist()
    languages = tuple(sorted(set(lang)))
    code = codewords(len(languages), bits)
    y = code[[languages.index(v) for v in lang]]
    # Ridge regression on the bits, in the smaller of the two equivalent forms.
    mean, offset = x.mean(axis=0), y.mean(axis=0)
    a, b = (x - mean).astype(np.float64), y - offset
    if len(a) > GRAMS:
        weights = np.linalg.solve(a.T @ a + ridge * np.eye(GRAMS), a.T @ b)
    else:
        weights = a.T @ np.linalg.solve(a @ a.T + ridge * np.eye(len(a)), b)
    offset = offset - mean @ weights
    right = ((x @ weights + offset) * y > 0).mean(axis=0).clip(0.5, 0.999)
    trust = np.log(right / (1 - right)) + 1e-6
    return LanguageModel(languages, code, weights.astype(np.float32), offset, trust / trust.sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text of ``docs`` (doc_id, text).

    Returns doc_id, ``lang_pred``, ``score`` (0 to 1: the language's share of all languages by
    their losses) and ``ambiguous`` (whether another one comes close). Texts that are null or
    have no letter, and all texts if the model knows no language, are ``und`` with score 0.
    Repeated rows are judged alike; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1), 1 << 20, 256):
                n = len(offsets) - 1
                known = letters[first : first + n] & bool(model.languages)
                best, score, close = np.full(n, len(model.languages)), np.zeros(n), np.zeros(n, bool)
                if known.any():
                    likely = np.exp(-4 * model.losses(_grams(data, offsets)))
                    shares = likely / likely.sum(axis=1, keepdims=True)
                    top = np.sort(shares, axis=1)
                    best = np.where(known, shares.argmax(axis=1), best)
                    score = np.where(known, top[:, -1], 0.0)
                    close = known & (top[:, -2:-1].sum(axis=1) > 0.5 * top[:, -1])
                columns = [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(close)]
                yield pa.record_batch([batch.column(0).slice(first, n), *columns], ["doc_id", "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), letters.alias("letters"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")
