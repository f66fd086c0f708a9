"""Tokenize documents and pack them into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed from the longest to the shortest. Each goes to the open
sequence in which it leaves the least, measured as the weighted sum (norm) of what remains of
every capacity, among those with room for it in all three; if none has, it opens a new one.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence.sinks.files import materialize

END_OF_DOCUMENT = 0
# White space to Python but not to every tokenizer: texts with it are encoded as a whole.
ODD_SPACE = re.compile("[\x1c-\x1f]")


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much each measure counts when sequences are compared.

    By default ``documents`` and ``attention`` bind only if set below what ``tokens`` allows.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


class WordCache(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    A tokenizer never joins tokens across white space, so a text's ids are those of its words.
    Most words repeat. When the cache holds ``most`` of them it starts afresh, and takes the
    words it meets again from the ones before.
    """

    def __init__(self, path: str, most: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.before: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # A letter run and the signs after it are tokens of their own, unless lower case ends the
        # run with a mark, as that of a dotted capital I does.
        letters = word.rstrip(string.punctuation)
        if word in self.before:
            ids = self.before[word]
        elif letters != word and letters.lower().isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif not word.islower() and word.isascii() and word.isalpha() and self.lower_cases:
            ids = self[word.lower()]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    @property
    def lower_cases(self) -> bool:
        if not hasattr(self, "_lower"):
            self._lower = self.encode("Ab aB") == self.encode("ab ab")
        return self._lower

    def ids(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return self.encode(text)
        if len(self) > self.most:
            self.before = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_caches: dict[str, WordCache] = {}


def tokenize(docs: DataFrame, tokenizer: str, most_tokens: int = 2048) -> DataFrame:
    """The token ids of each document's whole text and an end-of-document id, in pieces.

    ``tokenizer`` is the path, on every executor, of a word-level ``tokenizers`` file: one that
    drops white space. Returns doc_id, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian 32-bit). Only documents of more than ``most_tokens``
    ids have several pieces, all full but the last. Null texts are empty and give one id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _caches.get(tokenizer) or _caches.setdefault(tokenizer, WordCache(tokenizer))
        end, step = np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * most_tokens
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                rows: list[tuple] = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = cache.ids(text.as_py() or "") + end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        rows.append((doc_id, at // step, at // 4, len(piece) // 4, piece))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class BestFit:
    """Places pieces one by one; their lengths should never rise.

    Open sequences are kept by the tokens they have left, those with the least left of the
    other capacities first. The search goes from the tightest on and ends where tokens alone
    leave more than the best sequence found.
    """

    def __init__(self, capacity: Capacity):
        self.capacity = capacity
        self.by_room: list[list[tuple[float, int, int, int]]] = [[] for _ in range(capacity.tokens + 1)]
        self.rooms = 0  # a bit for each number of tokens that some open sequence has left
        self.sequences = 0

    def place(self, n: int) -> tuple[int, int]:
        """The sequence of a piece of ``n`` tokens and its offset there."""
        most, (token_weight, document_weight, attention_weight) = self.capacity, self.capacity.weights
        best, found, room = float("inf"), None, n
        above = self.rooms >> n
        while above:
            step = (above & -above).bit_length()
            room, above = room + step, above >> step
            tokens = token_weight * (room - 1) / most.tokens
            if tokens >= best:
                break
            heap, full = self.by_room[room - 1], []
            while heap and heap[0][3] < n * n:
                full.append(heapq.heappop(heap))
            if heap and tokens + heap[0][0] < best:
                best, found = tokens + heap[0][0], room - 1
            for item in full:
                heapq.heappush(heap, item)
        if found is None:
            found, (sequence, documents, attention) = most.tokens, (self.sequences, most.documents, most.attention)
            self.sequences += 1
        else:
            heap = self.by_room[found]
            item = min((x for x in heap if x[3] >= n * n)) if heap[0][3] < n * n else heap[0]
            if item is heap[0]:
                heapq.heappop(heap)
            else:
                heap.remove(item)
                heapq.heapify(heap)
            if not heap:
                self.rooms &= ~(1 << found)
            _, sequence, documents, attention = item
        left, documents, attention = found - n, documents - 1, attention - n * n
        if left and documents and attention:
            rest = document_weight * documents / most.documents + attention_weight * attention / most.attention
            heapq.heappush(self.by_room[left], (rest, sequence, documents, attention))
            self.rooms |= 1 << left
        return sequence, most.tokens - found


def pack(pieces: DataFrame, capacity: Capacity | None = None, group_tokens: int = 1 << 25, most_tasks: int = 10_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each of ``pieces`` (doc_id, piece, length, more).

    Pieces lie in a sequence one after the other, from offset 0, without gaps. They are dealt
    into groups of about ``group_tokens`` tokens that are packed apart, so a group leaves at
    most its last few sequences partly empty; beyond ``most_tasks`` groups, a task packs several
    one after the other. Ids are unique, not consecutive. No piece may be
    longer than a sequence, alone exceed its attention cost, or be empty. Rows that repeat are
    packed each for itself; an empty table gives no rows.
    """
    capacity = capacity or Capacity()
    pieces = materialize(pieces, "pieces")
    total, longest = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.max("length"), F.lit(1))).first()
    if longest > capacity.tokens or longest**2 > capacity.attention:
        raise ValueError(f"a piece of {longest} tokens fits no sequence")
    names = pieces.columns
    at = names.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bins = -1, BestFit(capacity)
        for batch in batches:
            sequences, offsets = [], []
            for own, n in zip(batch.column(0).to_pylist(), batch.column(at + 1).to_pylist(), strict=True):
                if own != group:
                    group, bins = own, BestFit(capacity)
                sequence, offset = bins.place(n)
                sequences.append((group << 32) + sequence)
                offsets.append(offset)
            columns = [*batch.columns[1:], pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.record_batch(columns, [*names, "sequence_id", "offset"])

    groups = max(1, -(-total // group_tokens))
    tasks = min(groups, most_tasks)
    order = [F.desc("length"), *[F.col(c) for c, kind in pieces.dtypes if c != "length" and kind != "binary"]]
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    dealt = pieces.select(group.alias("packing_group"), "*").repartitionById(tasks, (F.col("packing_group") % tasks).cast("int"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.sortWithinPartitions("packing_group", *order).mapInArrow(run, schema)
